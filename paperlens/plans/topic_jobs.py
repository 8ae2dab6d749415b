"""Topic discovery per computing subcategory: TF-IDF vectors, choice of k, k-means, keyword
predictions and a 2-D projection, plus the end-to-end report.

Documents, terms and vectors are written once per run, the vectors in one folder per corpus, because
every later step - the k sweep, the final fits, the assignments and the projection - reads them
again, mostly one corpus at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from paperlens.operators import clustering as M
from paperlens.operators import keywords as K
from paperlens.operators import papers as P
from paperlens.operators import projection as PR
from paperlens.operators import text as X
from paperlens.operators.relations import paper_years
from paperlens.plans import bibliometrics as B
from paperlens.session import cut_lineage, save_by, scratch_folder
from paperlens.sources import predictions as SP
from paperlens.sources.sinks import write_keywords, write_predictions, write_projection
from paperlens.sources.tables import read_corpora, read_papers, read_table

K_RANGE = range(2, 21)
STAND_IN_K = 20

_CURVE_SCHEMA = StructType(
    [
        StructField("corpus", StringType()),
        StructField("k", IntegerType()),
        StructField("wssse", DoubleType()),
    ]
)


class Features:
    """Corpus documents, their term frequencies, sparse vectors and bucket vocabulary."""

    def __init__(self, spark: SparkSession, data_dir: str, archive: str = "cs",
                 docs: DataFrame | None = None):
        """Corpora of ``data_dir``'s snapshot (one per ``<archive>.`` tag), or the given ``docs``
        (``corpus, doc_id, abstract``); the lemma and stop-word tables come from ``data_dir``."""
        self.spark = spark
        if docs is None:
            docs = P.corpus_abstracts(read_papers(spark, data_dir), archive)
        self.docs = docs
        self.lexicon = read_table(spark, data_dir, "lemma_forms"), read_table(spark, data_dir, "stop_words")
        self._vectors = self._vocabulary = self._compact = None

    def materialise(self) -> "Features":
        """Write documents, their terms and vectors once, so that each abstract is read and
        tokenized a single time."""
        self.docs = cut_lineage(self.docs)
        terms = cut_lineage(X.document_terms(self.docs, *self.lexicon))
        self._vocabulary = cut_lineage(X.bucket_vocabulary(X.count_rows(terms, "terms", "term")))
        counted = cut_lineage(X.document_buckets(terms))
        self._vectors = save_by(X.weighted_vectors(counted), "corpus", "doc_id")
        return self

    @property
    def vectors(self) -> DataFrame:
        return self._vectors if self._vectors is not None else self.materialise()._vectors

    @property
    def vocabulary(self) -> DataFrame:
        return self._vocabulary if self._vocabulary is not None else self.materialise()._vocabulary

    @property
    def compact(self) -> DataFrame:
        if self._compact is None:
            self._compact = save_by(M.compact_vectors(self.vectors), "corpus", "doc_id")
        return self._compact

    def corpora(self) -> list[str]:
        """Corpus names (one row per corpus reaches the driver)."""
        return sorted(r["corpus"] for r in self.compact.select("corpus").distinct().collect())


def _curve(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, _CURVE_SCHEMA)


def run_sweep(feats: Features, ks: Iterable[int] = K_RANGE, max_iter: int = 20,
              parallelism: int = 16, fraction: float = 0.5, seed: int = 1,
              one_k_at_a_time: bool = False) -> DataFrame:
    """``corpus, k, wssse`` of k-means fits on each corpus's repeatable half sample.

    By default all k of all corpora are fitted at once, one pass over the sample per step
    (``sweep_k_lockstep``); ``one_k_at_a_time`` fits each k in turn with MLlib instead.
    """
    sample = P.sample_documents(feats.compact, fraction, seed)
    sample = M.persist(sample)
    if one_k_at_a_time:
        rows = M.sweep_k(sample, feats.corpora(), ks, seed=1, max_iter=max_iter,
                         parallelism=parallelism, one_k_at_a_time=True)
    else:
        rows = M.sweep_k_lockstep(sample, feats.corpora(), ks, seed=1, max_iter=max_iter)
    sample.unpersist()
    return _curve(feats.spark, rows)


def fit_final(feats: Features, chosen: DataFrame, parallelism: int = 16) -> dict:
    """One model per corpus with its chosen k (capped at its distinct vectors)."""
    ks = {r["corpus"]: r["k"] for r in chosen.collect()}
    sizes = M.corpus_sizes(feats.compact)
    distinct = {c: d for c, (_, d) in sizes.items()}
    jobs = [(c, min(k, distinct.get(c, 0))) for c, k in ks.items() if distinct.get(c, 0) > 0]
    models = M.fit_many(feats.compact, jobs, parallelism=parallelism,
                        rows={c: n for c, (n, _) in sizes.items()})
    return {c: m for (c, _), m in models.items()}


# ---------------------------------------------------------------- registered jobs


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's nearest centre, with the first 20 documents of the corpus as centres."""
    vectors = Features(spark, data_dir).materialise().vectors
    return M.nearest_centres(vectors, M.stand_in_centres(vectors, STAND_IN_K))


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared errors against the first 20 documents of each corpus."""
    vectors = Features(spark, data_dir).materialise().vectors
    return M.clustering_cost(vectors, M.stand_in_centres(vectors, STAND_IN_K))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of k-means for every k from 2 to 20 on each corpus's half sample, fitted
    concurrently."""
    return run_sweep(Features(spark, data_dir).materialise())


def k_sweep_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same sweep with each corpus's k values fitted one at a time, in order, over its cached
    sample and capped at 10 iterations; different corpora run side by side."""
    return run_sweep(Features(spark, data_dir).materialise(), max_iter=10, one_k_at_a_time=True)


def k_choice(spark: SparkSession, data_dir: str, method: str = "min_cost") -> DataFrame:
    """Each corpus's number of clusters: lowest sweep cost (smallest k on ties) or the elbow."""
    return M.choose_k(run_sweep(Features(spark, data_dir).materialise()), method)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model of every corpus and report ``corpus, k, cluster, n_docs``."""
    feats = Features(spark, data_dir).materialise()
    models = fit_final(feats, M.choose_k(run_sweep(feats)))
    assigned = M.assign_with_models(feats.compact, models)
    ks = spark.createDataFrame([(c, 1 if m is M.SINGLE_CLUSTER else len(m.clusterCenters()))
                                for c, m in models.items()],
                               "corpus string, k int")
    return assigned.groupBy("corpus", "cluster").agg(F.count(F.lit(1)).alias("n_docs")).join(
        ks, "corpus").select("corpus", "k", "cluster", "n_docs")


def _discover(spark: SparkSession, data_dir: str, feats: Features | None = None):
    feats = (feats or Features(spark, data_dir)).materialise()
    models = fit_final(feats, M.choose_k(run_sweep(feats)))
    assigned = M.assign_with_models(feats.compact, models)
    return feats, assigned


def document_keyword_lists(spark: SparkSession, data_dir: str, out: str | None = None,
                           one_file_per_corpus: bool = False) -> DataFrame:
    """The prediction records: each document's named keywords and scores, with its cluster.
    With ``out`` they are written as JSON Lines, one folder per corpus (a single part file each
    with ``one_file_per_corpus``)."""
    feats, assigned = _discover(spark, data_dir)
    result = M.document_keywords(feats.vectors, feats.vocabulary, assigned)
    if out:
        write_predictions(result, out, one_file_per_corpus)
    return result


def document_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred rank-2 projection of each corpus's document vectors."""
    return PR.project_2d(Features(spark, data_dir).materialise().vectors, center=False)


def centred_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal-component projection (mean removed) of each corpus's document vectors."""
    return PR.project_2d(Features(spark, data_dir).materialise().vectors, center=True)


def topic_discovery(spark: SparkSession, data_dir: str, predictions_out: str | None = None,
                    projection_out: str | None = None, feats: Features | None = None
                    ) -> DataFrame:
    """Per subcategory: pruned TF-IDF, k from the sweep, k-means, keyword predictions and the
    2-D projection. Returns ``corpus, doc_id, cluster, keywords, scores, X1, X2``."""
    feats, assigned = _discover(spark, data_dir, feats)
    preds = M.document_keywords(feats.vectors, feats.vocabulary, assigned)
    coords = PR.project_2d(feats.vectors, center=False)
    result = preds.join(coords, ["corpus", "doc_id"], "left").select(
        "corpus", "doc_id", "cluster", "keywords", "scores", "X1", "X2"
    )
    if predictions_out:
        write_predictions(preds, predictions_out)
    if projection_out:
        write_projection(result, projection_out)
    return result


def projection_with_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind the cluster scatter plot: each document's uncentred 2-D coordinates with
    its k-means cluster, ``corpus, doc_id, X1, X2, cluster``."""
    feats, assigned = _discover(spark, data_dir)
    coords = PR.project_2d(feats.vectors, center=False)
    return coords.join(assigned, ["corpus", "doc_id"]).select("corpus", "doc_id", "X1", "X2", "cluster")


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers of every discovered topic per year, with the keywords that name the topic."""
    feats, assigned = _discover(spark, data_dir)
    records = cut_lineage(M.document_keywords(feats.vectors, feats.vocabulary, assigned))
    return K.topic_trends(records, paper_years(read_papers(spark, data_dir)))


def topic_discovery_from_corpora(spark: SparkSession, corpora_dir: str, lexicon_dir: str,
                                 layout: str = "folders", predictions_out: str | None = None,
                                 projection_out: str | None = None) -> DataFrame:
    """Topic discovery over a folder of per-corpus exports (for example the output of
    ``cs_subcategory_export``), each folder or file its own corpus; the lemma and stop-word
    tables are read from ``lexicon_dir``. Same result columns as ``topic_discovery``."""
    docs = P.corpus_documents(read_corpora(spark, corpora_dir, layout))
    feats = Features(spark, lexicon_dir, docs=docs)
    return topic_discovery(spark, lexicon_dir, predictions_out, projection_out, feats=feats)


def cs_topic_report(spark: SparkSession, data_dir: str, export_dir: str | None = None,
                    predictions_dir: str | None = None, out: str | None = None) -> DataFrame:
    """End to end, as three jobs chained through files: export the computing records whole, one
    folder per subcategory; discover topics in each exported corpus and write the keyword
    predictions, one folder per corpus; read the predictions back and report the 100 most frequent
    alphabetic keywords of each corpus and of its three largest clusters.

    Folders not given are new folders under the shared checkpoint folder (kept: the returned
    report reads them). With ``out`` the report is also written as CSV per corpus and scope.
    """
    export_dir = export_dir or scratch_folder(spark, "cs-export")
    predictions_dir = predictions_dir or scratch_folder(spark, "cs-predictions")
    B.cs_subcategory_export(spark, data_dir, out=export_dir)
    docs = P.corpus_documents(read_corpora(spark, export_dir))
    feats, assigned = _discover(spark, data_dir, Features(spark, data_dir, docs=docs))
    write_predictions(M.document_keywords(feats.vectors, feats.vocabulary, assigned),
                      predictions_dir)
    lines = SP.read_prediction_folders(spark, predictions_dir, numbered=False)
    report = K.keyword_report(SP.prediction_records(lines))
    if out:
        write_keywords(report, out)
    return report


__all__ = [
    "centred_projection",
    "clustering_cost",
    "cs_topic_report",
    "document_keyword_lists",
    "document_projection",
    "k_choice",
    "k_sweep",
    "k_sweep_sequential",
    "kmeans_fit",
    "nearest_centre_assignment",
    "projection_with_clusters",
    "topic_discovery",
    "topic_discovery_from_corpora",
    "topic_trends",
]
