"""Jobs that build the per-subcategory abstract corpora and their text features.

A corpus is one computing subcategory; a paper cross-listed in several subcategories is a document
of each. Every statistic (document count, IDF, pruning budget) is per corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperlens.operators import papers as P
from paperlens.operators import text as X
from paperlens.operators.relations import paper_years
from paperlens.session import cut_lineage
from paperlens.sources.tables import read_papers, read_table

# Jobs whose result a DuckDB statement states exactly (see ``paperlens.plans.sql``).
ORACLE_CHECKED = [
    "corpus_abstracts",
    "abstract_tokens",
    "lemmatized_terms",
    "term_frequencies",
    "term_idf",
    "tfidf_weights",
    "pruned_weights",
    "emerging_terms",
    "key_phrases",
]


def corpus_docs(spark: SparkSession, data_dir: str, archive: str = "cs") -> DataFrame:
    return P.corpus_abstracts(read_papers(spark, data_dir), archive)


def _lexicon(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "lemma_forms"), read_table(spark, data_dir, "stop_words")


def corpus_abstracts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One document per (computing subcategory, paper id), the latest record of each id.

    With ``out``, each corpus is written to its own folder ``<out>/corpus=<tag>`` as JSON Lines.
    """
    docs = corpus_docs(spark, data_dir)
    if out:
        (docs.hint("rebalance", "corpus").write.mode("overwrite").partitionBy("corpus")
         .json(out))
    return docs


def document_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 1
                    ) -> DataFrame:
    """Repeatable half sample of each corpus's documents (used to choose k)."""
    return P.sample_documents(corpus_docs(spark, data_dir), fraction, seed).select(
        "corpus", "doc_id"
    )


def abstract_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered raw tokens of every corpus document."""
    return X.abstract_tokens(corpus_docs(spark, data_dir))


def lemmatized_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, lemmatized, stop-word-filtered term sequences."""
    return X.lemmatized_terms(corpus_docs(spark, data_dir), *_lexicon(spark, data_dir))


def _tf(spark: SparkSession, data_dir: str, reused: bool = False):
    """Corpus documents and term frequencies. ``reused`` writes both once (to the shared checkpoint
    folder) for plans that read them twice, for document frequencies and for the weights, instead
    of gathering and tokenizing every abstract twice."""
    docs = corpus_docs(spark, data_dir)
    if reused:
        docs = cut_lineage(docs)
    tf = X.term_frequencies(docs, *_lexicon(spark, data_dir))
    return docs, cut_lineage(tf) if reused else tf


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw count of each term in each document."""
    return _tf(spark, data_dir)[1]


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw count of each of 2^18 hash buckets in each document."""
    terms = X.document_terms(corpus_docs(spark, data_dir), *_lexicon(spark, data_dir))
    return X.count_rows(X.document_buckets(terms), "buckets", "bucket")


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every term, per corpus."""
    docs, tf = _tf(spark, data_dir)
    return X.inverse_document_frequency(tf, docs)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised TF-IDF of every term in every document."""
    docs, tf = _tf(spark, data_dir, reused=True)
    return X.tfidf(tf, X.inverse_document_frequency(tf, docs))


def bucket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each used hash bucket of a corpus named by its smallest term."""
    return X.bucket_vocabulary(_tf(spark, data_dir)[1])


def pruned_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the strongest TF-IDF terms (top 80% of positive scores, at least 0.05)."""
    docs, tf = _tf(spark, data_dir, reused=True)
    return X.pruned_weights(X.tfidf(tf, X.inverse_document_frequency(tf, docs)))


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pruned sparse TF-IDF vector over 2^18 buckets per document, empty ones included."""
    terms = X.document_terms(corpus_docs(spark, data_dir), *_lexicon(spark, data_dir))
    return X.weighted_vectors(cut_lineage(X.document_buckets(terms)))


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms whose share of abstracts rose most from 2014-2019 to 2020-2024, per subcategory."""
    docs, tf = _tf(spark, data_dir, reused=True)
    return X.emerging_terms(docs, tf, paper_years(read_papers(spark, data_dir)))


def key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases that each subcategory uses as fixed terms."""
    return X.key_phrases(corpus_docs(spark, data_dir), *_lexicon(spark, data_dir))
