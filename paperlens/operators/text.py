"""Text features per corpus: tokens, lemmatized terms, term frequencies, IDF, TF-IDF, pruning and
sparse hashed document vectors.

Tokenizing is one regular expression. Where the order of words matters, tokens are rows and the lexicon and
stop list are joined to them. Where words are only counted, each document stays one row with lists of its
terms (``document_terms``), buckets (``document_buckets``) or weights, so that texts are never shuffled word by
word; lexicon and stop list are then sent to every task. Statistics (document counts, IDF) are per corpus.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlens.functions.columns import is_ascii_word
from paperlens.operators.term_kernels import add_buckets, count_pairs, count_terms, weigh_buckets
from paperlens.session import cut_lineage

# Maximal runs of letters and numbers, or one character that is neither nor white space.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"
NUM_FEATURES = 1 << 18
MIN_SCORE = 0.05
TOP_FRACTION = 0.8
RANK_DIGITS = 9


def clean_text(text: Column) -> Column:
    """Null text is empty; every newline becomes a space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "\n", " ")


def _tokens() -> Column:
    return F.regexp_extract_all(clean_text(F.col("abstract")), F.lit(TOKEN_PATTERN), 0)


def abstract_tokens(docs: DataFrame) -> DataFrame:
    """``corpus, doc_id, pos, token``: ordered raw tokens of every document, case kept."""
    return docs.select(
        "corpus", "doc_id", F.posexplode(_tokens()).alias("pos", "token")
    ).select("corpus", "doc_id", F.col("pos").cast("int"), "token")


def _terms_unordered(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Lower-cased, lemmatized tokens with stop words and empty terms removed; keeps the token
    position so the order can be restored where it matters."""
    lower = abstract_tokens(docs).select(
        "corpus", "doc_id", "pos", F.lower("token").alias("form")
    )
    lexicon = lemmas.select("form", "lemma")
    terms = lower.join(lexicon, "form", "left").select(
        "corpus", "doc_id", "pos", F.coalesce("lemma", "form").alias("term")
    )
    stops = stop_words.select(F.col("word").alias("term"))
    return terms.where(F.col("term") != "").join(stops, "term", "left_anti")


def lemmatized_terms(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``corpus, doc_id, pos, term``: the kept terms in order, ``pos`` renumbered from 0."""
    w = Window.partitionBy("corpus", "doc_id").orderBy("pos")
    return _terms_unordered(docs, lemmas, stop_words).select(
        "corpus",
        "doc_id",
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
        "term",
    )


def _in_documents(kernel, docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame, schema: str) -> DataFrame:
    """Run a kernel on the lower-cased tokens of whole documents, with the lexicon and the stop words at hand."""
    lexicon = (lemmas.where("form is not null").groupBy("form")
               .agg(F.collect_list(F.coalesce("lemma", "form")).alias("lemmas")).toArrow())
    shipped = docs.sparkSession.sparkContext.broadcast((
        lexicon.column("form").combine_chunks(), lexicon.column("lemmas").combine_chunks(),
        stop_words.where("word is not null").select("word").toArrow().column("word").combine_chunks()))
    forms = F.transform(_tokens(), lambda token: F.lower(token))
    return docs.select("corpus", "doc_id", forms.alias("forms")).mapInArrow(partial(kernel, lexicon=shipped), schema)


def document_terms(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``corpus, doc_id, terms, counts``: the different terms of each document and how often it has them.

    The terms are those of ``lemmatized_terms``. ``docs`` has one row per document.
    """
    return _in_documents(count_terms, docs, lemmas, stop_words,
                         "corpus string, doc_id string, terms array<string>, counts array<bigint>")


def count_rows(counted: DataFrame, lists: str, name: str) -> DataFrame:
    """``corpus, doc_id, <name>, tf``: a row for each entry of the column ``lists`` and its count."""
    return counted.select("corpus", "doc_id", F.explode(F.arrays_zip(lists, "counts")).alias("e")).select(
        "corpus", "doc_id", F.col("e")[lists].alias(name), F.col("e.counts").alias("tf"))


def term_frequencies(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``corpus, doc_id, term, tf``: raw count of each term in each document."""
    return count_rows(document_terms(docs, lemmas, stop_words), "terms", "term")


def bucket_of(term: Column, num_features: int = NUM_FEATURES) -> Column:
    """Hash bucket of a term: Spark's 32-bit Murmur3 (seed 42) of the UTF-8 bytes, modulo n."""
    return F.pmod(F.hash(term), F.lit(num_features)).cast("int")


def hashed_term_frequencies(tf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``corpus, doc_id, bucket, tf``: term counts summed per hash bucket (colliding terms add)."""
    return (
        tf.withColumn("bucket", bucket_of(F.col("term"), num_features))
        .groupBy("corpus", "doc_id", "bucket")
        .agg(F.sum("tf").cast("long").alias("tf"))
    )


def document_buckets(counted: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``corpus, doc_id, buckets, counts`` from ``document_terms``: its counts summed per hash bucket."""
    buckets = F.transform("terms", lambda term: bucket_of(term, num_features))
    return counted.select("corpus", "doc_id", buckets.alias("buckets"), "counts").mapInArrow(
        add_buckets, "corpus string, doc_id string, buckets array<int>, counts array<bigint>")


def bucket_vocabulary(tf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``corpus, bucket, term, n_terms``: each used bucket named by its smallest term."""
    terms = tf.select("corpus", "term").distinct()
    return (
        terms.withColumn("bucket", bucket_of(F.col("term"), num_features))
        .groupBy("corpus", "bucket")
        .agg(F.min("term").alias("term"), F.count(F.lit(1)).alias("n_terms"))
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """``corpus, m``: documents per corpus, documents without terms included."""
    return docs.groupBy("corpus").agg(F.count(F.lit(1)).alias("m"))


def inverse_document_frequency(tf: DataFrame, docs: DataFrame, key: str = "term") -> DataFrame:
    """``corpus, <key>, df, idf`` with ``idf = ln((m + 1) / (df + 1))`` and no minimum df."""
    df = tf.groupBy("corpus", key).agg(F.count(F.lit(1)).alias("df"))
    # One row per corpus: sent to the tasks, as a shuffle on the corpus alone would gather its terms in one.
    return df.join(F.broadcast(document_counts(docs)), "corpus").select(
        "corpus",
        key,
        "df",
        F.log((F.col("m") + 1) / (F.col("df") + 1)).alias("idf"),
    )


def tfidf(tf: DataFrame, idf: DataFrame, key: str = "term") -> DataFrame:
    """``corpus, doc_id, <key>, score``: unnormalised ``tf * idf`` (zero scores kept)."""
    return tf.join(idf.select("corpus", key, "idf"), ["corpus", key]).select(
        "corpus", "doc_id", key, (F.col("tf") * F.col("idf")).alias("score")
    )


def pruned_entries(weights: DataFrame, key: str = "term", min_score: float = MIN_SCORE,
                   top_fraction: float = TOP_FRACTION) -> DataFrame:
    """``corpus, doc_id, kept``: per document, the kept ``(key, score)`` entries in key order.

    ``n`` counts the document's positive scores before the threshold; the budget is
    ``floor(top_fraction * n)`` (computed exactly as a fraction); among scores of at least
    ``min_score`` the budget highest are kept, equal scores keeping the smaller key first. Scores
    are compared rounded to ``RANK_DIGITS`` decimals, so values that are mathematically equal
    (``2 ln(5/3)`` and ``ln(25/9)``) tie whatever the last bit of the logarithm.
    """
    frac = Fraction(top_fraction).limit_denominator(1000)
    grouped = weights.groupBy("corpus", "doc_id").agg(
        F.collect_list(F.struct((-F.round("score", RANK_DIGITS)).alias("neg"), F.col(key).alias("k"),
                                F.col("score").alias("s"))).alias("_e")
    )
    n = F.size(F.filter("_e", lambda e: e["s"] > 0))
    budget = ((n * F.lit(frac.numerator)) / F.lit(frac.denominator)).cast("long")
    best_first = F.array_sort(F.filter("_e", lambda e: e["s"] >= F.lit(min_score)))
    kept = F.slice(best_first, 1, F.greatest(budget, F.lit(0)).cast("int"))
    in_key_order = F.array_sort(F.transform(kept, lambda e: F.struct(e["k"].alias("k"),
                                                                    e["s"].alias("s"))))
    return grouped.select("corpus", "doc_id", in_key_order.alias("kept"))


def pruned_weights(weights: DataFrame, min_score: float = MIN_SCORE,
                   top_fraction: float = TOP_FRACTION) -> DataFrame:
    """``corpus, doc_id, term, score``: the kept terms of every document."""
    kept = pruned_entries(weights, "term", min_score, top_fraction)
    return kept.select("corpus", "doc_id", F.explode("kept").alias("e")).select(
        "corpus", "doc_id", F.col("e.k").alias("term"), F.col("e.s").alias("score")
    )


def by_corpus(table: DataFrame, *columns: str) -> dict[str, tuple]:
    """``{corpus: columns}``, ordered by the first one, of a table with a row per used bucket of a corpus.

    A corpus has at most 2^18 buckets, however many documents it has. Numbers become numpy arrays, text an Arrow array.
    """
    found = {}
    for batch in table.groupBy("corpus").agg(F.collect_list(F.struct(*columns)).alias("rows")).toArrow().to_batches():
        for corpus, rows in zip(batch.column("corpus").to_pylist(), batch.column("rows")):
            parts = rows.values.flatten()
            order = np.argsort(parts[0].to_numpy())
            parts = [part.take(pa.array(order)) for part in parts]
            found[corpus] = tuple(part if pa.types.is_string(part.type) else part.to_numpy() for part in parts)
    return found


def weighted_vectors(counted: DataFrame, num_features: int = NUM_FEATURES, min_score: float = MIN_SCORE,
                     top_fraction: float = TOP_FRACTION) -> DataFrame:
    """``corpus, doc_id, size, indices, values``: one pruned sparse TF-IDF vector per document.

    ``counted`` is a written table of ``document_buckets``. Entries are kept as ``pruned_entries`` keeps them;
    documents without any (no terms, or nothing above the budget) get empty arrays.
    """
    idf = inverse_document_frequency(counted.select("corpus", F.explode("buckets").alias("bucket")), counted, key="bucket")
    share = Fraction(top_fraction).limit_denominator(1000)
    model = counted.sparkSession.sparkContext.broadcast(by_corpus(idf, "bucket", "idf"))
    kernel = partial(weigh_buckets, model=model, min_score=min_score, share=(share.numerator, share.denominator), digits=RANK_DIGITS)
    return counted.select("corpus", "doc_id", "buckets", "counts").mapInArrow(
        kernel, "corpus string, doc_id string, indices array<int>, values array<double>").select(
        "corpus", "doc_id", F.lit(num_features).cast("int").alias("size"), "indices", "values")


def document_vectors(docs: DataFrame, hashed_tf: DataFrame, num_features: int = NUM_FEATURES,
                     min_score: float = MIN_SCORE, top_fraction: float = TOP_FRACTION
                     ) -> DataFrame:
    """``weighted_vectors`` of all ``docs`` from a table with a row for each bucket of a document."""
    lists = hashed_tf.groupBy("corpus", "doc_id").agg(F.array_sort(F.collect_list(F.struct("bucket", "tf"))).alias("_e"))
    counted = docs.select("corpus", "doc_id").join(lists, ["corpus", "doc_id"], "left").select(
        "corpus", "doc_id", F.coalesce("_e.bucket", F.array().cast("array<int>")).alias("buckets"),
        F.coalesce("_e.tf", F.array().cast("array<bigint>")).alias("counts"))
    return weighted_vectors(counted, num_features, min_score, top_fraction)


def emerging_terms(docs: DataFrame, tf: DataFrame, years: DataFrame, early: tuple[int, int] = (2014, 2019),
                   recent: tuple[int, int] = (2020, 2024), top_n: int = 100) -> DataFrame:
    """``corpus, rank, term, early_docs, recent_docs, rise``: the terms on the rise in every corpus.

    ``rise`` is a term's share of the recent documents minus its share of the early ones. Only terms of
    ASCII letters with a positive rise are listed, ties in term order. ``years`` has ``id, year``.
    """
    is_early, is_recent = (F.col("year").between(*span) for span in (early, recent))
    dated = docs.select("corpus", "doc_id").join(
        years.where(is_early | is_recent).select(F.col("id").alias("doc_id"), is_recent.alias("_recent")), "doc_id")
    counts = [F.count_if(~F.col("_recent")), F.count_if("_recent")]
    totals = dated.groupBy("corpus").agg(counts[0].alias("_early"), counts[1].alias("_late"))
    found = (tf.where(is_ascii_word(F.col("term"))).join(dated, ["corpus", "doc_id"]).groupBy("corpus", "term")
             .agg(counts[0].alias("early_docs"), counts[1].alias("recent_docs"))
             .join(F.broadcast(totals.where("_early > 0 and _late > 0")), "corpus"))
    # The rise times both totals is a whole number, so equal rises tie exactly.
    scaled = F.col("recent_docs") * F.col("_early") - F.col("early_docs") * F.col("_late")
    order = Window.partitionBy("corpus").orderBy(F.desc("_scaled"), "term")
    return (found.withColumn("_scaled", scaled).where("_scaled > 0").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top_n)
            .select("corpus", "rank", "term", "early_docs", "recent_docs",
                    (F.col("recent_docs") / F.col("_late") - F.col("early_docs") / F.col("_early")).alias("rise")))


def key_phrases(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``corpus, phrase, count, papers, strength``: pairs of neighbouring words that a corpus uses as terms.

    Words are lemmatized tokens of letters only. Punctuation, numbers and stop words part them, line
    breaks do not. A pair is listed if it occurs more often than its two words would meet by chance,
    which is (pairs that start with the first * pairs that end with the second) / all pairs;
    ``strength`` is what it has beyond that, relative to the square root of its count.
    """
    pairs = _in_documents(count_pairs, docs, lemmas, stop_words,
                          "corpus string, firsts array<string>, seconds array<string>, counts array<bigint>")
    rows = pairs.select("corpus", F.explode(F.arrays_zip("firsts", "seconds", "counts")).alias("e"))
    counts = cut_lineage(rows.groupBy("corpus", F.col("e.firsts").alias("first"), F.col("e.seconds").alias("second")).agg(
        F.sum("e.counts").alias("count"), F.count(F.lit(1)).alias("papers")))
    total = lambda name, *keys: counts.groupBy("corpus", *keys).agg(F.sum("count").alias(name))
    found = (counts.join(total("starts", "first"), ["corpus", "first"]).join(total("ends", "second"), ["corpus", "second"])
             .join(F.broadcast(total("pairs")), "corpus"))
    # Compared as whole numbers, so that a pair exactly as frequent as expected is left out.
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    expected = F.col("starts").cast("double") * F.col("ends") / F.col("pairs")
    return found.where(whole("count") * whole("pairs") > whole("starts") * whole("ends")).select(
        "corpus", F.concat_ws(" ", "first", "second").alias("phrase"), "count", "papers",
        ((F.col("count") - expected) / F.sqrt("count")).alias("strength"))
