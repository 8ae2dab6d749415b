"""Further subcategories for papers, from the likeness of their abstracts to those already listed there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlens.operators import text as X
from paperlens.session import cut_lineage

DIGITS = 9


def unit_weights(papers: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``doc_id, term, weight``: TF-IDF vectors of length 1 over all of ``papers`` (``doc_id, abstract``).

    A paper whose every term is in all papers, or that has no terms, has no rows.
    """
    one_corpus = papers.select(F.lit("").alias("corpus"), "doc_id", "abstract")
    tf = cut_lineage(X.term_frequencies(one_corpus, lemmas, stop_words))
    scores = X.tfidf(tf, X.inverse_document_frequency(tf, one_corpus)).where("score > 0")
    length = F.sqrt(F.sum(F.col("score") * F.col("score")).over(Window.partitionBy("doc_id")))
    return scores.select("doc_id", "term", (F.col("score") / length).alias("weight"))


def crosslisting_suggestions(docs: DataFrame, lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``doc_id, suggested, fit, own_fit`` for papers that fit another corpus better than their own.

    ``docs`` has ``corpus, doc_id, abstract``, a paper once per corpus with one abstract. A paper's fit to
    a corpus is its mean cosine to all other papers there. The mean over unit vectors is one product with
    their sum, so papers are compared with corpora and never with each other. ``own_fit`` is the best
    of the paper's corpora, ``fit`` the best of the others, ties to the smallest name.
    """
    papers = cut_lineage(docs.groupBy("doc_id").agg(F.min("abstract").alias("abstract"), F.collect_set("corpus").alias("corpora")))
    listed = papers.select("doc_id", "corpora")
    units = cut_lineage(unit_weights(papers, lemmas, stop_words))
    sums = (units.join(listed, "doc_id").select(F.explode("corpora").alias("corpus"), "term", "weight")
            .groupBy("term", "corpus").agg(F.sum("weight").alias("total")))
    products = (units.join(sums, "term").groupBy("doc_id", "corpus")
                .agg(F.sum(F.col("weight") * F.col("total")).alias("product")))
    sizes = listed.select(F.explode("corpora").alias("corpus")).groupBy("corpus").agg(F.count(F.lit(1)).alias("n"))
    own = F.array_contains("corpora", F.col("corpus"))
    # A paper's cosine with itself is 1 and does not count.
    itself = own.cast("int")
    fit = F.when(F.col("n") > itself, F.round((F.col("product") - itself) / (F.col("n") - itself), DIGITS) + 0.0).otherwise(0.0)
    fits = (products.join(listed, "doc_id").join(F.broadcast(sizes), "corpus")
            .select("doc_id", "corpus", own.alias("own"), fit.alias("fit")))
    best = fits.groupBy("doc_id").agg(
        F.max(F.when(F.col("own"), F.col("fit"))).alias("own_fit"),
        F.min(F.when(~F.col("own"), F.struct((-F.col("fit")).alias("misfit"), "corpus"))).alias("other"))
    return best.where(-F.col("other.misfit") > F.col("own_fit")).select(
        "doc_id", F.col("other.corpus").alias("suggested"), (-F.col("other.misfit")).alias("fit"), "own_fit")
