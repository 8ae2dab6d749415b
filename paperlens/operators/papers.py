"""Row-level operators over the snapshot: filters, tag and author explodes, corpora and sampling.

All filters are expressed with built-in column functions so they run inside generated code and
keep every column of the record (unknown fields pass through unchanged).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.functions.columns import (
    author_name,
    category_tags,
    submission_year,
    year_number,
)


def filter_archive(papers: DataFrame, archive: str = "cs") -> DataFrame:
    """Records with at least one tag starting with ``<archive>.`` (case-sensitive), all columns.

    ``physics.optics`` does not match ``cs``: the prefix must start the tag. A cheap ``contains``
    test runs first so the parquet reader can skip row groups before tags are split.
    """
    prefix = f"{archive}."
    return papers.where(
        F.col("categories").contains(prefix)
        & F.exists(category_tags(), lambda t: t.startswith(prefix))
    )


def filter_category(papers: DataFrame, category: str = "cs.DB", match: str = "token") -> DataFrame:
    """Records carrying one tag. ``match="token"`` compares whole tags exactly; ``"substring"``
    keeps any record whose tag list contains the text."""
    if match == "substring":
        return papers.where(F.col("categories").contains(category))
    return papers.where(
        F.col("categories").contains(category)
        & F.array_contains(category_tags(), F.lit(category))
    )


def paper_tag_years(papers: DataFrame) -> DataFrame:
    """``id, category, year``: one row per tag occurrence, empty tags included."""
    return papers.select(
        "id",
        F.explode(category_tags()).alias("category"),
        submission_year().alias("year"),
    )


def paper_author_years(papers: DataFrame) -> DataFrame:
    """``id, position, author, year``: one row per entry of ``authors_parsed``."""
    return papers.select(
        "id",
        F.posexplode("authors_parsed").alias("position", "_parts"),
        submission_year().alias("year"),
    ).select(
        "id",
        F.col("position").cast("int").alias("position"),
        author_name("_parts").alias("author"),
        "year",
    )


def classify_prefix(tag: str, prefixes: Sequence[str]):
    """The first of ``prefixes`` that the tag starts with, else null (plain text match)."""
    return F.get(
        F.filter(F.array(*[F.lit(p) for p in prefixes]), lambda p: F.col(tag).startswith(p)), 0
    )


def filter_years(df: DataFrame, start: int, end: int, year_col: str = "year") -> DataFrame:
    """Rows whose year (an integer column) lies in ``[start, end]``."""
    return df.where(F.col(year_col).between(start, end))


def numeric_years(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Replace a textual year by its integer value, dropping years that do not convert whole."""
    return df.withColumn(year_col, year_number(year_col)).where(F.col(year_col).isNotNull())


def latest_records(papers: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One record per id (within ``keys``): the greatest ``update_date`` (null lowest), then the
    greatest abstract (null as empty), then the greatest category list.

    A single partial aggregation per id, so a repeated id never gathers more than its own copies.
    """
    best = F.max(
        F.struct(
            F.col("update_date").alias("u"),
            F.coalesce(F.col("abstract"), F.lit("")).alias("a"),
            F.col("categories").alias("c"),
        )
    )
    return papers.groupBy(*keys, "id").agg(best.alias("_b")).select(
        *keys,
        F.col("id"),
        F.col("_b.a").alias("abstract"),
        F.col("_b.c").alias("categories"),
    )


def corpus_abstracts(papers: DataFrame, archive: str = "cs") -> DataFrame:
    """``corpus, doc_id, abstract``: one document per (subcategory tag, paper id).

    Records are first reduced to the latest per id; each distinct ``<archive>.`` tag of that record
    is a corpus. A null abstract becomes the empty string.
    """
    prefix = f"{archive}."
    # The latest record decides the tags, so every record of a paper that ever had one takes part.
    tagged = papers.where(F.col("categories").contains(prefix)).select("id").distinct()
    records = papers.select("id", "update_date", "abstract", "categories").join(tagged, "id", "left_semi")
    latest = latest_records(records)
    latest = latest.where(F.col("categories").contains(prefix))
    tags = F.array_distinct(F.filter(category_tags(), lambda t: t.startswith(prefix)))
    return latest.select(
        F.explode(tags).alias("corpus"),
        F.col("id").alias("doc_id"),
        "abstract",
    )


def corpus_documents(records: DataFrame) -> DataFrame:
    """``corpus, doc_id, abstract`` from records that already carry a ``corpus`` column (a folder
    of per-corpus exports): the latest record of each id within each corpus, null abstract as
    empty."""
    latest = latest_records(records.select("corpus", "id", "update_date", "abstract",
                                           "categories"), keys=("corpus",))
    return latest.select("corpus", F.col("id").alias("doc_id"), "abstract")


def sample_documents(docs: DataFrame, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """Repeatable Bernoulli sample of documents by a seeded hash of ``doc_id`` alone.

    The same doc_id is kept in all of its corpora or in none; the result does not depend on
    partitioning, unlike ``DataFrame.sample``.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col("doc_id"))
    u = F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)
    return docs.where(u < F.lit(float(fraction)))
