"""Aggregations over the snapshot: records per year, authorships, category tag counts, shape, profile.

Each count is one ``groupBy`` with partial (map-side) aggregation, so a hot key - a collaboration
that authors a tenth of all records, or one dominant tag - is combined inside every task before the
shuffle and never gathers its raw rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.functions.columns import category_tags, main_category, submission_year
from paperlens.operators.papers import classify_prefix, paper_author_years, paper_tag_years


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def papers_per_year(papers: DataFrame) -> DataFrame:
    """``year, count``: records by the year text of their first version (null year kept)."""
    return _count(papers.select(submission_year().alias("year")), "year")


def papers_per_author(papers: DataFrame) -> DataFrame:
    """``author, count``: authorships per author name (null name kept as its own row)."""
    return _count(paper_author_years(papers).select("author"), "author")


def papers_per_author_year(papers: DataFrame) -> DataFrame:
    """``author, year, count``: authorships per name and first-version year."""
    return _count(paper_author_years(papers).select("author", "year"), "author", "year")


def main_category_counts(papers: DataFrame) -> DataFrame:
    """``main_category, count``: tag occurrences per main category, largest first.

    Tags are counted, not records: ``cs.AI cs.LG`` adds 2 to ``cs``.
    """
    tags = papers.select(F.explode(category_tags()).alias("tag"))
    counts = _count(tags.select(main_category("tag").alias("main_category")), "main_category")
    return counts.orderBy(F.desc("count"), F.asc("main_category"))


def main_category_year_counts(papers: DataFrame) -> DataFrame:
    """``main_category, year, count``: tag occurrences per main category and year, ordered by
    both with the null year first. Each tag goes to its own main category only."""
    tags = paper_tag_years(papers).select(main_category("category").alias("main_category"), "year")
    return _count(tags, "main_category", "year").orderBy(
        F.asc("main_category"), F.asc_nulls_first("year")
    )


def prefix_category_year_counts(
    papers: DataFrame, prefixes: Sequence[str] | None = None
) -> DataFrame:
    """``main_category, year, count`` with each tag labelled by the first listed prefix it starts
    with (plain text, so ``math`` listed first claims ``math-ph`` tags); unmatched tags drop.

    Without ``prefixes`` the main categories in ``main_category_counts`` order are used. Tags are
    counted first, so only one row per tag and year is labelled.
    """
    counts = _count(paper_tag_years(papers).select("category", "year"), "category", "year")
    if prefixes is None:
        listed = counts.groupBy(main_category("category").alias("main_category")).agg(F.sum("count").alias("tags"))
        starts = counts.select("category").distinct().select(
            "category", F.explode(F.sequence(F.lit(0), F.length("category"))).alias("n")
        ).select("category", F.left("category", "n").alias("main_category"))
        first = F.min(F.struct((-F.col("tags")).alias("order"), "main_category"))["main_category"]
        labels = starts.join(listed, "main_category").groupBy("category").agg(first.alias("main_category"))
        labelled = counts.join(labels, "category")
    elif prefixes:
        labelled = counts.withColumn("main_category", classify_prefix("category", prefixes))
    else:
        labelled = counts.withColumn("main_category", F.lit(None).cast("string"))
    return (labelled.where(F.col("main_category").isNotNull()).groupBy("main_category", "year")
            .agg(F.sum("count").alias("count"))
            .orderBy(F.asc("main_category"), F.asc_nulls_first("year")))


def subcategories(papers: DataFrame, archive: str = "cs") -> DataFrame:
    """``category``: distinct tags starting with ``<archive>.``."""
    prefix = f"{archive}."
    tags = papers.where(F.col("categories").contains(prefix)).select(
        F.explode(category_tags()).alias("category")
    )
    return tags.where(F.col("category").startswith(prefix)).distinct()


def subcategory_counts(papers: DataFrame, archive: str = "cs") -> DataFrame:
    """``category, count``: records carrying each ``<archive>.`` tag; a tag listed twice in one
    record counts once, repeated records each time."""
    prefix = f"{archive}."
    tags = papers.where(F.col("categories").contains(prefix)).select(
        F.explode(
            F.array_distinct(F.filter(category_tags(), lambda t: t.startswith(prefix)))
        ).alias("category")
    )
    return _count(tags, "category")


def subcategory_year_counts(papers: DataFrame, allowed: DataFrame) -> DataFrame:
    """``category, year, count``: tag occurrences per allowed tag and year, ordered by both.

    ``allowed`` is a one-column table of tags (for example ``subcategories``); the restriction is a
    left-semi join, which Spark broadcasts when the list is small.
    """
    tags = paper_tag_years(papers).select("category", "year")
    kept = tags.join(allowed.select("category"), "category", "left_semi")
    return _count(kept, "category", "year").orderBy(F.asc("category"), F.asc_nulls_first("year"))


def cs_subcategory_year_counts(papers: DataFrame, archive: str = "cs") -> DataFrame:
    """``subcategory_year_counts`` over the archive's own subcategory list."""
    prefix = f"{archive}."
    rel = papers.where(F.col("categories").contains(prefix))
    return subcategory_year_counts(rel, subcategories(rel, archive))


def dataset_shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns``: record count and number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def key_totals(counts: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """``key, total``: a count table rolled up to one total per key."""
    return counts.groupBy(key).agg(F.sum(count_col).alias("total"))


def label_categories(df: DataFrame, labels: DataFrame, on: str = "category") -> DataFrame:
    """Attach the readable ``label`` of each code; codes without a label keep a null label.

    The label table is a small dimension, so the left join is a broadcast hash join once Spark
    sees its size.
    """
    lab = labels.select(F.col("category").alias(on), "label")
    return df.join(lab, on, "left")
