"""Count, ranking and trend jobs over the metadata snapshot.

Each job takes the folder holding the tables and returns its result as a DataFrame; where the job
publishes a table, an ``out`` folder may be given and is replaced on rerun. Jobs that build on an
earlier job's output (main categories -> category-year counts, subcategory list -> subcategory-year
counts) take that output as a DataFrame, so one plan covers the chain.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.operators import authors as A
from paperlens.operators import counts as C
from paperlens.operators import papers as P
from paperlens.operators import quality_report as Q
from paperlens.operators import relations as R
from paperlens.operators import trends as T
from paperlens.session import scratch_folder
from paperlens.sources.sinks import export_by_category, write_jsonl
from paperlens.sources.tables import read_papers, read_table, read_whole_papers

log = logging.getLogger(__name__)


def report_shape(name: str, df: DataFrame) -> None:
    """Log the number of records and columns of ``df`` and the type of each column."""
    shape = C.dataset_shape(df).first()
    fields = "\n".join(f"  {f.name}: {f.dataType.simpleString()}" for f in df.schema.fields)
    log.info("%s: %d records, %d columns\n%s", name, shape["n_rows"], shape["n_columns"], fields)


# ---------------------------------------------------------------- flattened inputs

def paper_tag_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence with the record's first-version year."""
    return P.paper_tag_years(read_papers(spark, data_dir))


def paper_author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author entry with the joined name and first-version year."""
    return P.paper_author_years(read_papers(spark, data_dir))


# ---------------------------------------------------------------- counts

def paper_year_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records per first-version year; written as JSON Lines to ``out`` when given."""
    result = C.papers_per_year(read_papers(spark, data_dir))
    if out:
        write_jsonl(result, out, single_file=True, sort_by=["year"])
    return result


def author_paper_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Authorships per author name; written as JSON Lines to ``out`` when given."""
    result = C.papers_per_author(read_papers(spark, data_dir))
    if out:
        write_jsonl(result, out)
    return result


def author_year_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Authorships per author name and first-version year."""
    result = C.papers_per_author_year(read_papers(spark, data_dir))
    if out:
        write_jsonl(result, out)
    return result


def main_category_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Tag occurrences per main category, largest first."""
    result = C.main_category_counts(read_papers(spark, data_dir))
    if out:
        write_jsonl(result, out, single_file=True, sort_by=[F.desc("count"), "main_category"])
    return result


def main_category_year_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                              main_categories: DataFrame | None = None) -> DataFrame:
    """Tag occurrences per main category and year, ordered by both.

    ``main_categories`` (for example ``main_category_counts`` read back) restricts the output to
    the listed main categories; by default every main category present is kept.
    """
    papers = read_papers(spark, data_dir)
    result = C.main_category_year_counts(papers)
    if main_categories is not None:
        result = result.join(main_categories.select("main_category"), "main_category",
                             "left_semi").orderBy(F.asc("main_category"),
                                                  F.asc_nulls_first("year"))
    if out:
        write_jsonl(result, out, single_file=True, sort_by=["main_category", "year"])
    return result


def prefix_category_year_counts(spark: SparkSession, data_dir: str,
                                prefixes: Sequence[str] | None = None) -> DataFrame:
    """Tags per year under a caller-ordered prefix list (first matching prefix wins)."""
    return C.prefix_category_year_counts(read_papers(spark, data_dir), prefixes)


def cs_subcategories(spark: SparkSession, data_dir: str, archive: str = "cs") -> DataFrame:
    """Distinct computing subcategory tags."""
    return C.subcategories(read_papers(spark, data_dir), archive)


def cs_subcategory_year_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                               archive: str = "cs") -> DataFrame:
    """Subcategory tag occurrences per year, restricted to the archive's subcategory list."""
    result = C.cs_subcategory_year_counts(read_papers(spark, data_dir), archive)
    if out:
        write_jsonl(result, out, single_file=True, sort_by=["category", "year"])
    return result


def category_papers(spark: SparkSession, data_dir: str, category: str = "cs.DB") -> DataFrame:
    """Whole records carrying one subcategory tag."""
    return P.filter_category(read_whole_papers(spark, data_dir), category)


def cs_paper_export(spark: SparkSession, data_dir: str, out: str | None = None,
                    archive: str = "cs") -> DataFrame:
    """Whole records with a computing tag; written as JSON Lines to ``out`` when given. Their number
    and columns are logged."""
    result = P.filter_archive(read_whole_papers(spark, data_dir), archive)
    report_shape(f"{archive} records", result)
    if out:
        write_jsonl(result, out)
    return result


def cs_subcategory_export(spark: SparkSession, data_dir: str, out: str | None = None,
                          archive: str = "cs") -> DataFrame:
    """Records per computing subcategory; with ``out``, each subcategory's whole records are
    written to their own folder ``<out>/category=<tag>`` (cross-listed records to each)."""
    papers = read_whole_papers(spark, data_dir)
    if out:
        prefix = f"{archive}."
        tagged = P.filter_archive(papers, archive).withColumn(
            "category",
            F.explode(F.array_distinct(F.filter(F.split("categories", " "),
                                                lambda t: t.startswith(prefix)))),
        )
        export_by_category(tagged, out)
    return C.subcategory_counts(papers, archive)


def snapshot_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records and of top-level columns."""
    return C.dataset_shape(read_papers(spark, data_dir))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column count, mean, stddev, min, approximate quartiles and max of the scalar columns.

    Numeric statistics use the values that convert to a double; the quartiles are Spark's
    approximate percentiles. The number of records and the schema are logged.
    """
    papers = read_papers(spark, data_dir)
    report_shape("snapshot", papers)
    scalar = [f.name for f in papers.schema.fields if f.dataType.simpleString() == "string"]
    return papers.select(*scalar).summary(
        "count", "mean", "stddev", "min", "25%", "50%", "75%", "max"
    )


# ---------------------------------------------------------------- labelled counts

def labelled_main_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-category tag counts with the readable name where one is known."""
    counts = C.main_category_counts(read_papers(spark, data_dir))
    labels = read_table(spark, data_dir, "category_labels")
    return C.label_categories(counts, labels, on="main_category").select(
        "main_category", "count", "label"
    )


def labelled_cs_subcategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per computing subcategory with the readable name where one is known."""
    counts = C.subcategory_counts(read_papers(spark, data_dir))
    labels = read_table(spark, data_dir, "category_labels")
    return C.label_categories(counts, labels).select("category", "count", "label")


def subcategory_label_trends(spark: SparkSession, data_dir: str, archive: str = "cs"
                             ) -> DataFrame:
    """Yearly tag-count series of every computing subcategory with its readable name attached
    (null where none is known): ``category, label, year, count`` with integer years, ordered by
    subcategory and year, for labelled trend charts."""
    counts = C.cs_subcategory_year_counts(read_papers(spark, data_dir), archive)
    series = T.year_series(counts, key="category")
    labels = read_table(spark, data_dir, "category_labels")
    return C.label_categories(series, labels).select(
        "category", "label", F.col("year").cast("int"), "count"
    ).orderBy("category", "year")


# ---------------------------------------------------------------- rankings and trends

def yearly_paper_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per integer year, ordered by year."""
    return T.year_series(C.papers_per_year(read_papers(spark, data_dir))).select(
        F.col("year").cast("int"), "count"
    )


def top_authors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n author names with the most authorships."""
    return T.top_n(C.papers_per_author(read_papers(spark, data_dir)), "author", n).select(
        F.col("rank").cast("int"), "author", "count"
    )


def top_author_trends(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Yearly authorship series of the n most prolific names."""
    papers = read_papers(spark, data_dir)
    return T.top_author_trends(C.papers_per_author_year(papers), C.papers_per_author(papers), n)


def top_main_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n main categories with the most tags."""
    return T.top_n(C.main_category_counts(read_papers(spark, data_dir)), "main_category", n).select(
        F.col("rank").cast("int"), "main_category", "count"
    )


def top_category_trends(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Yearly tag series of the n largest main categories, all years."""
    return T.top_category_trends(C.main_category_year_counts(read_papers(spark, data_dir)), n)


def recent_category_trends(spark: SparkSession, data_dir: str, n: int = 10, start: int = 2004,
                           end: int = 2024) -> DataFrame:
    """Yearly tag series from ``start`` to ``end`` of the n main categories largest over all
    years: how did the largest research fields grow?"""
    return T.top_category_trends(
        C.main_category_year_counts(read_papers(spark, data_dir)), n, start, end
    )


def year_by_category_matrix(spark: SparkSession, data_dir: str, n: int = 10, start: int = 2004,
                            end: int = 2024) -> DataFrame:
    """Year x main-category matrix (long form), gaps as zero."""
    return T.year_by_category_matrix(
        C.main_category_year_counts(read_papers(spark, data_dir)), n, start, end
    )


def top_cs_subcategories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n computing subcategories carried by most records."""
    return T.top_n(C.subcategory_counts(read_papers(spark, data_dir)), "category", n).select(
        F.col("rank").cast("int"), "category", "count"
    )


def category_by_year_matrix(spark: SparkSession, data_dir: str, n: int = 5, start: int = 2014,
                            end: int = 2024) -> DataFrame:
    """Subcategory x year heatmap (long form) for the n largest subcategories, gaps left empty."""
    papers = read_papers(spark, data_dir)
    return T.category_by_year_matrix(
        C.cs_subcategory_year_counts(papers), C.subcategory_counts(papers), n, start, end
    )


# ---------------------------------------------------------------- relations and data quality

def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly research fields overlap, from papers listed under two tags at once."""
    return R.category_overlap(read_papers(spark, data_dir))


def collaboration_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors who write together, with their number of shared papers and the years these span."""
    return R.collaboration_network(read_papers(spark, data_dir))


def field_author_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many authors of a field are new to research, came from other fields or published in it before."""
    return R.field_author_inflow(read_papers(spark, data_dir))


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author name with the person it stands for, so that papers count per person instead of per spelling."""
    return A.author_identities(read_papers(spark, data_dir))


def snapshot_quality_report(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records that other jobs would lose or miscount, by cause.

    Those records are written whole, with the names of their problems, to the new folder
    ``quarantine``, by default one under the shared checkpoint folder.
    """
    papers = read_whole_papers(spark, data_dir)
    quarantine = quarantine or scratch_folder(spark, "quarantined-papers")
    flagged = Q.with_problems(papers, read_table(spark, data_dir, "category_labels"))
    flagged.where("size(problems) > 0").write.parquet(quarantine)
    return Q.count_problems(spark.read.parquet(quarantine), papers.count())
