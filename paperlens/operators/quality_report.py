"""Metadata records that the count and topic jobs would lose or miscount, by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.functions.columns import category_tags, submission_year

PROBLEMS = ["repeated_id", "no_category", "empty_tag", "unlabelled_tag", "no_year", "no_author",
            "unnamed_author", "no_abstract"]


def with_problems(papers: DataFrame, labels: DataFrame) -> DataFrame:
    """The records as they are, with an array ``problems`` that names what is wrong with each.

    ``labels`` lists every known ``category``.
    """
    repeated = papers.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("id", F.lit(True).alias("_repeated"))
    # Far fewer tag lists than records are different, so each is looked up once.
    unlabelled = (papers.select("categories").distinct().select("categories", F.explode(category_tags()).alias("category"))
                  .where("category != ''").join(labels, "category", "left_anti")
                  .select("categories", F.lit(True).alias("_unlabelled")).distinct())
    tags = F.coalesce(category_tags(), F.array().cast("array<string>"))
    named = F.filter(tags, lambda t: t != "")
    unnamed = F.exists("authors_parsed", lambda p: F.coalesce(F.get(p, 0).isNull() | F.get(p, 1).isNull(), F.lit(True)))
    checks = {
        "repeated_id": F.col("_repeated"),
        "no_category": F.size(named) == 0,
        "empty_tag": (F.size(named) > 0) & (F.size(named) < F.size(tags)),
        "unlabelled_tag": F.col("_unlabelled"),
        "no_year": ~F.coalesce(submission_year().rlike(r"^[0-9]{4}\z"), F.lit(False)),
        "no_author": F.coalesce(F.size("authors_parsed"), F.lit(0)) <= 0,
        "unnamed_author": unnamed,
        "no_abstract": F.coalesce("abstract", F.lit("")) == "",
    }
    found = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in PROBLEMS]))
    return (papers.join(repeated, "id", "left").join(unlabelled, "categories", "left")
            .select(*papers.columns, found.alias("problems")))


def count_problems(flagged: DataFrame, total: int) -> DataFrame:
    """``problem, records, share`` with one row for every problem, also for those no record has."""
    counts = flagged.select(F.explode("problems").alias("problem")).groupBy("problem").agg(F.count(F.lit(1)).alias("records"))
    every = flagged.sparkSession.createDataFrame([(name,) for name in PROBLEMS], "problem string")
    records = F.coalesce("records", F.lit(0))
    return every.join(counts, "problem", "left").select(
        "problem", records.alias("records"), F.try_divide(records, F.lit(total)).alias("share"))
