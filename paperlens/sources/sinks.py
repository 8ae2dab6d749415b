"""Distributed writers. Every writer replaces its target folder on rerun.

No writer funnels data through the driver. ``single_file=True`` reproduces the one-part-file output
of a small count table; it is meant only for tables whose size is bounded by a key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_jsonl(df: DataFrame, path: str, single_file: bool = False, sort_by=None) -> None:
    """Overwrite ``path`` with JSON Lines.

    ``sort_by`` keeps rows in that order across part files (a global range-partitioned sort, so part
    0 holds the first rows); ``single_file`` gathers a small result into one part file, sorted there.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        out = out if sort_by is None else out.sortWithinPartitions(*sort_by)
    elif sort_by is not None:
        out = out.orderBy(*sort_by)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def export_by_category(tagged: DataFrame, path: str, category_col: str = "category") -> None:
    """Write whole records to one JSON Lines folder per category (``<path>/category=<tag>``).

    ``tagged`` has one row per (record, category); a record with several categories lands in each
    folder. Rows are rebalanced by category first so each task writes few files; adaptive
    execution splits a category too large for one task (one tag may carry a third of all
    records), so no category is funnelled through a single task.
    """
    (
        tagged.hint("rebalance", category_col)
        .write.mode("overwrite")
        .partitionBy(category_col)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def write_predictions(predictions: DataFrame, path: str, one_file_per_corpus: bool = False
                      ) -> None:
    """Keyword predictions as JSON Lines, one folder per corpus: keywords, scores, cluster.

    By default a large corpus is split over several part files. ``one_file_per_corpus`` writes
    each corpus's folder as a single part file instead; that sends a whole corpus through one
    task, so it suits outputs whose largest corpus fits one task.
    """
    records = predictions.select("corpus", "keywords", "scores", "cluster")
    spread = records.repartition("corpus") if one_file_per_corpus else records.hint(
        "rebalance", "corpus")
    (
        spread
        .write.mode("overwrite")
        .partitionBy("corpus")
        .json(path)
    )


def write_projection(points: DataFrame, path: str) -> None:
    """2-D projection as CSV with header ``X1,X2,Cluster``, one folder per corpus."""
    (
        points.select("corpus", "X1", "X2", F.col("cluster").alias("Cluster"))
        .hint("rebalance", "corpus")
        .write.mode("overwrite")
        .partitionBy("corpus")
        .option("header", "true")
        .csv(path)
    )


def write_keywords(report: DataFrame, path: str, legacy_header: bool = False) -> None:
    """Keyword report as CSV with header, one folder per (corpus, scope), rows in rank order.

    ``legacy_header`` writes the count under the old column name ``Average Score``.
    """
    count_name = "Average Score" if legacy_header else "count"
    (
        report.select(
            "corpus",
            "scope",
            "rank",
            F.col("keyword").alias("Keyword"),
            F.col("count").alias(count_name),
        )
        .repartition("corpus", "scope")
        .sortWithinPartitions("corpus", "scope", "rank")
        .drop("rank")
        .write.mode("overwrite")
        .partitionBy("corpus", "scope")
        .option("header", "true")
        .csv(path)
    )
