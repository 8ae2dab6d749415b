"""Streaming jobs run over a table folder until every record present has been processed.

Each run takes fresh output and checkpoint folders under the session's shared checkpoint folder;
pointing a job at an existing checkpoint resumes it instead (see ``paperlens.streaming.jobs``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paperlens.session import scratch_folder
from paperlens.sources.tables import read_whole_papers, table_path
from paperlens.streaming import jobs as S


def _src(data_dir: str, name: str):
    folder, name_filter = S.source_of(table_path(data_dir, name))
    return folder, None, name_filter


def _counts(spark: SparkSession, data_dir: str, keys, key_names, purpose: str) -> DataFrame:
    root = scratch_folder(spark, purpose)
    q = S.start_counts(S.paper_stream(spark, *_src(data_dir, "paper_meta")), keys,
                       os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return S.read_current_counts(spark, os.path.join(root, "out"), key_names)


def stream_paper_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per first-version year, kept current as records arrive."""
    return _counts(spark, data_dir, S.year_keys, ["year"], "paper-year-counts")


def stream_main_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per main category, kept current as records arrive."""
    return _counts(spark, data_dir, S.main_category_keys, ["main_category"],
                   "main-category-counts")


def stream_author_paper_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorships per author name, kept current as records arrive."""
    return _counts(spark, data_dir, S.author_keys, ["author"], "author-paper-counts")


def stream_cs_paper_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving computing records appended, whole and exactly once, to a JSON Lines folder."""
    root = scratch_folder(spark, "cs-paper-export")
    out = os.path.join(root, "out")
    schema = read_whole_papers(spark, data_dir).schema
    papers = S.paper_stream(spark, *_src(data_dir, "paper_meta"), schema=schema)
    q = S.start_archive_export(papers, out, os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return spark.read.schema(schema).json(out)


def stream_prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving result lines parsed into records, bad lines quarantined, exactly once."""
    root = scratch_folder(spark, "prediction-records")
    records, rejects = S.start_prediction_parsing(
        S.line_stream(spark, *_src(data_dir, "prediction_lines")),
        os.path.join(root, "records"), os.path.join(root, "rejects"),
        os.path.join(root, "checkpoint"),
    )
    records.awaitTermination()
    rejects.awaitTermination()
    return spark.read.parquet(os.path.join(root, "records"))
