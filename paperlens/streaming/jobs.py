"""Structured Streaming versions of the count, export and parsing jobs.

Sources are file streams of arriving Parquet files (new metadata records, new result lines); every
query keeps its progress in a checkpoint folder, so a stopped job restarts where it left off.

* Counts are stateful streaming aggregations in update mode: each micro-batch emits only the keys
  whose totals changed. ``foreachBatch`` writes those rows to ``<out>/changes/batch=<id>``, replacing that
  folder if the batch is replayed after a failure, so the output is exactly once. The current table
  is the latest total per key (``read_current_counts``). Every ``FULL_EVERY`` batches the whole table
  is written as well, so that a reader needs one such table and the changes after it. Records are combined map-side before the
  shuffle, so a very hot key (one collaboration authoring a tenth of all records) is pre-aggregated
  in every task. No record is ever dropped for being late: there is no event-time watermark, and
  the state holds one row per key.
* Exports and parsed records use the file sink, whose commit log makes appends exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paperlens.functions.columns import author_name, category_tags, main_category, submission_year
from paperlens.operators.papers import filter_archive
from paperlens.sources import predictions as SP
from paperlens.sources.schema import PAPER_SCHEMA, PREDICTION_LINE_SCHEMA


FULL_EVERY = 50


def _stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None,
            file_filter: str | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def source_of(table_file_or_folder: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a table stored as one local file is watched through its
    folder with a file-name filter; a folder table is watched as it is."""
    if os.path.isfile(table_file_or_folder):
        return os.path.dirname(table_file_or_folder), os.path.basename(table_file_or_folder)
    return table_file_or_folder, None


def paper_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 file_filter: str | None = None, schema=PAPER_SCHEMA) -> DataFrame:
    """Metadata records arriving as Parquet files under the folder ``path``.

    A stream needs its schema in advance; pass the files' own to keep columns beyond the declared ones.
    """
    return _stream(spark, schema, path, max_files_per_trigger, file_filter)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                file_filter: str | None = None) -> DataFrame:
    """Result-file lines (``line_id, path, line_no, value``) arriving as Parquet files."""
    return _stream(spark, PREDICTION_LINE_SCHEMA, path, max_files_per_trigger, file_filter)


# ---------------------------------------------------------------- keyed counts


def year_keys(papers: DataFrame) -> DataFrame:
    return papers.select(submission_year().alias("year"))


def main_category_keys(papers: DataFrame) -> DataFrame:
    return papers.select(F.explode(category_tags()).alias("tag")).select(
        main_category("tag").alias("main_category")
    )


def author_keys(papers: DataFrame) -> DataFrame:
    return papers.select(F.explode("authors_parsed").alias("parts")).select(
        author_name("parts").alias("author")
    )


def start_counts(stream: DataFrame, keys: Callable[[DataFrame], DataFrame], out: str,
                 checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, full_every: int = FULL_EVERY) -> StreamingQuery:
    """Start a running count per key of ``keys(stream)``; changed totals go to ``out``, and all totals
    after every ``full_every`` batches."""
    keyed = keys(stream)
    counts = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, "changes", f"batch={batch_id}"))
        if (batch_id + 1) % full_every == 0:
            totals = read_current_counts(batch.sparkSession, out, keyed.columns, before=batch_id)
            totals.write.mode("overwrite").parquet(os.path.join(out, "totals", f"batch={batch_id}"))

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _full_batches(spark: SparkSession, out: str) -> list[int]:
    """Batches after which all totals were written to the end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(out, "totals", "batch=*", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return [int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found or []]


def read_current_counts(spark: SparkSession, out: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current total per key: the value written by the latest batch that changed it.

    Starts from the last whole table, of those written ``before`` a batch if one is given.
    """
    written = spark.read.parquet(os.path.join(out, "changes"))
    full = max((b for b in _full_batches(spark, out) if before is None or b < before), default=None)
    if full is not None:
        totals = spark.read.parquet(os.path.join(out, "totals", f"batch={full}")).withColumn("batch", F.lit(full))
        written = written.where(F.col("batch") > full).unionByName(totals)
    latest = F.max(F.struct(F.col("batch"), F.col("count"))).getField("count")
    return written.groupBy(*keys).agg(latest.alias("count"))


# ---------------------------------------------------------------- appends


def start_archive_export(stream: DataFrame, out: str, checkpoint: str, archive: str = "cs",
                         available_now: bool = True) -> StreamingQuery:
    """Append every arriving record with an ``<archive>.`` tag, whole, as JSON Lines."""
    writer = (
        filter_archive(stream, archive)
        .writeStream.format("json")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out)


def start_prediction_parsing(lines: DataFrame, records_out: str, rejects_out: str,
                             checkpoint: str, available_now: bool = True
                             ) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse arriving lines into records (Parquet) and send unusable lines to a quarantine
    (Parquet); two queries with their own checkpoints, each exactly once."""
    queries = []
    for name, df, out in (
        ("records", SP.prediction_records(lines), records_out),
        ("rejects", SP.prediction_rejects(lines), rejects_out),
    ):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", os.path.join(checkpoint, name))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start(out))
    return queries[0], queries[1]
