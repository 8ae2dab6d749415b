"""Readers for the snapshot and its companion tables.

Tables live in one folder as ``<name>.parquet``; metadata dumps in JSON Lines are read with the same
declared schema, so both formats give identical DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paperlens.functions.columns import corpus_name, submission_year
from paperlens.sources.schema import HYPHENED_FIELDS, PAPER_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata snapshot ``paper_meta`` with the declared nested schema."""
    return read_table(spark, data_dir, "paper_meta")


def read_whole_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata snapshot with every column its files have, for exports of whole records."""
    return spark.read.parquet(table_path(data_dir, "paper_meta"))


def read_papers_json(spark: SparkSession, path: str, schema=PAPER_SCHEMA) -> DataFrame:
    """A JSON Lines metadata dump. With ``schema=None`` the schema is inferred (an extra pass).

    Public dumps spell some fields with a hyphen (``journal-ref``); their values come out under the
    declared name.
    """
    if schema is None:
        return spark.read.json(path)
    hyphened = {f.name: f.name.replace("_", "-") for f in schema.fields if f.name in HYPHENED_FIELDS}
    both = StructType([*schema.fields, *(StructField(name, StringType()) for name in hyphened.values())])
    return spark.read.schema(both).json(path).select(
        *(F.coalesce(f.name, F.col(f"`{hyphened[f.name]}`")).alias(f.name) if f.name in hyphened else F.col(f.name)
          for f in schema.fields))


def read_counts(spark: SparkSession, path: str, schema) -> DataFrame:
    """An earlier job's count table written as JSON Lines, read back with its declared schema."""
    return spark.read.schema(schema).json(path)


def read_corpora(spark: SparkSession, folder: str, layout: str = "folders",
                 category_col: str = "category", schema=PAPER_SCHEMA) -> DataFrame:
    """Whole records of a folder of per-corpus JSON Lines, with a ``corpus`` column.

    ``layout="folders"`` reads one sub-folder ``<category_col>=<tag>`` per corpus, as
    ``export_by_category`` writes them; the corpus comes from partition discovery, so a filter on
    it prunes whole folders. ``layout="files"`` reads every ``*.json`` file directly in ``folder``
    as its own corpus, named by the file name without its last extension (``cs.PF.json`` is
    ``cs.PF``). Both are one distributed scan with the declared schema.
    """
    if layout == "folders":
        full = StructType(list(schema.fields) + [StructField(category_col, StringType())])
        df = spark.read.schema(full).json(folder)
        return df.withColumnRenamed(category_col, "corpus")
    if layout == "files":
        df = spark.read.schema(schema).option("pathGlobFilter", "*.json").json(folder)
        return df.withColumn("corpus", corpus_name(F.col("_metadata.file_path")))
    raise ValueError(f"unknown layout {layout}")


def register_views(papers: DataFrame, prefix: str = "") -> list[str]:
    """Expose the snapshot to SQL as three temporary views and return their names:

    * ``<prefix>papers``: the records as they are,
    * ``<prefix>paper_tags``: ``id, category, year``, one row per tag (split at every space),
    * ``<prefix>paper_authors``: ``id, position, parts, year``, one row per author entry.

    ``year`` is the first version's year as text. The views are plans, not copies; a query over
    them is optimised together with the scan.
    """
    names = [f"{prefix}papers", f"{prefix}paper_tags", f"{prefix}paper_authors"]
    papers.createOrReplaceTempView(names[0])
    papers.select(
        "id", F.explode(F.split("categories", " ")).alias("category"),
        submission_year().alias("year"),
    ).createOrReplaceTempView(names[1])
    papers.select(
        "id", F.posexplode("authors_parsed").alias("position", "parts"),
        submission_year().alias("year"),
    ).createOrReplaceTempView(names[2])
    return names
