"""The paper catalogue: one current row per paper, loaded from raw metadata dumps.

Every load writes a new numbered version of the catalogue and readers take the newest complete one. An
interrupted load leaves no complete version, so the catalogue before it stays in use. Older versions stay
until the owner of the folder removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paperlens.functions.columns import category_tags, created_date, is_json_object
from paperlens.sources.schema import PAPER_SCHEMA

#: Scalar fields in the order of the catalogue's columns; undeclared ones follow, nested ones come last.
SCALARS = ["submitter", "authors", "title", "comments", "journal_ref", "doi", "report_no", "license", "abstract"]
NESTED = ["versions", "authors_parsed"]


def _fields(lines: DataFrame) -> dict[str, list[str]]:
    """Column name -> the spellings of that field in the dump. Spellings may differ in hyphens and case."""
    keys = lines.select(F.json_object_keys("value").alias("keys")).distinct().select(F.explode("keys")).distinct()
    declared = {f.name: f.name for f in PAPER_SCHEMA.fields}
    fields: dict[str, list[str]] = {name: [] for name in declared}
    names = dict(declared)
    for (key,) in sorted(keys.collect()):
        name = key.replace("-", "_")
        fields.setdefault(names.setdefault(name.lower(), name), []).append(key)
    return fields


def parse_papers(lines: DataFrame) -> DataFrame:
    """Records of a metadata dump with typed dates and tags, from ``lines(value)`` of one JSON object each.

    ``id, update_date, submitted, categories``, the other text fields, undeclared ones (as text, or as JSON
    where they are nested), ``versions, authors_parsed``. ``submitted`` is the day of the first listed version,
    ``categories`` the distinct tags in order.
    """
    fields = _fields(lines)
    types = {f.name: f.dataType for f in PAPER_SCHEMA.fields}
    schema = StructType([StructField(key, types.get(name, StringType())) for name, keys in fields.items() for key in keys])
    record = lines.select(F.from_json("value", schema).alias("record"))

    def value(name: str) -> Column:
        found = [F.col("record").getField(key) for key in fields[name]]
        return (F.coalesce(*found) if found else F.lit(None).cast(types[name])).alias(name)

    tags = F.array_distinct(F.filter(category_tags("categories"), lambda tag: tag != ""))
    extra = [name for name in fields if name not in types]
    return record.select(*map(value, fields)).select(
        "id", "update_date", created_date(F.get("versions", 0)["created"]).alias("submitted"),
        F.coalesce(tags, F.array().cast("array<string>")).alias("categories"), *SCALARS, *(f"`{name}`" for name in extra), *NESTED)


def latest_records(papers: DataFrame) -> DataFrame:
    """One row per ``id``: of several, the one whose other columns sort last, from left to right, nulls lowest."""
    rest = [f"`{name}`" for name in papers.columns if name != "id"]
    return papers.groupBy("id").agg(F.max(F.struct(*rest)).alias("record")).select("id", "record.*")


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbers of all versions under ``path`` and whether each is complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    at = lambda name: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/papers/_SUCCESS")
    return {int(name[8:]): files.exists(at(name)) for name in names if re.fullmatch(r"version-\d+", name)}


def load_catalogue(spark: SparkSession, dump: str, path: str) -> DataFrame:
    """Replace the catalogue under ``path`` by the records of a JSON Lines ``dump`` and return it.

    Lines that are not exactly one JSON object with an id are set aside (see ``read_quarantine``).
    """
    version = f"{path}/version-{max(_versions(spark, path), default=0) + 1}"
    lines = spark.read.text(dump).select(F.col("_metadata.file_path").alias("path"), "value")
    usable = is_json_object(F.col("value")) & F.get_json_object("value", "$.id").isNotNull()
    lines.where(~usable).write.parquet(f"{version}/quarantine")
    # Written last: its success marker makes the version complete.
    latest_records(parse_papers(lines.where(usable))).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{version}/papers")
    return read_catalogue(spark, path)


def _newest(spark: SparkSession, path: str) -> str:
    complete = [number for number, done in _versions(spark, path).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete catalogue under {path}")
    return f"{path}/version-{max(complete)}"


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete catalogue: one row per paper."""
    return spark.read.parquet(f"{_newest(spark, path)}/papers")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """``path, value``: the lines that the newest catalogue left out, with the file they come from."""
    return spark.read.parquet(f"{_newest(spark, path)}/quarantine")
