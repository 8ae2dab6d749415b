"""Intermediate tables of a multi-step operator, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paperlens.session import scratch_folder


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def all_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df``, whatever characters their names have."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def map_whole_rows(df: DataFrame, run: Callable, schema: StructType) -> DataFrame:
    """``df.mapInArrow(run, schema)`` for column names of any characters, dots included.

    ``run`` sees the columns in their order, named by number, and returns them the same way.
    """
    numbered = StructType([StructField(f"c{i}", f.dataType, f.nullable) for i, f in enumerate(schema.fields)])
    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(run, numbered).toDF(*schema.names)


class Workspace:
    """A new folder for the intermediate tables of one run.

    A saved table cuts the lineage: a lost executor costs the running tasks only, not the steps that
    made the table. The folder lies under ``spark.checkpoint.dir``, so every executor can read it.
    Tables that later steps no longer need are dropped with ``drop``; those behind a returned
    DataFrame stay until the owner of the checkpoint folder clears it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_folder(spark, purpose)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote; other names are ignored."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in self._made.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._made.discard(name)
