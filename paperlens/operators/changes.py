"""What changed between two metadata dumps, so that later jobs need only redo those papers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(previous: DataFrame, current: DataFrame, key: str = "id") -> DataFrame:
    """``<key>, change, fields`` for papers that were ``added``, ``removed`` or ``revised``.

    A paper is revised when its sets of distinct records differ; ``fields`` then lists the columns
    whose sets of distinct values differ, in alphabetical order. Every column of either dump counts,
    nested ones too, and one that a dump lacks is null there. The order of records and repeated
    records make no difference. Records are compared by 64-bit digests, only within one paper.
    """
    both = previous.withColumn("_new", F.lit(False)).unionByName(current.withColumn("_new", F.lit(True)),
                                                                 allowMissingColumns=True)
    fields = sorted(set(both.columns) - {key, "_new"})

    def digest(*columns):
        return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))

    def differs(i):
        old, new = (F.array_sort(F.collect_set(F.when(F.col("_new") == side, F.col(f"_{i}")))) for side in (False, True))
        return old != new

    digests = both.select(key, "_new", digest(*fields).alias("_all"),
                          *[digest(name).alias(f"_{i}") for i, name in enumerate(fields)])
    papers = digests.groupBy(key).agg(
        F.bool_or(~F.col("_new")).alias("_old"), F.bool_or("_new").alias("_now"), differs("all").alias("_revised"),
        F.array_compact(F.array(*[F.when(differs(i), F.lit(name)) for i, name in enumerate(fields)])).alias("_fields"))
    change = (F.when(~F.col("_old"), "added").when(~F.col("_now"), "removed").when(F.col("_revised"), "revised"))
    return papers.withColumn("change", change).where("change is not null").select(
        key, "change", F.when(F.col("change") == "revised", F.col("_fields"))
        .otherwise(F.array().cast("array<string>")).alias("fields"))
