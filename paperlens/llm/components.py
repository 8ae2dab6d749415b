"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges(a, b)``; a component is its smallest vertex.

    Each round points every vertex at its smallest neighbour (or itself), follows the pointers twice,
    and replaces both ends of every edge by what they point at. Edges inside one target vanish, so the
    table shrinks quickly, long chains included. Minima are pre-aggregated in every task and the
    relabelling joins can be split, so a vertex with very many neighbours loads no single task. A
    graph without edges gives an empty table.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select("a", "b").distinct()
    pointers: list[DataFrame] = []
    while True:
        edges = work.save(edges, f"{name}-edges-{len(pointers)}")
        if edges.isEmpty():
            break
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        nearest = both.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("to"))
        nearest = nearest.select("vertex", F.least("vertex", "to").alias("to"))
        nearest = work.save(nearest, f"{name}-nearest-{len(pointers)}")
        moved = work.save(_follow(_follow(nearest, nearest), nearest), f"{name}-moved-{len(pointers)}")
        pointers.append(moved)
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(moved.select(F.col("vertex").alias(end), F.col("to").alias(f"{end}_to")), end)
        edges = (ends.select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                 .where("a != b").distinct())
    if not pointers:
        return spark.createDataFrame([], "vertex long, component long")
    labels = pointers[0]
    for later in pointers[1:]:
        labels = _follow(labels, later)
    return labels.select("vertex", F.col("to").alias("component"))


def _follow(pointers: DataFrame, onward: DataFrame) -> DataFrame:
    """Replace each target by what ``onward`` makes of it; targets it does not list stay."""
    onward = onward.select(F.col("vertex").alias("to"), F.col("to").alias("next"))
    return (pointers.join(onward, "to", "left")
            .select("vertex", F.coalesce("next", "to").alias("to")))
