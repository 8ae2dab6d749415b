"""The prefix trie of all conversations: which openings they share, and what sharing them saves.

Turns are hashed by their content and place, so the xor of the first d hashes names a sequence of d
turns. Conversations are first grouped by whole blocks of turns: members that agree up to the start of a
block and in the block fall together, copies by the thousand become one row. Only where the blocks
that follow one opening differ are they taken apart turn by turn to find where they part.

Sums over subtrees need no walk through the tree. Every node belongs to its smallest member, so what
hangs below a node is what its members own, less what its own conversation owns above it.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paperlens.llm.mixing import word_count
from paperlens.llm.workspace import Workspace

BLOCK_TURNS = 4
#: Rows of one conversation that a window sees at once are at most this many, as far as numbers are distinct.
STRETCH_BITS = 10
#: Ids that one row lists are at most two to this power.
ID_BITS = 12

BLOCK = ["block", "a", "b"]
NODE = ["depth", "a", "b"]


def running(rows: DataFrame, key: str, order: list[Column], stretch: Column, sums: dict[str, Column],
            xor: bool = False) -> DataFrame:
    """Add the running sum, or xor, of some values over the rows of each ``key``, each row included.

    ``stretch`` cuts a key into consecutive ranges. Each is summed up on its own and then gets what the
    ranges before it hold, so a key with very many rows is spread over many tasks.
    """
    total = F.bit_xor if xor else F.sum
    inside = Window.partitionBy(key, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"stretch": stretch, **{f"{name}_of": value for name, value in sums.items()}})
    before = (rows.groupBy(key, "stretch").agg(*(total(f"{name}_of").alias(name) for name in sums))
              .select(key, "stretch", *(total(name).over(earlier).alias(f"{name}_before") for name in sums))
              .where(F.col(f"{next(iter(sums))}_before").isNotNull()))
    rows = rows.withColumns({name: total(f"{name}_of").over(inside) for name in sums}).join(before, [key, "stretch"], "left")
    for name in sums:
        known = F.coalesce(f"{name}_before", F.lit(0))
        rows = rows.withColumn(name, F.col(name).bitwiseXOR(known) if xor else F.col(name) + known)
    return rows.drop("stretch", *(f"{name}_{end}" for name in sums for end in ("of", "before")))


def _blocks(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``(conv_id, block, turns, a, b, end_a, end_b)``: names of the openings before and after each block."""
    place = F.coalesce("turn", F.lit(-(1 << 62)))
    placed = running(turns, "conv_id", [F.col("turn").asc_nulls_first(), F.col("digest")],
                     F.shiftright(place, STRETCH_BITS), {"depth": F.lit(1).cast("long")})
    # Every conversation starts with a turn without text, the root.
    root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("digest"), F.lit(0).cast("long").alias("words"))
    hashed = placed.select("conv_id", "depth", "digest", "words").union(root).select(
        "conv_id", F.expr(f"depth div {BLOCK_TURNS}").alias("block"),
        F.struct("depth", F.xxhash64("depth", "digest").alias("a"), F.xxhash64("digest", "depth").alias("b"), "words").alias("turn"))
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.bit_xor("turn.a").alias("own_a"), F.bit_xor("turn.b").alias("own_b"))
    ends = running(blocks, "conv_id", [F.col("block")], F.shiftright("block", STRETCH_BITS),
                   {"end_a": F.col("own_a"), "end_b": F.col("own_b")}, xor=True)
    return ends.select("conv_id", "block", "turns", F.col("end_a").bitwiseXOR(F.col("own_a")).alias("a"),
                       F.col("end_b").bitwiseXOR(F.col("own_b")).alias("b"), "end_a", "end_b")


def _refine(groups: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """The nodes inside groups of equal blocks, ``(depth, a, b, own_a, own_b, words)`` and ``totals``.

    A block without a sibling (``alone``) gives its nodes as they are; the others are added up node by node.
    """
    def upto(name: str):
        return lambda i: F.aggregate(F.slice("turns", F.lit(1), i + 1), F.col(name), lambda x, t: x.bitwiseXOR(t[name]))

    node = F.transform("turns", lambda t, i: F.struct(
        t["depth"].alias("depth"), upto("a")(i).alias("a"), upto("b")(i).alias("b"),
        t["a"].alias("own_a"), t["b"].alias("own_b"), t["words"].alias("words")))
    nodes = groups.select("alone", *totals, F.explode(node).alias("node")).select("alone", "node.*", *totals)
    parted = nodes.where("not alone").groupBy(*NODE).agg(
        *(F.min(name).alias(name) for name in ("own_a", "own_b", "words")),
        *(total.alias(name) for name, total in totals.items()))
    return nodes.where("alone").drop("alone").union(parted)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the id lists of each node, whose rows follow each other."""
    names = [*NODE, "ends_sha256"]
    write = lambda rows: pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows)], names)
    current, done = None, []
    for batch in batches:
        for *node, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if node != current:
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield write(done)
            done = []
    if current is not None:
        yield write([(*current, digest.hexdigest())])


def _ends(blocks: DataFrame) -> DataFrame:
    """``(depth, a, b, ends_sha256)`` of the nodes at which conversations end.

    Ids are listed in ranges; only these lists go through the task that computes a node's digest.
    """
    ends = blocks.groupBy("conv_id").agg(
        (F.sum(F.size("turns")) - 1).alias("depth"),
        *(F.bit_xor(F.col(f"end_{c}").bitwiseXOR(F.col(c))).alias(c) for c in ("a", "b")))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    lists = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    return (lists.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``. A node
    is named by its smallest member and its depth, the number of turns. ``n_convs`` conversations start
    with it, ``n_leaves`` of the nodes below or at it have no child. ``saved_tokens`` are the words of its
    last turns and those below that need not be processed again if equal openings are processed once.
    ``ends_sha256`` is the digest of the ids, in order and joined by commas, that end there.

    Turns stand in the order of their numbers, without a number first, ties by digest; a null role or text is empty.
    ``conversations`` lists ids that take part even if they have no turn. Rows without a
    conversation id are left out, other columns are ignored, and an empty table gives an empty result.
    """
    work = Workspace(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    conv_id = F.col(id_col).cast("long").alias("conv_id")
    rows = work.save(turns.where(F.col(id_col).isNotNull()).select(
        conv_id, F.col(turn_col).cast("long").alias("turn"),
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
        word_count(text).alias("words")), "turns")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(id_col).isNotNull()).select(conv_id))
    blocks = work.save(_blocks(rows, ids.distinct()), "blocks")

    groups = blocks.groupBy(*BLOCK, "end_a", "end_b").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
    groups = work.save(groups, "groups")
    end = ["block", "end_a", "end_b"]
    alone = (groups.groupBy(*BLOCK).agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in end[1:])).where("n = 1")
             .select(*end, F.lit(True).alias("alone")))
    groups = groups.join(alone, end, "left").withColumn("alone", F.coalesce("alone", F.lit(False)))
    nodes = work.save(_refine(groups, {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")}).select(
        *NODE, "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b")), "nodes")

    parent = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = work.save(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "inner")
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    members = blocks.select("conv_id", *end).join(owned.where("saved > 0 or leaves > 0"), "conv_id")
    sums = members.groupBy(*end).agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("n_leaves"))
    below = _refine(groups.join(sums, end), {"saved_below": F.sum("saved_below"), "n_leaves": F.sum("n_leaves")})

    nodes = running(nodes, "conv_id", [F.col("depth")], F.shiftright("depth", STRETCH_BITS), {"saved_here": F.col("saved")})
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    return (nodes.join(below.select(*NODE, "saved_below", "n_leaves"), NODE)
            .join(_ends(blocks), NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved_below") - F.col("saved_here") + F.col("saved")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
