"""Pack documents into training sequences of a fixed size, best fit first, without conflicts.

Two pieces of text conflict when they have the same source, document or text or belong to the same cluster of
duplicates: a sequence holds at most one of each. Open sequences are ordered by the room they have left and carry
those keys as bitmaps. A piece looks up the tightest sequence with enough room and goes
on to the next until one has no conflict, else it opens a new sequence. Pieces come largest first.

Packing needs only sizes and keys, not texts. Documents are dealt to shards of a few thousand by hash;
each shard is packed on its own, so memory is bounded whatever the number of documents or of copies.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlens.llm.mixing import word_count
from paperlens.llm.workspace import Workspace

SEQUENCE_WORDS = 1024
SHARD_PIECES = 4096


def best_fit(pieces: Iterable[tuple], capacity: int) -> list[int]:
    """The sequence number of each ``(size, source, cluster, ...)``; a null source or cluster never conflicts.

    A piece can belong to several clusters of different kinds, always in the same order.

    Sizes are between 1 and ``capacity``. Larger pieces are placed first, ties in the given order.
    """
    pieces = list(pieces)
    bits: dict[tuple[object, object], int] = {}
    shared = Counter(key for _, _, *clusters in pieces for key in enumerate(clusters))
    masks = []
    for _, source, *clusters in pieces:
        keys = [("source", source)] if source is not None else []
        keys += [key for key in enumerate(clusters) if key[1] is not None and shared[key] > 1]
        masks.append(sum(1 << bits.setdefault(key, len(bits)) for key in keys))
    open_sequences: list[tuple[int, int]] = []
    holds: list[int] = []
    placed = [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        size, mask = pieces[i][0], masks[i]
        at = bisect_left(open_sequences, (size, 0))
        while at < len(open_sequences) and holds[open_sequences[at][1]] & mask:
            at += 1
        if at < len(open_sequences):
            room, sequence = open_sequences.pop(at)
        else:
            room, sequence = capacity, len(holds)
            holds.append(0)
        holds[sequence] |= mask
        placed[i] = sequence
        if room > size:
            insort(open_sequences, (room - size, sequence))
    return placed


def _pack(capacity: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["no_id", "id", "start_word", "size", "same_text", "source", "cluster"], kind="stable")
        keys = [[None if pd.isna(v) else v for v in column] for column in (
            shard["source"], shard["same_text"], shard["id"].astype(object).mask(shard["no_id"]), shard["cluster"])]
        shard["sequence"] = best_fit(zip(shard["size"].tolist(), *keys), capacity)
        shard["position"] = shard.groupby("sequence").cumcount()
        shard["filled"] = shard.groupby("sequence")["size"].transform("sum")
        # Shards number their sequences apart: the high half is the shard.
        shard["sequence"] += shard["shard"] * (1 << 32)
        return shard[["no_id", "id", "start_word", "size", "sequence", "position", "filled"]]

    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   cluster: Column | None = None, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """``(<id_col>, start_word, n_words, sequence, position, sequence_words)``: where each text goes.

    A text longer than ``capacity`` words is cut into pieces of that size and a rest, one row each;
    ``start_word`` is where the piece begins. ``sequence_words`` is the number of words in the whole
    sequence, ``position`` the place in it, from 0. ``cluster`` says which documents are near
    duplicates of each other. Pieces of texts that are equal apart from case or have the same id never
    share a sequence either. A null, empty or blank text has one
    row with 0 words and no sequence. A null source or cluster conflicts with nothing. Repeated rows
    and ids are packed one by one.
    """
    work = Workspace(docs.sparkSession, "packing")
    text = F.col(text_col)
    cluster = F.lit(None) if cluster is None else cluster
    sizes = work.save(docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(F.col(source_col).isNotNull(), F.xxhash64(source_col)).alias("source"),
        F.xxhash64(F.lower(text)).alias("same_text"), cluster.cast("long").alias("cluster"), word_count(text).alias("words")), "sizes")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("words") - 1, F.lit(0)), F.lit(capacity).cast("long"))
    pieces = sizes.withColumn("start_word", F.explode(starts)).withColumn(
        "size", F.least(F.lit(capacity).cast("long"), F.col("words") - F.col("start_word")))
    total = sizes.agg(F.sum(F.greatest(F.ceil(F.col("words") / capacity), F.lit(1)))).first()[0] or 0
    shards = int(total) // SHARD_PIECES + 1
    # pandas turns a column of whole numbers with nulls into floats, which cannot hold every id.
    packed = (pieces.where("size > 0")
              .withColumn("shard", F.pmod(F.xxhash64("id", "start_word", "source", "same_text"), F.lit(shards)))
              .select("shard", F.col("id").isNull().alias("no_id"), F.coalesce("id", F.lit(0)).alias("id"), "start_word", "size", "source", "same_text", "cluster").groupBy("shard")
              .applyInPandas(_pack(capacity), "no_id boolean, id long, start_word long, size long, "
                                              "sequence long, position long, filled long")
              .withColumn("id", F.when(~F.col("no_id"), F.col("id"))).drop("no_id"))
    nothing = pieces.where("size = 0").select("id", "start_word", "size", *(
        F.lit(None).cast("long").alias(name) for name in ("sequence", "position", "filled")))
    return packed.union(nothing).select(
        F.col("id").alias(id_col), "start_word", F.col("size").alias("n_words"), "sequence", "position",
        F.col("filled").alias("sequence_words"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
