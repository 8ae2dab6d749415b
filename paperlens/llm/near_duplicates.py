"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

1. Every text becomes its set of hashed word shingles and a sketch: one hash function, the value range
   cut into bins, the smallest value of each bin. Empty bins borrow from a filled bin chosen by a hash
   of the empty bin's number (optimal densification), so short texts are compared without bias.
2. Texts with equal sets collapse to one representative; only those are compared.
3. Bands of the sketch name buckets. The members of a bucket form a star: each is compared with the
   smallest one, the centre, so n members give n - 1 pairs and not n * n / 2. A pair is confirmed on the full sets;
   one bit per bin of the sketch, the marks, tells most dissimilar pairs before.
4. Where a star falls into several components, links between its members may still be missing. They
   are found without comparing all pairs, see ``_missing_pairs``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm import text_kernel as K
from paperlens.llm.components import connected_components
from paperlens.llm.workspace import Workspace

#: 48 bands of 7 bins: two sets at the threshold of 0.8 share a bucket but for 12 cases in a million, at
#: 0.5 only one pair in three does.
BINS = 512
BANDS = 48
BAND = 7
#: A shingle that more members of a star have belongs to its core.
CORE = 16


def sketch_bins(values: np.ndarray, bounds: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The densified one-permutation sketch of each row's ascending distinct hashes.

    Rows without values keep zeros.
    """
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows), np.diff(bounds))
    slot = row * bins + (values >> np.uint64(64 - int(bins).bit_length() + 1)).astype(np.int64)
    first = np.ones(len(slot), bool)
    first[1:] = slot[1:] != slot[:-1]
    sketch = np.zeros(rows * bins, np.uint64)
    filled = np.zeros(rows * bins, bool)
    sketch[slot[first]] = values[first]
    filled[slot[first]] = True
    source = sketch.copy()
    empty = np.flatnonzero(~filled & np.repeat(np.diff(bounds) > 0, bins))
    attempt = 0
    while len(empty):
        # The fewer bins are left, the more donors are tried at once; the first filled one counts.
        tries = attempt + 1 + np.arange(min(max(100_000 // len(empty), 1), 1000))
        own = (empty % bins)[:, None]
        donor = K.mix((own + tries * bins).astype(np.uint64)) % np.uint64(bins)
        at = empty[:, None] - own + donor.astype(np.int64)
        hit = filled[at]
        first_hit, found = hit.argmax(axis=1), hit.any(axis=1)
        sketch[empty[found]] = source[at[found, first_hit[found]]]
        empty = empty[~found]
        attempt = int(tries[-1])
    return sketch.reshape(rows, bins)


def band_keys(sketch: np.ndarray, bands: int = BANDS, band: int = BAND) -> np.ndarray:
    """One bucket number for each of ``bands`` times ``band`` neighbouring bins of each sketch."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), 1))
    for i in range(band):
        keys = K.mix(keys * K.BASE + sketch[:, i : bands * band : band])
    return keys


def sketch_marks(sketch: np.ndarray) -> np.ndarray:
    """One bit for every bin of each sketch, 64 to a number; equal bins have equal bits, others by chance."""
    bits = K.mix(sketch + np.arange(1, sketch.shape[1] + 1, dtype=np.uint64) * K.BASE) & np.uint64(1)
    return np.packbits(bits.astype(bool), axis=1).view(np.uint64)


def _list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _shingle_sets(text: pa.Array, width: int):
    reader = K.WordReader(fold_case=True)
    for part in K.text_slices(text):
        row, hashes = K.shingles(reader.read(part), reader.hasher, width)
        yield part, *K.row_sets(row, hashes, part.rows)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values, bounds in _shingle_sets(batch.column(1), width):
                sizes = np.diff(bounds)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(K.mix(values + K.BASE))])
                sketch = sketch_bins(values, bounds)
                keys, marks = band_keys(sketch), sketch_marks(sketch)
                bands, words = (np.arange(part.rows + 1) * found.shape[1] for found in (keys, marks))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, part.rows),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(np.diff(sums[bounds]).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(np.append(values, np.uint64(0)), bounds[:-1])
                             .view(np.int64)),
                    _list_column(keys.ravel(), bands), _list_column(marks.ravel(), words),
                ], ["id", "n_shingles", "sum_key", "xor_key", "buckets", "marks"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values, bounds in _shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), _list_column(values, bounds)],
                    ["id", "shingles"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``(<id_col>, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at white space. Two documents are linked when the
    shared part of their sets of ``shingle_words``-word shingles is at least ``similarity_percent``
    percent of the union. ``component_id`` is the smallest id reachable over links and ``kept`` marks
    that document. A text with fewer words is one shingle; a null, empty or blank text has none and is
    linked with nothing. Rows that repeat an id count as one document; a row without an id has no
    component and is kept. Other columns are ignored, an empty table gives an empty result.

    Links are confirmed on full sets, but candidates come from sketches: of pairs right at the threshold about 15 in
    a million are missed, of more similar ones far fewer.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = work.save(
        rows.mapInArrow(_sketches(shingle_words),
                        "id long, n_shingles long, sum_key long, xor_key long, buckets array<long>, "
                        "marks array<long>"),
        "sketches")
    same_set = ["n_shingles", "sum_key", "xor_key"]
    copies = work.save(
        sketches.where("n_shingles > 0 and id is not null").groupBy(*same_set)
        .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last"), "copies")
    later = sketches.select("id", *same_set).join(copies, same_set).where("id != first")
    compared = (sketches.where("n_shingles > 0 and id is not null")
                .join(later.select("id").distinct(), "id", "left_anti"))
    links = _confirmed_links(rows, compared, work, shingle_words, similarity_percent)
    # Copies are tied to their first document, which may itself belong to a larger component.
    same = later.select(F.col("id").alias("vertex"), "first").distinct()
    labels = links.select("vertex", "component")
    same = (same.join(labels.withColumnRenamed("vertex", "first"), "first", "left")
            .select("vertex", F.coalesce("component", "first").alias("component")))
    component = work.save(labels.union(same).groupBy("vertex").agg(F.min("component").alias("component")),
                          "components")
    out = sketches.select("id", "n_shingles").join(component.withColumnRenamed("vertex", "id"), "id", "left")
    return out.select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))


def _confirmed_links(rows: DataFrame, compared: DataFrame, work: Workspace, width: int,
                     percent: int) -> DataFrame:
    """Components over all confirmed links between the members of a common bucket."""
    members = compared.select("id", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"))
    stars = work.save(members.join(centres, "bucket").where("id != centre").select("id", "centre").distinct(), "stars")
    # Written, so that the joins below are planned by its real size.
    ids = work.save(stars.select("id").union(stars.select("centre")).distinct(), "starred")
    marks = work.save(compared.select("id", "marks").join(ids, "id", "left_semi"), "marks")
    sets = work.save(rows.join(ids, "id", "left_semi").mapInArrow(_sets(width), "id long, shingles array<long>")
                     .withColumn("row", F.monotonically_increasing_id()), "sets")
    links = _confirm(_similar_marks(stars, marks, percent), sets, percent)
    component = work.save(connected_components(links, work, "stars"), "star-components")
    missing = work.save(_missing_pairs(stars, component, sets, work, percent), "missing")
    links = _confirm(_similar_marks(missing, marks, percent), sets, percent)
    known = component.select(F.col("component").alias("a"), F.col("vertex").alias("b"))
    return connected_components(known.union(links), work, "all")


def _missing_pairs(stars: DataFrame, component: DataFrame, sets: DataFrame, work: Workspace, percent: int) -> DataFrame:
    """Pairs ``(id, centre)`` of one star in different components that can still be similar enough.

    One of the two is outside the star's largest component. Shingles that more than ``CORE`` members have are the
    star's core. Two similar sets share a shingle outside the core, or all they share lies in it.

    * The first kind meets on such a shingle. It is enough to look at the rarest ones of each set, as
      many as a similar set can lack, and one more. Each leads to at most ``CORE`` others.
    * For the second kind, what either set has of the core must make up the shared part that the threshold asks for.
      Sets that differ from the core too much for that drop out. The others meet by size, and only those
      that do share enough of the core come out.

    So a large group of near copies that no longer resemble each other does not give all their pairs.
    """
    placed = work.save(
        stars.select("centre", "id").union(stars.select("centre", F.col("centre")).distinct())
        .join(component.withColumnRenamed("vertex", "id"), "id", "left")
        .select("centre", "id", F.coalesce("component", "id").alias("component")), "placed")
    # A star of two is compared already. Centres of one component share most members, so their stars become one.
    unsettled = placed.groupBy("centre").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("n"))
    merged = (placed.where("id = centre").select("centre", F.col("component").alias("star"))
              .join(unsettled.where("first != last and n > 2").select("centre"), "centre"))
    placed = work.save(placed.join(merged, "centre").select("star", "id", "component").distinct(), "merged")
    parts = placed.groupBy("star", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("star").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    placed = work.save(placed.join(largest, "star").join(sets, "id").select(
        "star", "id", "row", "component", (F.col("component") != F.col("largest")).alias("outside"),
        F.size("shingles").cast("long").alias("n"), "shingles"), "open")
    spread = placed.select("star", "row", F.explode("shingles").alias("shingle"))
    seldom = spread.groupBy("star", "shingle").agg(F.count("*").alias("times")).where(F.col("times") <= CORE)
    rare_first = spread.join(seldom, ["star", "shingle"]).groupBy("star", "row").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle")))["shingle"].alias("rare"))
    lacking = F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1
    rare = F.coalesce("rare", F.array().cast("array<long>"))
    # Sharing s of n and m shingles reaches the threshold when (100 + percent) * s >= percent * (n + m).
    most = F.floor((100 + percent) * (F.col("n") - F.size(rare)) / percent) - F.col("n")
    least = F.greatest(F.ceil(percent * F.col("n") / 100), F.lit(1))
    known = work.save(placed.join(rare_first, ["star", "row"], "left").select(
        "star", "id", "component", "outside", "n", least.alias("least"), most.alias("most"),
        F.when(most >= least, F.array_except("shingles", rare)).alias("core"),
        F.slice(rare, F.lit(1), lacking).alias("rare")), "known")

    side = lambda df, end: df.select("star", *(F.col(c).alias(c + end) for c in df.columns if c != "star"))
    rare = known.select("star", "id", "component", "outside", F.explode("rare").alias("shingle"))
    apart = F.col("component") != F.col("component_2")
    pair = [F.greatest("id", "id_2").alias("id"), F.least("id", "id_2").alias("centre")]
    by_shingle = (rare.where("outside").join(side(rare, "_2").withColumnRenamed("shingle_2", "shingle"), ["star", "shingle"])
                  .where(apart).select(*pair))

    size_class = lambda n: F.floor(F.log2(n) * 8)
    inside = known.where("core is not null").select("star", "id", "component", "outside", "n", "least", "most", "core")
    sized = inside.where("outside").withColumn("class", F.explode(F.sequence(size_class(F.col("least")), size_class(F.col("most")))))
    others = side(inside.withColumn("class", size_class(F.col("n"))), "_2").withColumnRenamed("class_2", "class")
    shared = F.size(F.array_intersect("core", "core_2"))
    by_size = sized.join(others, ["star", "class"]).where(
        apart & (F.col("n_2") <= F.col("most")) & (F.col("n") <= F.col("most_2"))
        & ((100 + percent) * shared >= percent * (F.col("n") + F.col("n_2")))).select(*pair)
    return by_shingle.union(by_size).distinct()


def _similar_marks(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(id, centre)`` whose marks differ in few bits."""
    apart = (1 - percent / 100) / 2
    # One pair at the threshold in 300,000 differs in more bits than this by chance.
    limit = math.ceil(BINS * apart + 4.5 * math.sqrt(BINS * apart * (1 - apart)))
    both = (pairs.join(marks, "id")
            .join(marks.select(F.col("id").alias("centre"), F.col("marks").alias("centre_marks")), "centre"))
    bits = sum(F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("centre_marks")[i])) for i in range(BINS // 64))
    return both.where(bits <= limit).select("id", "centre").distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, as edges ``(a, b)``."""
    near = (pairs.join(sets.select("id", F.col("shingles").alias("x")), "id")
            .join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("y")), "centre"))
    shared = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - F.col("shared")
    return (near.withColumn("shared", shared).where(100 * F.col("shared") >= percent * union)
            .select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
