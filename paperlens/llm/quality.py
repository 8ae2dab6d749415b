"""Quality of documents: surface counts, and how much a text resembles trusted text.

The log-likelihood ratio compares two multinomials over hashed character n-grams: one of trusted texts,
one of the whole corpus. Divided by the number of n-grams it does not depend on the length. Both are
counted over every document; a fixed number of hash rows bounds what the driver and tasks hold.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from paperlens.llm import text_kernel as K

ROWS = 1 << 17
NGRAM_BYTES = 4
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A text below it uses n-grams that are, on average, much rarer in trusted text than in the corpus.
LEAST_LIKENESS = -0.5
#: About as many trusted documents are drawn at most; their ids are sent to every task.
TRUSTED_DOCS = 100_000


def ngrams(text: K.TextSlice, rows: int = ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hash row of every run of ``NGRAM_BYTES`` bytes that lies in one text."""
    n = max(len(text.data) - NGRAM_BYTES + 1, 0)
    code = np.zeros(n, np.uint32)
    for i in range(NGRAM_BYTES):
        code = (code << np.uint32(8)) | text.data[i : i + n]
    code = (code ^ (code >> np.uint32(16))) * np.uint32(0x7FEB352D)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x846CA68B)
    row = np.repeat(np.arange(text.rows), np.diff(text.offsets))
    inside = row[:n] == row[len(row) - n :]
    return row[:n][inside], (code[inside] >> np.uint32(8)) % np.uint32(rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, trusted, corpus)``: n-gram counts of a task's texts, by hash row."""
    trusted, corpus = np.zeros(ROWS, np.int64), np.zeros(ROWS, np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for part in K.text_slices(batch.column(0)):
            where, which = ngrams(part)
            corpus += np.bincount(which, minlength=ROWS)
            trusted += np.bincount(which[good[part.first + where]], minlength=ROWS)
    found = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(trusted[found]), pa.array(corpus[found])],
                                     ["row", "trusted", "corpus"])


@dataclass
class QualityModel:
    """``ratio`` is the log-likelihood ratio of each hash row; texts below ``threshold`` are not kept."""

    ratio: np.ndarray
    threshold: float = LEAST_LIKENESS


def draw_ids(ids: DataFrame, most: int = TRUSTED_DOCS) -> DataFrame:
    """All distinct ids of a one-column table, or about ``most`` of them, drawn by hash, if there are more."""
    ids = ids.where(F.col(ids.columns[0]).isNotNull()).distinct()
    share = min(1.0, most / max(ids.count(), 1))
    return ids.where(F.pmod(F.xxhash64(ids.columns[0]), F.lit(1 << 40)) < int(share * (1 << 40)))


def count_quality_model(docs: DataFrame, trusted: Column, text_col: str = "text",
                        threshold: float = LEAST_LIKENESS) -> QualityModel:
    """Count both multinomials over all of ``docs``; ``trusted`` marks the rows of the first.

    Every hash row gets one more occurrence on both sides, so none has probability 0. Without trusted
    text the ratio is 0 everywhere and every text passes.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    counts = (rows.mapInArrow(_count, "row long, trusted long, corpus long").groupBy("row")
              .agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus")).toArrow())
    sides = []
    for name in ("trusted", "corpus"):
        side = np.ones(ROWS)
        side[counts["row"].to_numpy()] += counts[name].to_numpy()
        sides.append(side)
    if sides[0].sum() == ROWS:
        return QualityModel(np.zeros(ROWS, np.float32), threshold)
    ratio = np.log(sides[0] / sides[0].sum()) - np.log(sides[1] / sides[1].sum())
    return QualityModel(ratio.astype(np.float32), threshold)


def surface_counts(text: K.TextSlice, reader: K.WordReader) -> dict[str, np.ndarray]:
    """For each text: words, code points in words, symbols, repeated lines, words in repeated windows."""
    words = reader.read(text)
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    chars = sums((text.data & 0xC0) != 0x80)
    in_words = np.bincount(words.row, chars[words.end] - chars[words.start], text.rows)
    symbols = np.diff(sums(np.isin(text.data, np.frombuffer(SYMBOLS.encode(), np.uint8)))[text.offsets])
    return {"n_words": words.counts, "word_chars": in_words.astype(np.int64), "n_symbols": symbols,
            "n_dup_lines": _repeated_lines(text, words, reader.hasher),
            "n_repeat_words": _repeated_window_words(words, reader.hasher)}


def _repeated_lines(text: K.TextSlice, words: K.Words, hasher: K.SequenceHasher) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the text, white space included."""
    breaks = np.flatnonzero(text.data == ord("\n"))
    start = np.union1d(text.offsets[:-1][np.diff(text.offsets) > 0], breaks + 1)
    start = start[start < len(text.data)]
    end = np.append(start[1:], len(text.data))
    # A line ends before its line feed; only lines with a word count, so the rest may be off.
    end = end - ((end > start) & (text.data[end - 1] == ord("\n"))) if len(end) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    row = np.searchsorted(text.offsets, start, side="right") - 1
    digest = hasher.ranges(text.data.astype(np.uint64) + np.uint64(1), start, end)
    values, bounds = K.row_sets(row, digest, text.rows)
    return np.bincount(row, minlength=text.rows) - np.diff(bounds)


def _repeated_window_words(words: K.Words, hasher: K.SequenceHasher) -> np.ndarray:
    """Words that lie in a window of ``REPEAT_WINDOW`` words found at least twice in the text."""
    rows = len(words.bounds) - 1
    start = np.arange(len(words.start))
    start = start[start + REPEAT_WINDOW <= words.bounds[1:][words.row]]
    if not len(start):
        return np.zeros(rows, np.int64)
    digest = hasher.ranges(words.hash, start, start + REPEAT_WINDOW)
    row = words.row[start]
    # Equal windows of one text have equal keys; a key is found twice if a neighbour in order has it.
    key = K.mix(digest + K.mix(row.astype(np.uint64) + K.BASE))
    order = np.argsort(key)
    equal = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, start[twice], 1)
    np.add.at(cover, start[twice] + REPEAT_WINDOW, -1)
    return np.bincount(words.row[np.cumsum(cover[:-1]) > 0], minlength=rows)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _judge(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = K.WordReader()
        for batch in batches:
            for part in K.text_slices(batch.column(1)):
                found = surface_counts(part, reader)
                where, which = ngrams(part, len(model.ratio))
                ratio = (np.bincount(where, model.ratio[which], part.rows)
                         / np.maximum(np.bincount(where, minlength=part.rows), 1))
                failed = ((found["n_words"] < LEAST_WORDS)
                          | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows),
                     *(pa.array(found[name].astype(np.int64)) for name in COUNTS),
                     pa.array(ratio), pa.array(failed), pa.array(~failed & (ratio >= model.threshold))],
                    ["id", *COUNTS, "likeness", "base_failed", "kept"])

    return run


def judge_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, likeness, base_failed, kept)``.

    A document fails on its surface when it has under ten words or more than a fifth of its words lie in
    five-word windows that the text repeats. It is kept when it does not fail and its length-normalised
    log-likelihood ratio, ``likeness``, reaches the model's threshold. Null counts as an empty text,
    which fails. Repeated rows are judged alike; other columns have no influence.
    """
    schema = StructType([StructField("id", docs.schema[id_col].dataType),
                         *(StructField(name, LongType()) for name in COUNTS), StructField("likeness", DoubleType()),
                         StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_judge(model), schema).withColumnRenamed("id", id_col)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
