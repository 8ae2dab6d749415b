"""Passages that repeat across documents: keep the earliest copy, cut out the others.

Lines are hashed in units. A repeated passage often starts in the middle of a line, so a line is cut
further where the hash of two neighbouring words is a local minimum, about every seven words: the same
words are cut at the same places whatever stands around them. Units are normalised (case, white space),
their digests grouped over all documents, and each digest belongs to the earliest document that has it. A
later document loses a stretch of text when all units in it are repeats and together have at least
``min_words`` words, so phrases that many texts share by chance stay. A line that an earlier document has
as a whole line is no such chance: it goes from ``min_line_words`` words on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paperlens.llm import text_kernel as K
from paperlens.llm.workspace import Workspace, free_name, map_whole_rows

REACH = 3
LONGEST_UNIT = 24
MIN_WORDS = 20
MIN_LINE_WORDS = 5
#: Added to the digests of whole lines, so that they never equal that of the same words inside a line.
LINE = np.uint64(0xD1B54A32D192ED03)
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def _line_starts(text: K.TextSlice, words: K.Words) -> np.ndarray:
    """Whether each word is the first of its line."""
    lines = np.concatenate([[0], np.cumsum(text.data == ord("\n"))])[words.start]
    opens = np.ones(len(words.start), bool)
    opens[1:] = (words.row[1:] != words.row[:-1]) | (lines[1:] != lines[:-1])
    return opens


def units(text: K.TextSlice, words: K.Words, hasher: K.SequenceHasher, reach: int = REACH):
    """First word, end word and digest of each unit.

    A unit starts with each line, at every word whose hash (with the word before it) is the smallest
    among ``reach`` neighbours on either side, and after ``LONGEST_UNIT`` words without such a place.
    """
    n = len(words.start)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    opens = _line_starts(text, words)
    pair = np.full(n, np.iinfo(np.uint64).max)
    pair[1:][~opens[1:]] = K.mix(words.hash[:-1] * K.BASE + words.hash[1:])[~opens[1:]]
    # Only words of the same line count as neighbours, so equal lines are cut alike.
    line, lowest = np.cumsum(opens), ~opens
    for i in range(1, min(reach, n - 1) + 1):
        near = line[i:] == line[:-i]
        lowest[i:] &= ~near | (pair[i:] < pair[:-i])
        lowest[:-i] &= ~near | (pair[:-i] <= pair[i:])
    opens |= lowest
    place = np.arange(n)
    since = place - np.maximum.accumulate(np.where(opens, place, 0))
    opens |= since % LONGEST_UNIT == 0
    first = np.flatnonzero(opens)
    end = np.append(first[1:], n)
    return first, end, hasher.ranges(words.hash, first, end)


def short_lines(text: K.TextSlice, words: K.Words, hasher: K.SequenceHasher, least: int, most: int):
    """First word, end word and digest of each line of ``least`` to ``most - 1`` words."""
    n = len(words.start)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.flatnonzero(_line_starts(text, words))
    end = np.append(first[1:], n)
    fits = (end - first >= least) & (end - first < most)
    first, end = first[fits], end[fits]
    return first, end, K.mix(hasher.ranges(words.hash, first, end) + LINE)


def repeated_runs(words: K.Words, first: np.ndarray, end: np.ndarray, repeat: np.ndarray, min_words: int,
                  whole: np.ndarray) -> list[tuple[int, int, int]]:
    """``(row, first word, end word)`` of the stretches of repeated units with enough words.

    Units in ``whole`` go however few words they have.
    """
    row = words.row[first]
    gone = whole.copy()
    for head, tail in _stretches(row, repeat):
        if end[tail] - first[head] >= min_words:
            gone[head : tail + 1] = True
    return [(int(row[h]), int(first[h]), int(end[t])) for h, t in _stretches(row, gone)]


def _stretches(row: np.ndarray, marked: np.ndarray) -> list[tuple[int, int]]:
    """First and last unit of each stretch of marked units of one row."""
    follows = np.zeros(len(marked), bool)
    follows[1:] = marked[1:] & marked[:-1] & (row[1:] == row[:-1])
    closes = marked.copy()
    closes[:-1] &= ~follows[1:]
    return list(zip(np.flatnonzero(marked & ~follows).tolist(), np.flatnonzero(closes).tolist()))


def _distinct_units(min_words: int, min_line_words: int):
    """``(id, digest)``: each document's distinct units and short lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = K.WordReader(fold_case=True)
        for batch in batches:
            for part in K.text_slices(batch.column(1)):
                words = reader.read(part)
                first, _, digest = units(part, words, reader.hasher)
                line, _, line_digest = short_lines(part, words, reader.hasher, min_line_words, min_words)
                first, digest = np.append(first, line), np.append(digest, line_digest)
                order = np.argsort(first, kind="stable")
                values, bounds = K.row_sets(words.row[first[order]], digest[order], part.rows)
                ids = batch.column(0).slice(part.first, part.rows)
                row = np.repeat(np.arange(part.rows), np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), pa.array(values.view(np.int64))], ["id", "digest"])

    return run


def _cut(min_words: int, min_line_words: int, text_at: int, repeats_at: int):
    """Cut the repeats out of column ``text_at``; the last column becomes the list of spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = K.WordReader(fold_case=True)
        for batch in batches:
            column, lists = batch.column(text_at), batch.column(repeats_at)
            new_text: dict[int, str] = {}
            spans: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
            for part in K.text_slices(column):
                words = reader.read(part)
                first, end, digest = units(part, words, reader.hasher)
                line, line_end, line_digest = short_lines(part, words, reader.hasher, min_line_words, min_words)
                repeat = _seen_before(words.row[first], digest)
                repeated_line = _seen_before(words.row[line], line_digest)
                bounds = np.searchsorted(words.row[first], np.arange(part.rows + 1))
                line_bounds = np.searchsorted(words.row[line], np.arange(part.rows + 1))
                for row in range(part.rows):
                    known = lists[part.first + row]
                    if known.is_valid and len(known):
                        a, b = bounds[row], bounds[row + 1]
                        listed = known.values.to_numpy(zero_copy_only=False).view(np.uint64)
                        repeat[a:b] |= np.isin(digest[a:b], listed)
                        a, b = line_bounds[row], line_bounds[row + 1]
                        repeated_line[a:b] |= np.isin(line_digest[a:b], listed)
                # Every line starts a unit, so a line is a whole number of them.
                steps = np.zeros(len(words.start) + 1, np.int64)
                steps[line[repeated_line]] += 1
                steps[line_end[repeated_line]] -= 1
                whole = np.cumsum(steps)[first] > 0
                runs: dict[int, list[tuple[int, int]]] = {}
                for row, a, b in repeated_runs(words, first, end, repeat, min_words, whole):
                    to = words.start[b] if b < words.bounds[row + 1] else part.offsets[row + 1]
                    runs.setdefault(row, []).append((int(words.start[a]), int(to)))
                for row, cuts in runs.items():
                    raw = part.data[part.offsets[row] : part.offsets[row + 1]].tobytes()
                    base, at, kept, out = int(part.offsets[row]), 0, [], []
                    chars = 0
                    for a, b in cuts:
                        before = raw[at : a - base].decode()
                        gone = raw[a - base : b - base].decode()
                        kept.append(before)
                        out.append({"start": chars + len(before), "end": chars + len(before) + len(gone)})
                        chars, at = out[-1]["end"], b - base
                    new_text[part.first + row] = "".join(kept) + raw[at:].decode()
                    spans[part.first + row] = out
            if new_text:
                values = column.to_pylist()
                for row, value in new_text.items():
                    values[row] = value
                column = pa.array(values, column.type)
            columns = [column if i == text_at else c for i, c in enumerate(batch.columns)]
            columns[repeats_at] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                                      ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def _seen_before(row: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Whether the same row has the digest at an earlier place."""
    order = np.lexsort((np.arange(len(row)), digest, row))
    seen = np.zeros(len(row), bool)
    same = (row[order][1:] == row[order][:-1]) & (digest[order][1:] == digest[order][:-1])
    seen[order[1:][same]] = True
    return seen


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of the text, and ``removed_spans``.

    Passages inside a line count from ``min_words`` words on, whole lines from ``min_line_words`` on. Of
    several copies the one in the document with the smallest id stays, within a document the first.
    ``removed_spans`` lists what was cut as ``(start, end)`` code points of the original text; the text
    between the spans is unchanged. A text that is one long repeat becomes empty; null stays null. Rows
    that repeat an id count as one document and are cut alike; a row without an id only loses what it
    repeats itself. All other columns are kept as they are; a column of ``docs`` that is named
    ``removed_spans`` is replaced.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    docs = docs.drop("removed_spans")
    ids = F.col(id_col).cast("long")
    found = work.save(
        docs.select(ids.alias("id"), F.col(text_col).alias("text")).where("id is not null")
        .mapInArrow(_distinct_units(min_words, min_line_words), "id long, digest long"), "units")
    owners = (found.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
              .where("owner != last").select("digest", "owner"))
    of = free_name(docs, "of")
    repeats = (found.join(owners, "digest").where("id != owner")
               .groupBy(F.col("id").alias(of)).agg(F.collect_set("digest").alias("removed_spans")))
    repeats = work.save(repeats, "repeats")
    work.drop("units")
    joined = docs.join(repeats, ids == F.col(of), "left").drop(of)
    schema = StructType([*docs.schema.fields, StructField("removed_spans", SPANS)])
    at = docs.columns.index(text_col)
    return map_whole_rows(joined, _cut(min_words, min_line_words, at, len(docs.columns)), schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
