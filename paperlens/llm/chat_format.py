"""Conversations as training strings: turns between control strings, and a mask of what a model learns.

Neighbouring turns of one role form one message, their texts set apart by a control string:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

All of it is Spark expressions over the sorted turns of a conversation. A text that itself holds the
start of a control string gets one more backslash there (``<|`` becomes ``<\\|``, ``<\\|`` becomes
``<\\\\|``), so control strings never occur in texts and ``read_conversations`` finds every turn again.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

START, END, NEXT = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>"
LEARNED_ROLE = "assistant"
#: Turn numbers that one output row covers; it bounds the row of a conversation of any length.
PART_TURNS = 512


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _header(role: Column) -> Column:
    """The first line of a message; a role with a line feed stays on one line."""
    role = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(START), escape(role), F.lit("\n"))


def _messages(turns: Column) -> Column:
    """Merge neighbours of one role: an array of ``(role, texts)``."""
    def add(done: Column, turn: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"],
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
                      ).otherwise(F.array_append(done, fresh))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def _pieces(messages: Column) -> Column:
    """The template and the texts in order: an array of ``(text, learned)``."""
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))

    def message(m: Column) -> Column:
        texts = F.transform(m["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, _header(m["role"])).otherwise(NEXT), F.lit(False)),
            piece(escape(text), m["role"] == LEARNED_ROLE)))
        return F.array_append(F.flatten(texts), piece(F.lit(END), F.lit(False)))

    return F.flatten(F.transform(messages, message))


def _learned_spans(pieces: Column) -> Column:
    """Where the learned pieces lie in the joined string, in code points."""
    def add(done: Column, piece: Column) -> Column:
        length = F.char_length(piece["text"]).cast("long")
        span = F.struct(done["at"].alias("start"), length.alias("length"))
        return F.struct((done["at"] + length).alias("at"),
                        F.when(piece["learned"], F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"),
                       F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return F.aggregate(pieces, nothing, add, lambda done: done["spans"])


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(<id_col>, part, formatted, loss_spans)``: the training string of every conversation.

    Turns stand in the order of their numbers, without a number first, ties by role and text; repeated
    rows are turns of their own. A null role or text is empty. ``loss_spans`` are the start and length, in code points, of the
    assistant's texts in ``formatted``. A conversation whose turn numbers span more than ``PART_TURNS``
    comes in several rows, to be joined in the order of ``part`` (null first); a message never crosses
    them. Rows without a conversation id are left out, other columns are ignored, and an empty table gives
    an empty result.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    part = F.expr(f"turn div {PART_TURNS} - if(turn % {PART_TURNS} < 0, 1, 0)")
    # Dealt by conversation alone, so that readers of whole conversations need no second shuffle.
    grouped = (rows.repartition("id").groupBy("id", part.alias("part"))
               .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    pieces = grouped.select("id", "part", _pieces(_messages(F.col("turns"))).alias("pieces"))
    return pieces.select(
        F.col("id").alias(id_col), "part",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        _learned_spans(F.col("pieces")).alias("loss_spans"))


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<\\" in text else text


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The ``(role, text)`` of every turn in a training string."""
    for message in formatted.split(START)[1:]:
        role, _, body = message.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        for text in body.removesuffix(END).split(NEXT):
            yield role, unescape(text)


class _Reading:
    """What has been read of one conversation."""

    def __init__(self, key):
        self.key = key
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        self.chars += len(formatted)
        for role, text in parse_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        for span in spans:
            text = unescape(formatted[span["start"] : span["start"] + span["length"]])
            self.loss_chars += len(text)
            self.learned.update(text.encode())

    def row(self) -> tuple:
        return (self.key, self.turns, self.all.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars)


def _read(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        write = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for key, formatted, spans in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.key != key:
                    if current is not None:
                        done.append(current.row())
                    current = _Reading(key)
                current.add(formatted, spans)
            if done:
                yield write(done)
                done = []
        if current is not None:
            yield write([current.row()])

    return run


def read_conversations(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read training strings back: one row of counts and digests per conversation.

    ``(<id_col>, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``. ``turns_sha256`` is
    over the role and the text of every turn, each followed by a line feed; ``loss_sha256`` over the
    texts that the loss spans mark, as they were before escaping. The parts of a conversation are read one after the other,
    so memory holds one part.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([StructField("id", formatted.schema[id_col].dataType), StructField("n_turns", LongType()),
                         StructField("turns_sha256", StringType()), StructField("loss_chars", LongType()),
                         StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType())])
    rows = formatted.select(F.col(id_col).alias("id"), "part", "formatted", "loss_spans")
    return (rows.repartition("id").sortWithinPartitions("id", "part").drop("part")
            .mapInArrow(_read(to_arrow_schema(schema)), schema).withColumnRenamed("id", id_col))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
