"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords, the runs of 3 and 4 bytes inside words and at
their edges, hashed into a fixed number of rows. A linear softmax turns the average into languages. Both
are trained together by stochastic gradient descent in numpy on a bounded sample of labelled texts; a
part of the sample is set aside to calibrate the scores, so that a score is the chance of being right.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from paperlens.llm import text_kernel as K
from paperlens.llm.workspace import map_whole_rows

UNKNOWN = "und"
ROWS = 1 << 12
WIDTHS = (3, 4)
DIMENSIONS = 16
TRAINING_TEXTS = 300
STEADY = np.float32(4)
#: A prediction with a smaller chance of being right is not accepted.
LEAST_SCORE = 0.4


def subwords(text: K.TextSlice, rows: int = ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Text row and embedding row of every subword. A-Z count as a-z, other ASCII as white space."""
    fold = np.arange(256, dtype=np.uint32)
    fold[:128] = 32
    for first in (ord("A"), ord("a")):
        fold[first : first + 26] = np.arange(ord("a"), ord("a") + 26)
    data = fold[text.data]
    row = np.repeat(np.arange(text.rows, dtype=np.int32), np.diff(text.offsets))
    inside = data != 32
    where, which = [], []
    for width in WIDTHS:
        n = len(data) - width + 1
        if n <= 0:
            continue
        ok = row[:n] == row[width - 1 :]
        code = np.full(n, width, np.uint32)
        for i in range(width):
            code = code * np.uint32(0x01000193) + data[i : i + n]
            if 0 < i < width - 1:
                ok &= inside[i : i + n]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        where.append(row[:n][ok])
        which.append((code[ok] >> np.uint32(8)) % np.uint32(rows))
    if not where:
        return np.empty(0, np.int32), np.empty(0, np.uint32)
    return np.concatenate(where), np.concatenate(which)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, share)``: how often each embedding row occurs in each text, as shares in float32."""
    for batch in batches:
        for part in K.text_slices(batch.column(1)):
            where, which = subwords(part)
            order = np.argsort(where, kind="stable")
            bounds = np.searchsorted(where[order], np.arange(part.rows + 1))
            shares = [np.bincount(which[order[a:b]], minlength=ROWS).astype(np.float32) / np.float32(max(b - a, 1))
                      for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.rows), pa.array([s.tobytes() for s in shares])],
                ["lang", "share"])


@dataclass
class LanguageModel:
    """``weights`` has a row for each embedding row and a column for each language: their product."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, text: K.TextSlice) -> np.ndarray:
        """The probability of each language for each text of a slice."""
        where, which = subwords(text, len(self.weights))
        total = np.stack([np.bincount(where, column[which], text.rows) for column in self.weights.T], axis=1)
        return softmax(total / np.maximum(np.bincount(where, minlength=text.rows), 1)[:, None] + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 30, batch: int = 16,
        rate: float = 1.0, seed: int = 0) -> LanguageModel:
    """Train on four fifths of the rows and calibrate on the rest by a common factor on the logits."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    kept, held = order[len(order) // 5 :], order[: len(order) // 5]
    # Typical averages are tiny; a fixed scale makes one learning rate serve every table.
    scale = np.float32(np.sqrt(shares.shape[1]))
    embed = rng.normal(0, 1 / np.sqrt(DIMENSIONS), (shares.shape[1], DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for at in range(0, len(kept), batch):
            rows = rng.choice(kept, min(batch, len(kept))) if epoch else kept[at : at + batch]
            x = shares[rows] * scale
            hidden = x @ embed
            error = (softmax(hidden @ out + bias) - truth[rows]) / len(rows)
            # Short texts have large averages; a step that grows with them would not converge.
            error /= np.maximum(1, np.square(x).sum(axis=1, keepdims=True) / STEADY)
            back = error @ out.T
            out -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embed -= step * (x.T @ back)
    weights = scale * (embed @ out)
    check = held if len(held) else kept
    logits = shares[check] @ weights + bias
    factors = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(f * logits)[np.arange(len(check)), labels[check]] + 1e-9).mean() for f in factors]
    best = np.float32(factors[int(np.argmin(loss))])
    return LanguageModel(languages, best * weights, best * bias)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from at most ``texts_per_language`` whole texts of each language, drawn by text hash.

    Copies of a text count once, so that a large group of them cannot fill the sample. Rows without text or language are left out; without any, every prediction is ``und``. The driver
    gets one fixed-size vector per drawn text and trains there.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = rows.withColumn("draw", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("draw")
    # As few rows as the driver gets vectors, so they can be sent to every task.
    drawn = (rows.select("lang", "draw").distinct().withColumn("n", F.row_number().over(order))
             .where(F.col("n") <= texts_per_language).drop("n"))
    sample = (rows.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(F.first("text").alias("text"))
              .select("lang", "text").mapInArrow(_counts, "lang string, share binary").toArrow())
    # Sorted, so that the same texts give the same model whatever order they arrive in.
    drawn = sorted(zip(sample["lang"].to_pylist(), sample["share"].to_pylist()))
    languages = sorted({lang for lang, _ in drawn})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((ROWS, 1), np.float32), np.zeros(1, np.float32))
    shares = np.stack([np.frombuffer(share, np.float32) for _, share in drawn])
    labels = np.array([languages.index(lang) for lang, _ in drawn])
    return fit(shares, labels, languages)


LETTERS = np.isin(np.arange(256), np.frombuffer(string.ascii_letters.encode(), np.uint8))


def _has_letter(part: K.TextSlice, row: int) -> bool:
    raw = part.data[part.offsets[row] : part.offsets[row + 1]]
    return bool(LETTERS[raw].any()) or any(c.isalpha() for c in raw.tobytes().decode("utf-8", "replace"))


def _predict(model: LanguageModel, text: pa.Array) -> tuple[list[str], list[float]]:
    """The language and its chance for each text of a column."""
    names: list[str] = []
    scores: list[float] = []
    for part in K.text_slices(text):
        chances = model.scores(part)
        for row, best in enumerate(chances.argmax(axis=1)):
            known = _has_letter(part, row)
            names.append(model.languages[best] if known else UNKNOWN)
            scores.append(float(chances[row, best]) if known else 0.0)
    return names, scores


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                      least_score: float = LEAST_SCORE) -> DataFrame:
    """``(<id_col>, lang_pred, score, accepted)`` for every row of ``docs``, from its whole text.

    ``score`` is the calibrated chance that ``lang_pred`` is right; below ``least_score`` the document
    is not accepted. A null text or one without any letter is ``und`` with score 0 and not accepted.
    Repeated rows get equal predictions; no other column has any influence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _predict(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return found.select(F.col("id").alias(id_col), "lang_pred", "score",
                        (F.col("score") >= least_score).alias("accepted"))


def keep_accepted(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                  least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text ``identify_language`` accepts."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array(_predict(model, batch.column(at))[1], np.float64)
            yield batch.filter(pa.array(scores >= least_score))

    return map_whole_rows(docs, run, docs.schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
