"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie. Every node knows where matching goes on when the next byte does not fit (its
failure link) and how many tokens are complete by then, so no byte is read twice and no token is built.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm import text_kernel as K

NO_MATCH = -1
REMEMBERED_WORDS = 500_000


@dataclass
class LongestMatch:
    """``step[node * 256 + byte]`` is the child; ``link`` the failure link; ``popped`` the tokens it completes."""

    step: dict[int, int]
    link: list[int]
    popped: list[int]

    def count(self, word: bytes) -> int:
        """Number of tokens of ``word``; 1 for a word that the vocabulary cannot spell."""
        step, link, popped = self.step, self.link, self.popped
        node = total = 0
        for byte in word:
            while (child := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
                if node == NO_MATCH:
                    return 1
            node = child
        while node > 0:
            total += popped[node]
            node = link[node]
        return 1 if node == NO_MATCH else total


def build_longest_match(vocabulary: Iterable[bytes]) -> LongestMatch:
    """The automaton of a vocabulary; empty tokens are ignored."""
    step: dict[int, int] = {}
    ends = {0: False}
    for token in vocabulary:
        node = 0
        for byte in token:
            node = step.setdefault(node << 8 | byte, len(step) + 1)
            ends.setdefault(node, False)
        ends[node] = node > 0
    link, popped = [NO_MATCH] * len(ends), [0] * len(ends)
    level = [(0, edge, child) for edge, child in step.items() if edge < 256]
    below: dict[int, list[tuple[int, int, int]]] = {}
    for edge, child in step.items():
        if edge >= 256:
            below.setdefault(edge >> 8, []).append((edge >> 8, edge, child))
    while level:
        for parent, edge, node in level:
            if ends[node]:
                link[node], popped[node] = 0, 1
                continue
            # No token ends here: leave by the parent's link, and go on until the last byte fits.
            at, total = link[parent], popped[parent]
            while at != NO_MATCH and at << 8 | edge & 255 not in step:
                total += popped[at]
                at = link[at]
            if at != NO_MATCH:
                link[node], popped[node] = step[at << 8 | edge & 255], total
        level = [child for _, _, node in level for child in below.get(node, [])]
    return LongestMatch(step, link, popped)


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a vocabulary file on the driver's machine: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = shared.value
        reader = K.WordReader()
        known: dict[int, int] = {}
        for batch in batches:
            for part in K.text_slices(batch.column(1)):
                words = reader.read(part)
                distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                raw = part.data.tobytes()
                tokens = np.empty(len(distinct), np.int64)
                for i, (key, a, b) in enumerate(zip(distinct.tolist(), words.start[first].tolist(),
                                                    words.end[first].tolist())):
                    n = known.get(key)
                    if n is None:
                        # In running text a word comes with the space before it.
                        n = known[key] = match.count(b" " + raw[a:b])
                    tokens[i] = n
                total = np.bincount(words.row, tokens[which], part.rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(words.counts.astype(np.int64)),
                     pa.array(total)], ["id", "n_words", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, n_tokens)``: greedy longest-match tokens of every whole text.

    Each word is matched with one space before it. A word with a byte that the vocabulary cannot spell
    is one token. Null, empty and blank texts have no tokens; repeated rows are counted alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_longest_match(vocabulary))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_count(shared), f"id {kind}, n_words long, n_tokens long")
            .withColumnRenamed("id", id_col))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
