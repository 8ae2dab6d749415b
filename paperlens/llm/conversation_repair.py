"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Conversations are dealt to tasks whole, sorted by turn, and read as a stream: a dynamic program
keeps, for each of the four places in that pattern, the cheapest edits that lead there, and carries them
from one Arrow batch to the next. Memory per conversation is four running digests and four bytes of
backpointers a turn; those of long conversations are settled into the audit as soon as all places
agree on them. Texts are never held.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

SEPARATORS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

#: Cost of each edit, and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Places in the pattern, and the role initials that lead on from each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
ALTERNATING = {("s", "u"), ("u", "a"), ("a", "u")}

#: Turns after which the backpointers of a conversation are settled as far as they agree.
SETTLE_TURNS = 1 << 16


def _insertions(place: int) -> dict[int, str]:
    """The places that inserted turns can reach, each with the role initials on the shortest way."""
    ways, at, way = {place: ""}, place, ""
    while True:
        step = next(initial for initial in STEPS[at] if initial in ROLES)
        at, way = STEPS[at][step], way + step
        if at in ways:
            return ways
        ways[at] = way


INSERTIONS = {place: _insertions(place) for place in STEPS}


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str) -> list[tuple]:
    """All ways to treat a turn: ``(to, from, cost, letters, inserted roles, new role or None)``."""
    moves = []
    for start, ways in INSERTIONS.items():
        for at, inserted in ways.items():
            cost, letters = INSERT * len(inserted), "I" * len(inserted)
            moves.append((at, start, cost + DELETE, letters + "D", inserted, None))
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED if fault == "truncated" else 0)
            for step, to in STEPS[at].items():
                if step == initial:
                    moves.append((to, start, stays + KEEP, letters + "K", inserted, ""))
                if step in ROLES:
                    moves.append((to, start, stays + REROLE, letters + "R", inserted, ROLES[step]))
    return moves


class Repair:
    """The cheapest repairs of the turns read so far, one for each place in the pattern.

    Of equally cheap repairs the one whose audit is first in ASCII order counts. All repairs kept side
    by side end with the letter of the same turn, so none is the beginning of another, and their order
    never changes when letters are added: a rank is enough to compare them.
    """

    def __init__(self, settle_turns: int = SETTLE_TURNS):
        self.settle_turns = settle_turns
        #: place -> (cost, rank, digest of the repaired turns, whether there are any)
        self.best = {NOTHING: (0, 0, hashlib.sha256(), False)}
        self.back: list[dict[int, tuple[int, str]]] = []
        self.settled: list[str] = []

    def add(self, initial: str, fault: str, role: str, text: str) -> None:
        found: dict[int, tuple] = {}
        for move in _moves(initial if initial in ("s", "u", "a") else "", fault):
            to, start, cost, letters = move[:4]
            if start in self.best:
                before = self.best[start]
                key = (before[0] + cost, before[1], letters)
                if to not in found or key < found[to][0]:
                    found[to] = (key, move)
        order = sorted(found, key=lambda to: found[to][0][1:])
        best = {}
        for rank, to in enumerate(order):
            (cost, _, _), (_, start, _, _, inserted, new_role) = found[to]
            digest, filled = self.best[start][2:]
            turns = [f"{ROLES[i]}:" for i in inserted]
            if new_role is not None:
                turns.append(f"{new_role or role}:{text}")
            best[to] = (cost, rank, *_extend(digest, filled, turns))
        self.best = best
        self.back.append({to: (found[to][1][1], found[to][1][3]) for to in found})
        if len(self.back) >= self.settle_turns:
            self._settle()

    def _settle(self) -> None:
        """Move the part of the audit on which all places agree out of the backpointers."""
        ends, turn = set(self.best), len(self.back)
        while len(ends) > 1 and turn:
            turn -= 1
            ends = {self.back[turn][end][0] for end in ends}
        if len(ends) == 1:
            self.settled.append(self._letters(ends.pop(), turn))
            self.back = self.back[turn:]
        # Looking again after every turn would take quadratic time where places disagree for long.
        self.settle_turns = max(self.settle_turns, 2 * len(self.back))

    def _letters(self, place: int, turns: int) -> str:
        letters = []
        for pointers in reversed(self.back[:turns]):
            place, letter = pointers[place]
            letters.append(letter)
        return "".join(reversed(letters))

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the cheapest repair."""
        ends = []
        for place, (cost, rank, digest, filled) in self.best.items():
            for at, inserted in INSERTIONS[place].items():
                if at in COMPLETE:
                    ends.append((cost + INSERT * len(inserted), rank, "I" * len(inserted), place, inserted))
        cost, _, letters, place, inserted = min(ends)
        digest, _ = _extend(*self.best[place][2:], [f"{ROLES[i]}:" for i in inserted])
        return cost, "".join(self.settled) + self._letters(place, len(self.back)) + letters, digest.hexdigest()


def _extend(digest, filled: bool, turns: list[str]):
    """The digest of some lines and ``turns`` after them; the given digest stays as it is."""
    if not turns:
        return digest, filled
    digest = digest.copy()
    digest.update((("\n" if filled else "") + "\n".join(turns)).encode())
    return digest, True


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Reading:
    """Counts and repairs of the conversation being read."""

    def __init__(self, key):
        self.key, self.repair = key, Repair()
        self.counts = dict.fromkeys(COUNTS, 0)
        self.last_turn = self.last_initial = None

    def add(self, numbered: bool, turn: int, role: str, text: str, fault: str) -> None:
        if numbered:
            if self.last_turn is not None and turn != self.last_turn:
                self.counts["gaps"] += turn - self.last_turn - 1
            self.last_turn = turn
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.last_initial is not None and (self.last_initial, initial) not in ALTERNATING:
            self.counts["illegal"] += 1
        self.last_initial = initial
        self.repair.add(initial, fault, role, text)

    def row(self) -> tuple:
        self.counts["cost"], audit, digest = self.repair.result()
        return (self.key, *self.counts.values(), audit, digest)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["id", *COUNTS, "audit", "repaired_sha256"]
    reading, done = None, []
    for batch in batches:
        for key, *turn in zip(*(batch[name].tolist() for name in ("id", "numbered", "turn", "role", "text", "fault"))):
            if reading is None or key != reading.key:
                if reading is not None:
                    done.append(reading.row())
                reading = _Reading(key)
            reading.add(*turn)
        if done:
            yield pd.DataFrame(done, columns=names)
            done = []
    if reading is not None:
        yield pd.DataFrame([reading.row()], columns=names)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``(<id_col>, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``. Turns stand
    in the order of their numbers, without a number first, ties by role and text. The first fault of a turn counts: it is blank, it
    repeats role and text of an earlier turn, or its text does not end a sentence. ``gaps`` are missing turn
    numbers, ``illegal`` neighbours whose roles do not alternate. ``audit`` has a letter for every edit:
    K keeps a turn, R gives it the role user or assistant, D deletes it, which blank and repeated turns
    require, and I inserts an empty one. ``repaired_sha256`` is over the lines ``role:text`` that remain.

    ``conversations`` lists ids to report even if they have no turn. A null role or text is empty. Rows
    without a conversation id are left out, other columns are ignored.
    """
    turn, text = F.col(turn_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))
    ending = F.right(F.btrim("text", F.lit(SEPARATORS)), F.lit(1))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("numbered", "turn")) > 1
    fault = (F.when(ending == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.contains(F.lit(SENTENCE_ENDS), ending), "truncated").otherwise(""))
    # One shuffle deals out whole conversations; the window and the stream both use it.
    rows = (turns.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), turn.isNotNull().alias("numbered"), F.coalesce(turn, F.lit(0)).alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"))
            .repartition("id").withColumn("again", earlier).withColumn("fault", fault)
            .sortWithinPartitions("id", "numbered", "turn", "role", "text", "again")
            .select("id", "numbered", "turn", "role", "text", "fault"))
    schema = StructType([StructField("id", turns.schema[id_col].dataType), *(StructField(n, LongType()) for n in COUNTS),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    found = rows.mapInPandas(_repair, schema)
    if conversations is not None:
        ids = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
        found = ids.join(found, "id", "full").select(
            "id", *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in COUNTS),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
    return found.withColumnRenamed("id", id_col)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
