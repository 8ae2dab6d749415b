"""Packing: best fit against a direct search, and what every packed table must hold."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from paperlens.llm.packing import best_fit, pack_documents


def slow_best_fit(pieces, capacity):
    """Look at every open sequence for the tightest one without a conflict."""
    room, holds, placed = [], [], [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        size, source, cluster = pieces[i]
        keys = {("s", source), ("c", cluster)} - {("s", None), ("c", None)}
        fits = [(room[s], s) for s in range(len(room)) if room[s] >= size and not holds[s] & keys]
        if fits:
            at = min(fits)[1]
        else:
            at = len(room)
            room.append(capacity)
            holds.append(set())
        room[at] -= size
        holds[at] |= keys
        placed[i] = at
    return placed


def test_best_fit_equals_a_search_of_all_sequences():
    rng = random.Random(2)
    for _ in range(60):
        pieces = [(rng.randint(1, 50), rng.choice([None, "a", "b", "c"]), rng.choice([None, 1, 2, 3, 4, 5]))
                  for _ in range(rng.randint(0, 60))]
        assert best_fit(pieces, 50) == slow_best_fit(pieces, 50)


def test_every_word_has_one_place_and_sequences_hold_no_conflict(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["a", "b", "c"], k=rng.choice([0, 1, 5, 90, 230]))), rng.choice(["x", "y", "z", None]))
            for i in range(300)]
    rows += [(1000 + i, "the same text", f"s{i}") for i in range(40)] + [(2000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = pack_documents(docs, capacity=100).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append((r.start_word, r.n_words))
        if r.n_words:
            sequences[r.sequence].append(r)
        else:
            assert r.sequence is None
    for i, text, _ in rows:
        n = len((text or "").split())
        assert sorted(pieces[i]) == [(at, min(100, n - at)) for at in range(0, max(n, 1), 100)]
    about = {i: (text, source) for i, text, source in rows}
    for held in sequences.values():
        assert sum(r.n_words for r in held) == held[0].sequence_words <= 100
        assert sorted(r.position for r in held) == list(range(len(held)))
        named = [about[r.doc_id][1] for r in held if about[r.doc_id][1] is not None]
        assert len(set(named)) == len(named)
        assert len({about[r.doc_id][0] for r in held}) == len(held)


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string, shard string, sequence string"
    assert pack_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b", "x", "", "")] * 3 + [(None, "a b", None, "", "")]
    out = pack_documents(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 4 and len({r.sequence for r in out}) == 4


def test_near_copies_and_pieces_of_one_document_stay_apart(spark):
    rows = [(i // 2, f"text number {i}", None, i % 3) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, near int")
    ids, near = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        ids[r.sequence].append(r.doc_id)
    for r in pack_documents(docs.withColumn("doc_id", F.expr("cast(split(text, ' ')[2] as long)")), cluster=F.col("near")).collect():
        near[r.sequence].append(r.doc_id % 3)
    assert all(len(set(held)) == len(held) for held in [*ids.values(), *near.values()])


def test_large_ids_stay_exact_beside_missing_ones(spark):
    rows = [((1 << 60) + 1, "a b", "x"), (None, "c d", "y"), ((1 << 60) + 3, "e", None)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in out} == {r[0] for r in rows}
