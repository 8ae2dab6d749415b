"""Source targets, apportionment and the mix, against direct computations."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paperlens.llm.mixing import mix_sources, sainte_lague, take_mix, word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Fill sources by weight; what is above the limit goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, total = {}, share * sum(sizes.values())
    open_sources = set(sizes)
    while open_sources:
        left = total - sum(out.values())
        each = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if each[s] > most * sizes[s]}
        if not full:
            return out | each
        out |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return out


def documents(seed, n=400):
    rng = random.Random(seed)
    return [(i, " ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([0, 3, 40, 300]))),
             rng.choices(["web", "wiki", "books", "Code", "é", "", None], [30, 3, 2, 1, 1, 1, 1])[0]) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_source_comes_near_its_target(spark, seed):
    rows = documents(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs)
    out = mix.collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    by_id = {i: (len(WORD.findall(text)), source) for i, text, source in rows}
    for size, source in by_id.values():
        sizes[source] += size
    want = targets(sizes)
    assert len(out) == len(rows)
    for r in out:
        size, source = by_id[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and 0 <= r.taken <= 2 * size
        assert r.target == pytest.approx(want[source])
        taken[source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 64, source
    assert sorted(map(tuple, out)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    mixed = take_mix(docs, mix).groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("n"))
    assert {r.doc_id: r.n for r in mixed.collect()} == {r.doc_id: r.taken for r in out if r.taken}


@pytest.mark.parametrize("seats", [0, 1, 7, 1000])
def test_seats_go_to_the_highest_quotients(spark, seats):
    votes = {1: 53000, 2: 24000, 3: 23000, 4: 7, 5: 0, 6: 24000}
    want = dict.fromkeys(votes, 0)
    for _ in range(seats):
        want[max(votes, key=lambda p: (votes[p] / (2 * want[p] + 1), -p))] += 1
    rows = spark.createDataFrame([(0, p, float(v), seats) for p, v in votes.items()],
                                 "g int, party int, votes double, seats long")
    assert {r.party: r.won for r in sainte_lague(rows, ["g"], "party").collect()} == want


def test_words_are_runs_without_white_space(spark):
    rows = ["", None, " ", "a", "\ta\x0bb\x0c c\r\n", "a\xa0b c", "\x1ca b", "x" * 9]
    out = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    got = {r.i: r.n for r in out.select("i", word_count(F.col("t")).alias("n")).collect()}
    assert got == {i: len(WORD.findall(t or "")) for i, t in enumerate(rows)}


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string, size string, target string"
    nothing = spark.createDataFrame([], schema)
    assert mix_sources(nothing).count() == 0
    blank = spark.createDataFrame([(1, None, None, "s", "t"), (2, " ", "a", "s", "t")], schema)
    assert {(r.doc_id, r.size, r.taken) for r in mix_sources(blank).collect()} == {(1, 0, 0), (2, 0, 0)}
    twice = spark.createDataFrame([(1, "a b c", "a", "s", "t")] * 2, schema)
    assert [r.taken <= 6 for r in mix_sources(twice).collect()] == [True, True]
