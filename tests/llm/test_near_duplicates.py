"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re
from itertools import combinations

import pytest

from paperlens.llm.near_duplicates import near_duplicates
from paperlens.llm.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1)))


def expected(rows, width, percent):
    """``(id, set size, smallest id reachable)`` by comparing every pair."""
    sets = {i: shingle_set(text, width) for i, text in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def texts(seed=1):
    """Groups of edited copies, chains of small edits, short texts and unrelated ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    out = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 12, 40, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(len(base) // 25, 2))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    return out + ["a b", "A  b", "a", "a", "", "  \n", None, "é ß", "É ß"]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, width):
    found = texts()
    random.Random(5).shuffle(found)
    rows = [(3 * i - 20, text) for i, text in enumerate(found)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=width)
    want = expected(rows, width, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out.collect()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in out.collect())


def test_many_copies_of_near_copies_form_one_group(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[: i % 7] + ["x"] + base[i % 7 + 1 :])) for i in range(400)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in out.collect()} == {0}


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", 9, "x"), (1, "a b c d e f", 9, "x"), (None, "a b c d e f", 9, "x"), (2, None, 9, "x"),
            (3, "", 9, "x"), (4, "a b c d e f", 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long, bucket string")
    out = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert out == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, True), (2, 0, 2, True),
                          (3, 0, 3, True), (4, 2, 1, False)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_compared_pairs_grow_with_the_group_not_with_its_square(spark, monkeypatch):
    counts = {}
    save = Workspace.save

    def counting(self, df, name):
        saved = save(self, df, name)
        counts[name] = saved.count()
        return saved

    monkeypatch.setattr(Workspace, "save", counting)
    seen = []
    for n in (300, 1200):
        rng = random.Random(n)
        base = [f"w{i}" for i in range(100)]
        # Half of these near copies differ from the base in so many words that they are linked with no other.
        rows = [(i, " ".join(f"x{rng.random()}" if rng.random() < (0.01, 0.12)[i % 2] else w for w in base)) for i in range(n)]
        near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
        assert counts["stars"] > n / 2
        seen.append(counts["missing"] + counts["stars"])
    assert seen[1] < 8 * seen[0]
