"""Surface counts against plain Python, and verdicts on good and foreign text."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from paperlens.llm.quality import LEAST_LIKENESS, ROWS, count_quality_model, draw_ids, judge_quality, ngrams
from paperlens.llm.text_kernel import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered), failed)


def test_counts_equal_those_of_plain_python(spark):
    rng = random.Random(1)
    pieces = ["a", "b", "é", "ßß", "#x", "<p>", "\n", "\n\n", " ", "\t", "\r\n", "a b\n", "\xa0", "漢字", "a b c d e "]
    rows = [(i, "".join(rng.choices(pieces, k=rng.choice([1, 5, 30, 200])))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "a b\n"), (903, "\na b"), (904, "a\na"), (905, "word " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = judge_quality(docs, count_quality_model(docs, F.lit(False)))
    for r in out.collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == counts(dict(rows)[r.doc_id]), r.doc_id
        assert r.kept == (not r.base_failed)


def test_text_unlike_the_trusted_is_not_kept(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["river", "stone", "walking", "morning", "table", "under"]) + rng.choice(["s", "", "ly"])
                             for _ in range(60))
    noise = lambda: " ".join("".join(rng.choices("zxqjkvw#$%", k=7)) for _ in range(60))
    rows = [(i, plain(), i % 2 == 0) for i in range(200)] + [(1000 + i, noise(), False) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    out = judge_quality(docs, count_quality_model(docs, F.col("good"))).where("not base_failed").collect()
    assert {r.kept for r in out if r.doc_id < 1000} == {True}
    assert {r.kept for r in out if r.doc_id >= 1000} == {False}


def test_odd_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, likeness string")
    assert judge_quality(docs, count_quality_model(docs, F.lit(None).cast("boolean"))).count() == 0


def test_likeness_is_the_mean_log_ratio_of_both_multinomials(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["on", "stone", "é", "river", "to"], k=30)), i % 3 == 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    grams = {i: [int(g) for g in ngrams(next(text_slices(pa.array([text]))))[1]] for i, text, _ in rows}
    corpus = Counter(g for i, _, _ in rows for g in grams[i])
    trusted = Counter(g for i, _, good in rows if good for g in grams[i])
    ratio = lambda g: (math.log((trusted[g] + 1) / (sum(trusted.values()) + ROWS))
                       - math.log((corpus[g] + 1) / (sum(corpus.values()) + ROWS)))
    for r in judge_quality(docs, count_quality_model(docs, F.col("good"))).collect():
        expected = sum(map(ratio, grams[r.doc_id])) / len(grams[r.doc_id])
        assert abs(r.likeness - expected) < 1e-4
        assert r.kept == (not r.base_failed and r.likeness >= LEAST_LIKENESS)


def test_a_bounded_number_of_ids_is_drawn(spark):
    ids = spark.range(5000).union(spark.range(5000)).union(spark.createDataFrame([(None,)], "id long"))
    assert draw_ids(ids).count() == 5000
    few = sorted(r.id for r in draw_ids(ids, most=500).collect())
    assert 350 < len(few) < 650 and few == sorted(r.id for r in draw_ids(ids.repartition(7), most=500).collect())
    assert draw_ids(ids.limit(0)).count() == 0
