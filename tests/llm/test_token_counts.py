"""The automaton against greedy matching that tries every token length."""

import os
import random

from paperlens.llm.token_counts import build_longest_match, count_tokens, read_vocabulary


def greedy(word, vocabulary):
    longest, at, n = max(map(len, vocabulary)), 0, 0
    while at < len(word):
        size = next((s for s in range(longest, 0, -1) if word[at : at + s] in vocabulary), 0)
        if not size:
            return 1
        at, n = at + size, n + 1
    return n


def test_counts_equal_greedy_matching():
    rng = random.Random(1)
    for _ in range(60):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 25))}
        match = build_longest_match(vocabulary)
        for _ in range(60):
            word = bytes(rng.choices(b"abc", k=rng.randint(1, 14)))
            assert match.count(word) == greedy(word, vocabulary), (word, vocabulary)


def test_documents(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = [(1, "The river rose overnight"), (2, "unbelievableness é漢字\n\tx"), (3, None), (4, ""), (5, " \n"),
            (6, "the " * 50000), (6, "the " * 50000), (None, "a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_tokens string")
    known = set(vocabulary)
    out = sorted(map(tuple, count_tokens(docs, vocabulary).collect()), key=str)
    want = [(i, len((t or "").split()), sum(greedy(b" " + w.encode(), known) for w in (t or "").split()[:10])
             * (5000 if i == 6 else 1)) for i, t in rows]
    assert out == sorted(want, key=str)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
