"""Repeated passages are cut from later documents, and nothing else is."""

import random

from paperlens.llm.repeated_passages import remove_repeated_passages


def words(rng, n):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(n))


def rest(text, spans):
    """``text`` without its spans."""
    at, out = 0, ""
    for a, b in spans:
        out, at = out + text[at:a], b
    return out + text[at:]


def test_later_copies_go_and_the_earliest_stays(spark):
    rng = random.Random(3)
    passage, line = words(rng, 60), words(rng, 30)
    rows = [(7, f"{words(rng, 40)} {passage} {words(rng, 40)}"), (3, f"é {words(rng, 9)} {passage}"),
            (9, f"{words(rng, 5)}\n{line}\n{words(rng, 50)}"), (8, f"{line}\n{words(rng, 20)}"),
            (1, words(rng, 300)), (5, f"{words(rng, 30)} {passage.upper()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    before = dict(rows)
    assert all(out[i].text == rest(before[i], out[i].removed_spans) for i in before)
    assert all(out[i].text == before[i] for i in (1, 3, 8))
    assert line not in out[9].text and len(out[9].text.split()) == 55
    for i, others in ((7, 80), (5, 30)):
        left = len(out[i].text.split())
        # Where a passage begins inside a line, some words at its edges can stay.
        assert others <= left <= others + 25, (i, left)


def test_phrases_that_texts_share_stay(spark):
    rng = random.Random(4)
    phrase = words(rng, 10)
    rows = [(i, f"{words(rng, 30)} {phrase} {words(rng, 30)}") for i in range(20)]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in out.collect()} == set(rows)


def test_short_lines_go_as_whole_lines_only(spark):
    rng = random.Random(6)
    line, tiny = words(rng, 9), words(rng, 3)
    rows = [(i, f"{words(rng, 30)}\n{line}\n{tiny}\n{words(rng, 30)}") for i in range(1, 20)]
    rows += [(0, f"{words(rng, 12)} {line} {words(rng, 12)}"), (20, f"{line.upper()}\n{words(rng, 12)} {line}\n{line}")]
    out = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before = dict(rows)
    assert all(out[i].text == rest(before[i], out[i].removed_spans) for i in before)
    assert out[0].text == before[0] and out[1].text == before[1]
    assert all(out[i].text == before[i].replace(line + "\n", "") for i in range(2, 20))
    assert out[20].text == before[20].split("\n")[1] + "\n"


def test_odd_rows(spark):
    long_text = words(random.Random(5), 50)
    rows = [(1, None, "k"), (2, "", "k"), (3, long_text, "k"), (3, long_text, "k"), (4, long_text, None),
            (None, long_text, "k"), (5, f"{long_text}\n{long_text}", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    out = remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "digest", "removed_spans"]
    got = sorted(((r.doc_id, r.text, r.digest) for r in out.collect()), key=str)
    assert got == sorted([(1, None, "k"), (2, "", "k"), (3, long_text, "k"), (3, long_text, "k"), (4, "", None),
                          (None, long_text, "k"), (5, "", "k")], key=str)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
