"""Repairs against a search over all sequences of edits."""

import hashlib
import heapq
import random
import re

from paperlens.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults(turns):
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def cheapest(turns):
    """Cost, audit and lines of the best repair: edits are tried in the order of cost, then of the audit."""
    marks = faults(turns)
    heap, closed = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (i, roles) in closed:
            continue
        closed.add((i, roles))
        grow = lambda more, letter, at, role, line: heapq.heappush(
            heap, (cost + more, audit + letter, at, roles + role, lines + line)) if re.fullmatch("s?(ua)*u?", roles + role) else None
        for role in ("user", "assistant"):
            grow(5, "I", i, role[0], (f"{role}:",))
        if i < len(turns):
            grow(2, "D", i + 1, "", ())
            if marks[i] in ("", "truncated"):
                late = 5 if marks[i] else 0
                role, text = turns[i]
                if role[:1] in ("s", "u", "a"):
                    grow(late, "K", i + 1, role[0], (f"{role}:{text}",))
                for new in ("user", "assistant"):
                    grow(late + 1, "R", i + 1, new[0], (f"{new}:{text}",))


def made_up_conversation(rng):
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", "é.", "Go on. "]
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts))
            for _ in range(rng.randrange(8))]


def test_equals_a_search_over_all_edits(spark):
    rng = random.Random(3)
    conversations = {c: made_up_conversation(rng) for c in range(400)}
    rows = [(c, 2 * i + (i > 3), role or None, text or None, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = {r.conv_id: r for r in R.repair_conversations(
        spark.createDataFrame(rows + [(None, 0, "user", "x", "")], SCHEMA), conversations=ids).collect()}
    assert set(out) == set(conversations)
    for c, turns in conversations.items():
        cost, audit, text = cheapest(turns)
        r, marks = out[c], faults(turns)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert [r.blank, r.duplicate, r.truncated] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        numbers = [2 * i + (i > 3) for i in range(len(turns))]
        assert r.gaps == (numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0)


def test_settling_backpointers_changes_nothing():
    rng = random.Random(8)
    for _ in range(200):
        turns = [t for _ in range(6) for t in made_up_conversation(rng)]
        often, never = R.Repair(settle_turns=2), R.Repair()
        for (role, text), fault in zip(turns, faults(turns)):
            for repair in (often, never):
                repair.add(role[:1], fault, role, text)
        assert often.result() == never.result()


def test_a_long_conversation_crosses_batches(spark):
    # Made up: sound pairs, one turn repeated under its own number and one without a number.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(30000)]
    out = R.repair_conversations(spark.createDataFrame(rows + [rows[500], (1, None, "system", "Be kind.", "")], SCHEMA)).first()
    assert (out.cost, out.duplicate, out.gaps, out.illegal) == (2, 1, 0, 1)
    assert out.audit == "K" * 502 + "D" + "K" * 29499


def test_an_empty_table_gives_an_empty_result(spark):
    assert R.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
