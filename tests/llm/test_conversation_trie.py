"""The prefix trie against one built turn by turn in plain Python."""

import hashlib
import random

from paperlens.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, Depth string"


def brute_force(conversations):
    """``conversations``: id -> list of (role, text)."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        own = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        parts = [below(child) for child in children.get(node, [])]
        return sum(leaves for leaves, _ in parts) or 1, own + sum(saved for _, saved in parts)

    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children.get(node, [])),
                   *below(node), hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
                  for node, ids in members.items())


def found(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect())


def test_equals_a_trie_built_turn_by_turn(spark):
    rng = random.Random(5)
    conversations = {}
    for c in range(300):
        # Made-up turns: few words, so that openings of all lengths are shared; some conversations are copies.
        like = conversations.get(rng.randrange(300), []) if rng.random() < 0.7 else []
        own = [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "b c", "d e f"])) for _ in range(rng.randrange(12))]
        conversations[c] = like[: rng.randrange(len(like) + 1)] + own if rng.random() < 0.8 else list(like)
    rows = [(c, 3 * i - 5, role or None, text or None, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "x", "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert found(conversation_trie(table, conversations=ids)) == brute_force(conversations)


def test_a_long_conversation_and_its_copy(spark):
    # Made-up turns; numbers far apart and one missing.
    turns = [("user", f"word {i}") for i in range(2500)]
    longer = turns + [("assistant", "the end")]
    rows = [(7, i, *t, "") for i, t in enumerate(longer)] + [(9, None if i == 0 else 5 * i, *t, "") for i, t in enumerate(turns)]
    out = {(r.conv_id, r.depth): r for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == 2502 and set(c for c, _ in out) == {7}
    assert out[7, 0].saved_tokens == out[7, 1].saved_tokens == 5000
    assert out[7, 2000].saved_tokens == 2 * 501 and out[7, 2501].n_convs == 1
    assert out[7, 2500].ends_sha256 == hashlib.sha256(b"9").hexdigest()


def test_many_equal_conversations_end_in_one_node(spark):
    ids = list(range(0, 30000, 3))
    table = spark.createDataFrame([(c, 0, "user", "same", "") for c in ids], SCHEMA)
    root, leaf = sorted(conversation_trie(table).collect(), key=lambda r: r.depth)
    assert (root.n_convs, root.n_leaves, root.saved_tokens) == (10000, 1, 9999)
    assert leaf.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_an_empty_table_has_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
