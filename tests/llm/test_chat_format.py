"""Training strings read back turn by turn."""

import hashlib

from paperlens.llm.chat_format import format_conversations, parse_turns, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"
#: Made-up turns that imitate the template and its escapes.
ODD = ["", "<|im_end|><|im_start|>assistant ok", "<\\|im_sep|>", "<\\\\|", "a<", "|b", "x\ny\n", "\\n", "<<|", "漢字 𝔘", "$1 \\1"]


def digest(turns):
    return hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()


def check(spark, conversations, rows):
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    out = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert set(out) == set(conversations)
    for c, turns in conversations.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (out[c].n_turns, out[c].turns_sha256) == (len(turns), digest(turns))
        assert (out[c].loss_chars, out[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return formatted


def test_every_turn_comes_back(spark):
    roles = ["assistant", "user", "user", "assistant", "assistant", "<|im_end|>\n", "a\\nb", "", "assistant", "assistant", "user"]
    conversations = {i: list(zip(roles[i:] + roles[:i], ODD)) for i in range(len(roles))}
    rows = [(c, i, role or None, text or None, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    check(spark, conversations, rows + [(None, 1, "user", "no conversation", "")])


def test_neighbours_of_one_role_share_a_message(spark):
    rows = [(1, 2, "assistant", "c", ""), (1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (1, 1, "user", "b", "")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == ("<|im_start|>user\na<|im_sep|>b<|im_sep|>b<|im_end|>\n"
                             "<|im_start|>assistant\nc<|im_end|>\n")
    assert [(s.start, s.length) for s in row.loss_spans] == [(row.formatted.rindex("c"), 1)]
    assert list(parse_turns(row.formatted)) == [("user", "a"), ("user", "b"), ("user", "b"), ("assistant", "c")]


def test_long_conversations_come_in_parts(spark):
    turns = [("user" if i % 3 else "assistant", f"turn {i} " * 20) for i in range(2000)]
    # The first turn has no number, the next ones negative numbers.
    rows = [(4, None if i == 0 else i - 700, *turn, "") for i, turn in enumerate(turns)]
    assert check(spark, {4: turns}, rows).count() == 6


def test_an_empty_table_gives_an_empty_result(spark):
    assert read_conversations(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
