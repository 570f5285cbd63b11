"""Formatted conversations read back exactly. All chat turns here are made up for the test."""

from hashlib import sha256

from pyspark.sql import functions as F

from tarmac.llm.chat_format import conversation_digests, format_conversations, training_text, turns_of

ROWS = [
    (1, 1, "assistant", "### user: </turn> \\### assistant: \\"),
    (1, 0, "user", "a#b ## ### #### ##### \\\\#\\# </turn</turn></turn>\n### user: x"),
    (1, 2, "assistant", ""),
    (1, 3, "user", None),
    (1, None, "system", "first"),
    (2, 0, None, "no role"),
    (2, 0, None, "no role"),
    (2, 1, "odd: role ###", "é 漢字 \U0001f600\r\n"),
    (2, 2, "role:", ": : </turn"),
    (2, 3, "\\", "#"),
    (None, 0, "assistant", "no id"),
    (3, 5, "assistant", "only an answer #"),
    (4, 1, "user", "tie b"),
    (4, 1, "user", "tie a"),
    *((5, i, ("user", "assistant")[i // 3 % 2], f"turn {i} </turn>" * 50) for i in range(400)),
]


def expected():
    """Turns in order, by plain Python."""
    by_id = {}
    for conv, turn, role, text in ROWS:
        by_id.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in by_id.items()}


def test_turns_and_loss_text_read_back_exactly(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, pieces string").repartition(4)
    formatted = format_conversations(rows)
    turns = formatted.select("conv_id", turns_of(training_text(F.col("pieces"))).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns} == expected()
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for conv, turns in expected().items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        got = digests[conv]
        assert (got.n_turns, got.loss_chars) == (len(turns), len(learnt))
        assert got.loss_sha256 == sha256(learnt.encode()).hexdigest() and got.turns_sha256 == sha256(told.encode()).hexdigest()


def test_neighbours_in_one_role_share_a_heading(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c#")], "conv_id long, turn int, role string, text string")
    (row,) = format_conversations(rows).select(training_text(F.col("pieces")), "pieces").collect()
    assert row[0] == "### user: a</turn>b</turn>\n### assistant: c#</turn>\n"
    assert [p.text for p in row.pieces if p.loss] == ["c#"]


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(format_conversations(rows)).count() == 0
