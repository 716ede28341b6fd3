from __future__ import annotations

from tabweld.llm.quotes import link_replies

# A made-up exchange for the test.
MESSAGES = [
    (1, 0, "Shall we meet on Monday?\n\nThe room is\nfree."),
    (1, 1, "> Shall we meet on\n> Monday?\n\nYes."),
    (1, 2, "> The  ROOM is free.\nWhich room?"),
    (1, 3, "> > Shall we meet on Monday?\n> Yes.\n\nGood, 5 > 4."),
    (1, 4, ">> Yes.\n> Good, 5 > 4.\r\nSee you."),
    (1, 5, "> Nobody said this.\nHello?"),
    (2, 0, "Yes."),
    (2, 1, "> Shall we meet on Monday?\nOther talk."),
    (3, 0, None),
    (3, 1, ">"),
    (3, None, "> Yes."),
    (None, 4, "> Yes.\nx"),
]


def test_links_and_own_text(spark):
    rows = spark.createDataFrame([(*m, "t") for m in MESSAGES + MESSAGES[1:2]], "conv_id long, turn long, text string, thread string")
    out = link_replies(rows)
    assert out.columns == ["conv_id", "turn", "text", "reply_to", "thread", "depth"]
    got = sorted(((r.conv_id or 0, -1 if r.turn is None else r.turn), r.text, r.reply_to, r.thread, r.depth) for r in out.collect())
    assert got == [
        ((0, 4), "x", None, None, 0),
        ((1, 0), "Shall we meet on Monday?\n\nThe room is\nfree.", None, 0, 0),
        ((1, 1), "Yes.", 0, 0, 1),
        ((1, 1), "Yes.", 0, 0, 1),
        ((1, 2), "Which room?", 0, 0, 1),
        ((1, 3), "Good, 5 > 4.", 1, 0, 2),
        ((1, 4), "See you.", 3, 0, 3),
        ((1, 5), "Hello?", None, 5, 0),
        ((2, 0), "Yes.", None, 0, 0),
        ((2, 1), "Other talk.", None, 1, 0),
        ((3, -1), "", None, None, 0),
        ((3, 0), "", None, 0, 0),
        ((3, 1), "", None, 1, 0),
    ]


def test_long_chain_and_empty_table(spark):
    lines = [f"message number {i}" for i in range(70)]
    rows = [(1, i, (f"> {lines[i - 1]}\n" if i else "") + line) for i, line in enumerate(lines)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    assert [(r.thread, r.depth, r.text) for r in link_replies(messages).orderBy("turn").collect()] == [(0, i, line) for i, line in enumerate(lines)]
    assert link_replies(messages.limit(0)).count() == 0
