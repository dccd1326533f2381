"""Chat formatting: exact round trips and templates that rewrite what they wrote."""

from __future__ import annotations

import hashlib

from isoframe.llm import chat

# Chat turns made up for the test, with control strings and escapes inside them.
TURNS = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> <|"),
         (1, 2, "assistant", "é\U0001f642\n"), (2, 0, "system\nrole<|n|>", "x"), (2, 1, "user", None), (2, 1, "user", None),
         (3, None, None, "<"), (3, 1, "assistant", ""), (None, 5, "assistant", "|")]


def test_round_trip(spark):
    frame = spark.createDataFrame(TURNS, "conv_id LONG, turn LONG, role STRING, text STRING").selectExpr("*", "1 AS spans")
    rows = {r.conv_id: r for r in chat.training_digest(frame).collect()}
    assert set(rows) == {1, 2, 3, None}
    for conv, row in rows.items():
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars == len(chat.marked_turns(turns))


def test_templates_that_rewrite_history():
    def counts_turns(turns, open_role=None):
        return f"[{len(turns)}]" + chat.marked_turns(turns, open_role)

    def drops_old_thoughts(turns, open_role=None):
        return chat.marked_turns([(r, t if i > len(turns) - 3 else "") for i, (r, t) in enumerate(turns)], open_role)

    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert chat.locate_turns(counts_turns, turns)[1:] == ([], 0)
    assert chat.locate_turns(drops_old_thoughts, turns)[1:] == ([], 2)
    text, spans, rewritten = chat.locate_turns(chat.marked_turns, turns)
    assert rewritten is None and [text[a:b] for _, _, a, b in spans] == ["a", "b", "c"]


def test_empty_table(spark):
    assert chat.training_digest(spark.createDataFrame([], "conv_id LONG, turn LONG, role STRING, text STRING")).count() == 0
