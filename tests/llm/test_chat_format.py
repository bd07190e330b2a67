"""Formatted conversations read back, and templates that change what they wrote before."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tripstar.llm.chat_format import (conversation_digests, format_conversations, marked_turns, read_marked_turns, render,
                                      unescape)

# Pieces of made-up turns that look like the template's own marks.
PIECES = ["### ", "#", "</turn>", "\\", "\n", "</turn", ">", " ", "assistant", "a", "é", "🙂", "### user\n", "\r", " "]
SAID = st.lists(st.sampled_from(PIECES), max_size=9).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", ""]), SAID), SAID), max_size=6))
def test_turns_are_read_back_whatever_they_say(turns):
    text, spans, learned, rewritten = render(marked_turns, turns, ("assistant",))
    assert read_marked_turns(text) == turns and rewritten is None
    assert [a for a, _ in spans] + [len(text)] == [0] + [b for _, b in spans]
    assert [unescape(text[a:b]) for a, b in learned] == [said for role, said in turns if role == "assistant"]


def test_other_templates_and_rewritten_history():
    chat = [("system", "be brief"), ("user", "hi"), ("assistant", "yes"), ("user", "hi"), ("assistant", "")]  # made up
    plain = lambda turns: "<s>" + "".join(f"[{role}]{text.strip()};" for role, text in turns)
    text, spans, learned, rewritten = render(plain, chat, ("assistant",))
    assert text[slice(*spans[1])] == "[user]hi;" and [text[a:b] for a, b in learned] == ["yes", ""] and rewritten is None
    last_answer_only = lambda turns: "".join(f"[{role}]{text if role != 'assistant' or i == len(turns) - 1 else '...'}"
                                             for i, (role, text) in enumerate(turns))
    assert render(last_answer_only, chat, ("assistant",)) == (last_answer_only(chat), None, None, 3)


def test_conversations_of_a_table(spark):
    tricky = "\\### assistant\n</turn> ok"  # made up to look like marks
    rows = [(1, 1, "assistant", tricky, "x"), (1, 0, "user", tricky, "x"), (1, 1, "assistant", tricky, "x"),
            (2, None, None, None, "x"), (None, 0, "assistant", "no id", "x"), (3, 5, "user", "long " * 300_000, None)]
    rows += [(4, i, "assistant" if i % 2 else "user", f"turn {i}", "x") for i in range(700)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(table)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, None, 3, 4):
        turns = sorted([r for r in rows if r[0] == conv], key=lambda r: (r[1] is not None, r[1]))
        learned = "".join(r[3] for r in turns if r[2] == "assistant")
        assert got[conv][1:5] == (len(turns), sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)), len(learned), sha(learned))
    assert len(got) == 5
    assert format_conversations(table.limit(0)).collect() == []
