"""Formatted chats are read back and compared with the source turns. All turns are made up for the test."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tallyframe.llm import chat

TEXTS = ["", None, "hi", "a <|end|> b", r"<\|end|>", r"<\\|turn|><|says|>", "<", "|end|>", "\\", "$1 \\$ é\U0001f600", "<<||<|"]


def conversations():
    rows = [(i, 2 * k, "user", t, "x") for i in range(4) for k, t in enumerate(TEXTS)]
    rows += [(i, 2 * k + 1, "assistant", t, "y") for i in range(4) for k, t in enumerate(reversed(TEXTS))]
    rows += [(7, 0, "system", "s", ""), (7, 1, "user", "u", ""), (8, 0, "assistant", "first", "")]
    rows += [(9, 0, "user", "a", ""), (9, 1, "user", "b", ""), (10, None, "<|end|>", "odd role", "")]
    return rows + [(None, 0, None, None, ""), (11, 0, "user", "twice", ""), (11, 0, "user", "twice", "")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_everything_is_read_back(spark):
    rows = conversations()
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, segments string")
    groups = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        groups[conv].append((-1 if turn is None else turn, role or "", text or ""))
    found = {r.conv_id: r for r in chat.chat_digests(df.repartition(3)).collect()}
    assert found.keys() == groups.keys()
    for conv, turns in groups.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, r, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert {c for c, r in found.items() if r.valid} == {0, 1, 2, 3, 7}


def test_segments_of_one_chat(spark):
    df = spark.createDataFrame([(1, 0, "user", "q <|end|>"), (1, 1, "assistant", "a")], "conv_id long, turn long, role string, text string")
    row = chat.format_chats(df).select("segments", chat.formatted().alias("text")).first()
    assert row.text == "<|turn|>user<|says|>q <\\|end|><|end|><|turn|>assistant<|says|>a<|end|>"
    assert [s.text for s in row.segments if s.loss] == ["a"]
    assert chat.format_chats(df.where(F.lit(False))).count() == 0
