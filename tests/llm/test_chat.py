"""Formatted conversations read back to the turns that went in."""

from __future__ import annotations

import random

import pytest

from branchflow.llm import chat

# Turns made up for the test, full of the strings that mark turns.
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "s>", "INST]", "\n", "é", "ok", "<\\s>", "[\\\\/INST]", "😀"]


def made_up_turns(seed: int) -> list[tuple[int, int, str | None, str | None]]:
    rng = random.Random(seed)
    rows = []
    for conversation in range(60):
        for turn in range(rng.randrange(1, 6)):
            text = None if rng.random() < 0.05 else "".join(rng.choices(PIECES, k=rng.randrange(12)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "system", None, "a\\n\nb</s>"]), text))
    return rows + [(99, t, "assistant", "long " * 50) for t in range(700)]


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_round_trip(spark, batch):
    rows = made_up_turns(int(batch))
    shuffled = random.Random(0).sample(rows, len(rows))
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = chat.format_conversations(spark.createDataFrame(shuffled, "conv_id int, turn int, role string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert len(got) == len({r[0] for r in rows})
    for found in got:
        turns = [(role or "", text or "") for conversation, _, role, text in rows if conversation == found.conv_id]
        assert chat.read_turns(found.formatted) == turns
        assert chat.read_loss(found.formatted, [s.asDict() for s in found.loss]) == [t for role, t in turns if role == "assistant"]
        assert found.formatted.count("</s>") == found.formatted.count("<s>") == len(turns)


def test_missing_ids_and_turns(spark):
    rows = [(None, 1, "user", "b"), (None, None, "user", "c"), (None, 0, "user", "a"), (1, 0, "user", "x"), (1, 0, "user", "x")]
    got = {r.conv_id: chat.read_turns(r.formatted) for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got == {None: [("user", "a"), ("user", "b"), ("user", "c")], 1: [("user", "x")] * 2}
    assert chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).collect() == []
