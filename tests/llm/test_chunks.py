"""Content-defined chunks: cuts, lengths, and what an edit changes."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from branchflow.llm import chunks


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghié", k=rng.randrange(2, 9))) for _ in range(words))


def gear_one_by_one(data: bytes) -> list[int]:
    return [sum(int(chunks.GEAR[data[i - k]]) << k for k in range(min(16, i + 1))) % 2**32 for i in range(len(data))]


def test_rolling_hash_and_cuts(monkeypatch):
    data = prose(1, 900).encode()
    hashes = gear_one_by_one(data)
    want = [0]
    while want[-1] < len(data):
        start = want[-1]
        rare = [e for e in range(start + chunks.SHORTEST, start + chunks.NORMAL) if e <= len(data) and hashes[e - 1] >> 24 == 0]
        frequent = [e for e in range(start + chunks.NORMAL, start + chunks.LONGEST) if e <= len(data) and hashes[e - 1] >> 24 & 15 == 0]
        want.append((rare + frequent + [min(start + chunks.LONGEST, len(data))])[0])
    assert chunks.cuts(data) == want
    monkeypatch.setattr(chunks, "PIECE_BYTES", 100)
    assert chunks.cuts(data) == want


@pytest.mark.parametrize("text", ["", "x", "x" * 100_000, prose(2, 50_000)])
def test_chunks_cover_the_text(text):
    found = chunks.cuts(text.encode())
    assert found[0] == 0 and found[-1] == len(text.encode())
    assert all(0 < b - a <= chunks.LONGEST for a, b in pairwise(found))


def test_likeness_survives_shifts():
    text = prose(3, 2_000)
    own = chunks.fingerprint(text)
    assert chunks.containment(own, own) == 1
    assert chunks.containment(own, chunks.fingerprint("inserted " + text[:5_000] + "more" + text[5_000:])) > 0.93
    assert 0.55 < chunks.containment(own, chunks.fingerprint(text[: len(text) * 2 // 3])) < 0.7
    assert chunks.containment(own, chunks.fingerprint(prose(4, 2_000))) == 0


def test_columns_of_likeness(spark):
    text = prose(5, 300)
    rows = [(1, None, "", "x"), (2, text, text, None), (3, text, text + " more", text)]
    df = spark.createDataFrame(rows, "near string, text string, a string, b string").withColumnRenamed("near", "near_a")
    got = chunks.compare_texts(df, "text", {"a": "near_a", "b": "near_b"}).collect()
    assert [(r.near_a == 1, r.near_b) for r in got] == [(True, 0.0), (True, 0.0), (False, 1.0)]
    assert got[1].fingerprint == got[2].fingerprint == got[1].a_fingerprint
    assert chunks.compare_texts(df.limit(0), "text", {"a": "near_a"}).collect() == []
