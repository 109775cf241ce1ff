"""Removal of repeated passages against a search through all strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from branchflow.llm import repeats


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Spans to remove and bytes to keep, by looking every string of 50 bytes up."""
    rank = lambda key: float("inf") if key is None else key
    owner: dict[bytes, float] = {}
    texts = [(rank(key), (text or "").encode()) for key, text in rows]
    for key, text in texts:
        for i in range(len(text) - 49):
            owner[text[i : i + 50]] = min(owner.get(text[i : i + 50], key), key)
    found = []
    for (key, _), (order, text) in zip(rows, texts, strict=True):
        gone = {i + k for i in range(len(text) - 49) if owner[text[i : i + 50]] < order for k in range(50)}
        starts = [i for i in sorted(gone) if i - 1 not in gone]
        ends = [i + 1 for i in sorted(gone) if i + 1 not in gone]
        found.append((key, list(zip(starts, ends, strict=True)), bytes(b for i, b in enumerate(text) if i not in gone)))
    return sorted(found, key=str)


def made_up_texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Texts that share passages of about 50 bytes, at edges and inside each other."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randrange(44, 90))) for _ in range(12)] + ["a" * 70, "ab" * 40]
    rows = []
    for i in range(150):
        parts = [p[rng.randrange(4) : len(p) - rng.randrange(4)] if rng.random() < 0.6 else "".join(rng.choices("abcdé \n", k=rng.randrange(60))) for p in rng.choices(passages, k=rng.randrange(5))]
        rows.append((1000 - 3 * i, "".join(parts)))
    whole = rows[5][1] + rows[9][1]
    return rows + [(7, whole), (8, whole), (8, whole), (None, whole), (None, whole), (9, None), (10, ""), (11, whole[:49])]


@pytest.mark.parametrize(("block", "common"), [(700, 30_000), (8_000_000, 30_000), (700, 3), (8_000_000, 3)])
def test_matches_a_search_of_all_strings(spark, monkeypatch, block, common):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "COMMON_PER_BLOCK", 0)
    rows = made_up_texts(block)
    df = spark.createDataFrame([(key, text, "x") for key, text in rows], "doc_id long, text string, block string")
    got = [(r.id, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in repeats.without_repeats(df).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_anchors_do_not_depend_on_slices(monkeypatch):
    rng = np.random.default_rng(2)
    data, lengths = rng.integers(97, 101, 5_000).astype(np.uint8), np.array([0, 30, 1_970, 50, 2_950])
    by_string = lambda: {int(s) + k: int(h) for h, s, n in zip(*repeats.anchors(data, lengths), strict=True) for k in range(n)}
    whole = by_string()
    assert len(whole) == (1_970 - 49) + 1 + (2_950 - 49)
    monkeypatch.setattr(repeats, "SLICE", 64)
    assert by_string() == whole


def bytes_by_shard(texts: list[str], shards: int, common: int) -> list[int]:
    """Text that one block of documents sends to each shard."""
    block = pa.table({"id": range(len(texts)), "data": [t.encode() for t in texts], "block": pa.array([0] * len(texts), pa.int32())})
    kept = repeats._repeated_anchors(common)
    listed = repeats._find_anchors(shards)(block)
    repeated = pa.concat_tables([kept(listed.slice(i, 1)) for i in range(len(listed))])
    sent = repeats._send_pieces(shards)(block, repeated)
    return [len(t) for t, place in zip(sent["texts"].to_pylist(), sent["place"].to_pylist(), strict=True) if place >= 0]


def test_a_common_passage_is_spread_over_shards():
    rng = random.Random(4)
    other = lambda: "".join(rng.choices("abcdefgh ", k=60))
    texts = [f"{other()}The passage that all of these documents have, with other text around it.{other()}" for _ in range(2_000)]
    sizes = bytes_by_shard(texts, 40, 100)
    assert len(sizes) == 40 and max(sizes) < 3 * sum(sizes) / 40


def test_equal_pieces_of_a_document_are_sent_once():
    assert sum(bytes_by_shard(["a" * 5_000, "b" + "a" * 3_000], 4, 30_000)) < 500


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
