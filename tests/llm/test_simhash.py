"""SimHash fingerprints and near-duplicate groups against pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchflow.llm import simhash
from branchflow.llm.components import components


def groups_by_pairs(points: list[int], radius: int) -> list[int]:
    """Smallest index reachable from each point, comparing every pair."""
    group = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(points):
            for j, b in enumerate(points):
                if (a ^ b).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def near_points(seed: int, n: int) -> list[int]:
    """Random fingerprints, half of them a few bits from an earlier one."""
    rng = random.Random(seed)
    points: list[int] = []
    for _ in range(n):
        if points and rng.random() < 0.5:
            point = rng.choice(points)
            for _ in range(rng.randrange(5)):
                point ^= 1 << rng.randrange(64)
            points.append(point)
        else:
            points.append(rng.getrandbits(64))
    return list(dict.fromkeys(points))


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_tree_finds_every_pair(monkeypatch, radius):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 4)
    points = near_points(radius, 300)
    got = simhash.close_groups(np.array(points, np.uint64), np.ones(len(points), bool), radius)
    assert got.tolist() == groups_by_pairs(points, radius)


def test_fingerprint_follows_the_majority_of_hashed_shingles(spark):
    texts = [None, " \n", "One", "ONE two", "a b c d a b c É é", "x y z " * 60_000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.fingerprint for r in simhash.with_fingerprints(df).collect()}
    for i, text in enumerate(texts[:5]):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (text or "").split()]
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        # Spark's xxhash64 of one string uses the same hash and seed
        hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i] % 2**64 == want


def test_groups_span_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 20)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(60)]
    texts += [f"{t} more" for t in texts[:30]] + texts[:20] + [None, "", "one", "one"]
    rows = [(1000 - i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, first string")).collect()}
    keys = sorted(got)
    want = groups_by_pairs([got[k][0] for k in keys], 2)
    assert {k: got[k][1] for k in keys} == {k: keys[g] for k, g in zip(keys, want, strict=True)}


def test_missing_keys_link_documents_too(spark, monkeypatch):
    prints = {"a": 0, "b": 3, "c": 15, "far": 2**40 - 1, "alone": -1}
    monkeypatch.setattr(simhash, "with_fingerprints", lambda df, *_: df.withColumn("fingerprint", F.create_map(*(F.lit(x) for pair in prints.items() for x in pair))[F.col("text")].cast("long")))
    rows = [(4, "a"), (None, "b"), (2, "c"), (None, "far"), (9, "alone"), (9, "alone")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == sorted([(4, 0, 2), (None, 3, 2), (2, 15, 2), (None, 2**40 - 1, None), (9, -1, 9), (9, -1, 9)], key=str)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, 60 + i) for i in range(20)] + [(5, 5), (61, 3)]
    rng.shuffle(chain)
    links = spark.createDataFrame([pair if rng.random() < 0.5 else pair[::-1] for pair in chain * 2], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {60 + i: 3 for i in range(20)} | {7: 3}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
