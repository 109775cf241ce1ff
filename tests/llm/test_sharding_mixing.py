"""Shards and source mixes: who moves, how evenly, and how near the targets."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from branchflow.llm import mixing, sharding


def test_a_new_shard_only_takes_rows_into_itself(spark):
    weights = [1.0] * 7
    ids = spark.range(20_000)
    placed = ids.select(sharding.rendezvous_shard(F.col("id"), weights).alias("a"), sharding.rendezvous_shard(F.col("id"), [*weights, 1.0]).alias("b"))
    moves = {(r.a, r.b): r["count"] for r in placed.groupBy("a", "b").count().collect()}
    assert all(a == b or b == 7 for a, b in moves)
    assert all(2_200 < sum(n for (_, b), n in moves.items() if b == shard) < 2_800 for shard in range(8))


def test_weights_set_the_shares(spark):
    shares = spark.range(40_000).groupBy(sharding.rendezvous_shard(F.col("id"), [1.0, 2.0, 5.0]).alias("s")).count()
    assert {r.s: round(r["count"] / 5_000) for r in shares.collect()} == {0: 1, 1: 2, 2: 5}


def test_slots_have_no_gaps(spark, tmp_path):
    rows = [(i % 300, "text" if i % 3 else None, "old") for i in range(900)] + [(None, "x", "old")] * 5
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    placed = sharding.assign_shards(df, "doc_id", [1.0] * 4, block_rows=20).collect()
    for shard in range(4):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    assert len({r.shard for r in placed if r.doc_id is None}) == 1
    stored = sharding.write_shards(df, str(tmp_path / "shards"), "doc_id", [1.0] * 4)
    assert Counter((r.doc_id, r.text) for r in stored.collect()) == Counter(r[:2] for r in rows)
    assert sharding.write_shards(df.limit(0), str(tmp_path / "none"), "doc_id", [1.0] * 4).collect() == []


def filled_targets(sizes: list[int], weights: list[float], share: float, repeats: int) -> list[float]:
    """Targets by weight, cut at the limits and shared out again until none is above."""
    full: set[int] = set()
    while True:
        left = share * sum(sizes) - sum(repeats * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [repeats * s if i in full else left * weights[i] / open_weight for i, s in enumerate(sizes)]
        above = {i for i, t in enumerate(targets) if i not in full and t > repeats * sizes[i]}
        if not above:
            return targets
        full |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "d", "e", "é", None]
    rows = [(i, "hot" if i % 3 == 0 else rng.choice(names), rng.randrange(0, 60)) for i in range(9_000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(df.withColumn("copies", F.lit("old")), mixing.mix_thresholds(df)).collect()
    assert len(mixed) == len(rows) and all(r.copies in (0, 1, 2) for r in mixed)
    order = sorted({s for _, s, _ in rows}, key=lambda s: (s is None, s or ""))
    sizes = [sum(n for _, s, n in rows if s == source) for source in order]
    targets = filled_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5, 2)
    for source, size, target in zip(order, sizes, targets, strict=True):
        own = [r for r in mixed if r.source == source]
        assert {r.source_size for r in own} == {size} and all(abs(r.target - target) < 1e-6 * target for r in own)
        assert abs(sum(r.copies * r.size for r in own) - target) <= 60


def test_mix_of_odd_tables(spark):
    kind = "doc_id long, source string, size long"
    assert mixing.mix(spark.createDataFrame([], kind), mixing.mix_thresholds(spark.createDataFrame([], kind))).collect() == []
    empty = spark.createDataFrame([(1, "a", 0), (2, None, 0)], kind)
    assert {r.copies for r in mixing.mix(empty, mixing.mix_thresholds(empty)).collect()} <= {0, 1, 2}
    one = spark.createDataFrame([(None, "a", 10), (None, "a", 10)], kind)
    assert sum(r.copies for r in mixing.mix(one, mixing.mix_thresholds(one)).collect()) in (2, 4)
