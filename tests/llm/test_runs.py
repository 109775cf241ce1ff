"""Periodic runs against a search through all periods."""

from __future__ import annotations

import random

import numpy as np

from branchflow.llm import runs


def expected(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by comparing the words with themselves at every distance."""
    found, n = [], len(words)
    for period in range(1, n // runs.LEAST_PERIODS + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(runs.LEAST_WORDS, runs.LEAST_PERIODS * period):
                run = words[start : start + length]
                if all(run[d:] != run[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng: random.Random) -> list[int]:
    few, words = rng.choice([1, 2, 3, 5]), []
    while len(words) < rng.randrange(160):
        part = [rng.randrange(few) for _ in range(rng.randrange(1, 14))]
        words += part * rng.randrange(1, 9) + part[: rng.randrange(len(part))] if rng.random() < 0.6 else part
    return words


def test_matches_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(150):
        texts = [made_up_words(rng) for _ in range(rng.randrange(1, 8))]
        found = zip(*runs.find_runs(np.array(sum(texts, []), np.int32), np.array([len(t) for t in texts])), strict=True)
        assert [tuple(map(int, run)) for run in found] == [(i, *run) for i, text in enumerate(texts) for run in expected(text)]


def test_every_period_is_served_by_one_size():
    served = [(k, period) for k, first, last in runs._scales(5_000) for period in range(first, last + 1)]
    assert [period for _, period in served][:1_250] == list(range(1, 1_251))
    assert all(2 * period - 1 <= k <= max(runs.LEAST_WORDS, runs.LEAST_PERIODS * period) - period for k, period in served)


def test_runs_and_what_is_left(spark):
    texts = ["ok " * 9 + "then a b\ta b a  b a b a é é é é é é", "a b c d", "", None, "a a " * 6, "x " * 5, "y " * 40_000]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, runs string")
    got = {r.id: r for r in runs.with_runs(df).withColumn("best", runs.strongest("runs")).collect()}
    assert [tuple(run) for run in got[0].runs] == [(0, 9, 1), (10, 9, 2), (19, 6, 1)] and tuple(got[0].best) == (0, 9, 1)
    assert got[0].collapsed == "ok then a b é" and got[1].collapsed == "a b c d"
    assert [(r.runs, r.best, r.collapsed) for r in (got[2], got[3])] == [([], None, "")] * 2
    assert (got[4].collapsed, got[5].collapsed, got[6].collapsed) == ("a a", "x x x x x", "y")


def test_the_earlier_of_equally_strong_runs(spark):
    df = spark.createDataFrame([("a b " * 4 + "c " * 8 + "d e f " * 8,), ("c d " * 5 + "e " * 9 + "- " + "e f " * 9,)], "text string")
    best = runs.with_runs(df).select(runs.strongest("runs").alias("best")).collect()
    assert [tuple(r.best) for r in best] == [(8, 8, 1), (10, 9, 1)]


def test_empty_table(spark):
    assert runs.with_runs(spark.createDataFrame([], "text string")).collect() == []
