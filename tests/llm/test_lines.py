"""Removal of repeated lines against a search through all of them."""

from __future__ import annotations

import random

import pytest

from branchflow.llm import lines

BLANKS = " \t\n\v\f\r"


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    rank = lambda i: float("inf") if i is None else i
    first: dict[str, float] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[line_key(line)] = min(first.get(line_key(line), float("inf")), rank(i))
    found = []
    for i, text in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if len(line_key(line)) < 10 or first[line_key(line)] == rank(i)]
        found.append((i, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(found, key=str)


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    known = [f"Everybody has line {i}" for i in range(12)] + ["short", "", "  ", "ÄRGER ist überall", "ärger ist überall", "exactly 10", "\tExactly 10\r"]
    change = [str.upper, str.lower, lambda line: f" {line}\r", lambda line: line]
    rows = [(5 * i, "\n".join(rng.choice(change)(line) for line in rng.choices(known, k=rng.randrange(9)))) for i in range(120)]
    return rows + [(7, None), (8, ""), (None, rows[3][1]), (None, "only without an id"), (None, "only without an id"), (10, rows[4][1]), (10, "one more line of ten")]


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_matches_a_search_of_all_lines(spark, batches):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, kept string")
    got = lines.without_seen_lines(df, batches=batches)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_full_levels_are_merged(spark):
    runs = lines.LineRuns(spark, 3)
    for batch in range(lines.RUNS_PER_LEVEL + 1):
        new = spark.createDataFrame([(bytes([k]), batch) for k in (batch, batch + 1, 99)], "key binary, id long")
        gone = {r.key[0] for r in runs.add(new).collect()}
        assert gone == ({batch, 99} if batch else set())
    assert [len(level) for level in runs.levels] == [1, 1]
    assert spark.table(runs.levels[1][0]).count() == lines.RUNS_PER_LEVEL + 2


def test_long_text_with_many_repeated_lines(spark):
    text = "\n".join(f"line number {i}" for i in range(30_000))
    got = {r.doc_id: r for r in lines.without_seen_lines(spark.createDataFrame([(1, text), (2, f"{text}\nand one more line")], "doc_id long, text string")).collect()}
    assert got[1].kept == text and (got[2].n_dropped, got[2].kept) == (30_000, "and one more line")


def test_empty_table(spark):
    assert lines.without_seen_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
