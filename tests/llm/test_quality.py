"""Quality measurements against a word-by-word computation in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from branchflow.llm import quality

# Texts made up for the test.
REPEATED = "one two three four five six seven eight nine ten"
TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    REPEATED,
    f"{REPEATED} {REPEATED}",
    f"x {REPEATED}\n{REPEATED}\n\n{REPEATED} # * $",
    "a " * 200,
    "a b " * 9,
    "no break space stays in words\x0bnew\x1cword",
    "LINE\nLINE \nLINE\n \n \nline",
    "x" * 100_000,
    " ".join(str(i % 977) for i in range(30_000)),
]


def expected(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_match_plain_python(spark):
    rng = random.Random(7)
    texts = TEXTS + [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "id int, text string, n_words int")
    got = {r.id: tuple(r[m] for m in quality.MEASURES[:5]) for r in quality.ledger(df).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_policies_read_the_ledger(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    df = quality.ledger(spark.createDataFrame([("short",), (prose,), ("WORD " * 40,), (prose.upper(),), (None,)], "text string"))
    kept = lambda policy: {r.text for r in df.where(quality.passes(policy)).collect()}
    assert kept(["few_words"]) == {prose, prose.upper(), "WORD " * 40}
    assert kept("prose-1") == {prose}


def test_ablation_counts_what_each_rule_removes(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (4,)], "failures long")
    got = {r.rule: (r.failing, r.removed_only_by_it) for r in quality.ablation(rows, "base-1").collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (2, 1)}


def test_empty_table(spark):
    assert quality.ledger(spark.createDataFrame([], "text string")).collect() == []
