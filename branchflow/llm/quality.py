"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one
bit per failed rule, so a policy (a named set of rules) is applied, changed or compared
later by bit operations on the ledger, without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.llm.common import bind, words
from branchflow.sources.tables import read_table

WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

# Rules in bit order; new ones go to the end, so that stored ledgers stay readable.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "many_symbols": lambda: 100 * F.col("n_symbols") > 30 * F.col("n_words"),
    "mostly_capitals": lambda: 100 * F.col("n_capitals") > 40 * F.col("word_chars"),
    "odd_word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") * WINDOW > F.col("n_words"),
}

# Versioned policies: a document is kept if it fails none of the rules listed.
POLICIES: dict[str, Sequence[str]] = {
    "base-1": ("few_words", "repeated_windows"),
    "prose-1": ("few_words", "repeated_windows", "many_symbols", "mostly_capitals", "odd_word_length"),
    "prose-2": tuple(RULES),
}


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or more in the list.

    Windows are compared by their 64-bit hashes. Most texts repeat none, which the count
    of distinct hashes shows; only the others sort theirs to find the repeats' positions.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(ordered: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(ordered, i)["hash"] == e["hash"], F.lit(False))
        twice = F.filter(ordered, lambda e, i: same(e, i + 1) | same(e, F.when(i > 0, i - 1)))
        return bind(F.sort_array(F.transform(twice, lambda e: e["at"])), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(ordered, repeats))

    def of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))
        return F.when(F.size(w) <= window, 0).otherwise(bind(hashes, count))

    return bind(word_list, of)


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each text; all are 0 for a NULL or empty one."""
    body = F.coalesce(F.col(text), F.lit(""))
    removed = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(
        words(F.col(text)),
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")
        ),
    )
    df = df.drop(*MEASURES, "_counts")
    found = {
        "n_words": F.col("_counts.n_words"),
        "word_chars": F.col("_counts.word_chars"),
        "n_symbols": removed(r"[#*$%&|<>]+"),
        "n_dup_lines": bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": F.col("_counts.n_repeat_words"),
        "n_capitals": removed(r"\p{Lu}+"),
    }
    counted = df.withColumn("_counts", counts)
    return counted.withColumns({name: value.cast("long") for name, value in found.items()}).drop("_counts")


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failures``, a bitmask with bit i set if rule i fails."""
    bits = [F.when(fails(), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return measured(df.drop("failures"), text).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def policy_mask(policy: str | Sequence[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in (POLICIES[policy] if isinstance(policy, str) else policy))


def passes(policy: str | Sequence[str]) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str | Sequence[str]) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it removes.

    The ledger shrinks to one row per distinct combination of failures first, so the
    rules are compared on a table that does not grow with the corpus.
    """
    mask = policy_mask(policy)
    combined = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    bits = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, name in enumerate(RULES) if mask >> i & 1))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (
        combined.select("failed", "count", F.inline(bits))
        .groupBy("rule")
        .agg(total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failing"), total(F.col("failed") == F.col("bit")).alias("removed_only_by_it"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_failed = ~passes("base-1")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes("prose-1")).alias("kept"),
        "n_capitals", "failures", F.lit("prose-1").alias("policy"),
    )
