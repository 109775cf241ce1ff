"""Pairs that have to be complete in time: a keyed join of two kinds of records, with timers.

A key is reported when its second record arrives; if none does, it is reported once when the
time of the messages has passed the limit, and again if the record still comes. Records count
however late they are, so what is known of a key is never dropped.

Keys are dealt out to cells by their hash, and each cell has one state and one timer for all of
its keys: a call of a Python function per cell costs far less than one per key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

REPORT = "key string, first_at timestamp, second_at timestamp, outcome string, number long"
STATE = "keys array<string>, first_us array<long>, second_us array<long>, numbers array<long>, outcomes array<string>"
CELLS = 1024
WAITING, IN_TIME, LATE, NO_FIRST, NO_SECOND = "waiting", "in_time", "late", "no_first", "no_second"


def complete_in_time(
    records: DataFrame, key: str, at: str, is_first: Column, limit_seconds: int = 600, delay: str = "10 seconds", cells: int = CELLS
) -> DataFrame:
    """A stream of reports on each key, numbered: the last one holds.

    ``is_first`` tells the two kinds of records apart. Each kind counts with its earliest time.
    The outcome is ``in_time`` or ``late`` once both are there; until then it is ``waiting``, and
    ``no_first`` or ``no_second`` when messages are more than ``delay`` past the limit. ``cells``
    stays the same for a checkpoint; take so many that one of them holds some thousand keys.
    """
    # Spark drops rows that are older than the watermark. A second copy of each row, without a
    # content of its own, moves the watermark on, and the first one has no time to be dropped for.
    copies = F.explode(F.array(F.lit(None).cast("timestamp"), F.col(at)))
    clocked = records.select(F.col(key).alias("key"), F.unix_micros(at).alias("us"), is_first.alias("is_first"), copies.alias("clock"))
    rows = clocked.withWatermark("clock", delay).where("clock IS NULL").where("key IS NOT NULL AND us IS NOT NULL")
    limit = limit_seconds * 1_000_000

    def watch(_cell: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clock = state.getCurrentWatermarkMs()
        known = {key: values for key, *values in zip(*state.get)} if state.exists else {}
        times = {key: values[:2] for key, values in known.items()}
        for batch in batches:
            for key, us, is_first in zip(batch["key"], batch["us"], batch["is_first"]):
                pair, side = times.setdefault(key, [None, None]), 0 if is_first else 1
                pair[side] = us if pair[side] is None else min(us, pair[side])
        reports, deadlines = [], []
        for key, (first, second) in times.items():
            if first is not None and second is not None:
                outcome = IN_TIME if abs(first - second) <= limit else LATE
            else:
                due = ((second if first is None else first) + limit) // 1000 + 1
                outcome = WAITING if due > clock else NO_FIRST if first is None else NO_SECOND
                if outcome == WAITING:
                    deadlines.append(due)
            first_before, second_before, number, outcome_before = known.get(key, (None, None, 0, None))
            if (first, second, outcome) != (first_before, second_before, outcome_before):
                known[key] = [first, second, number + 1, outcome]
                reports.append((key, stamp(first), stamp(second), outcome, number + 1))
        if deadlines:
            state.setTimeoutTimestamp(min(deadlines))
        if reports:
            state.update((list(known), *map(list, zip(*known.values()))))
            yield pd.DataFrame(reports, columns=["key", "first_at", "second_at", "outcome", "number"])

    dealt = rows.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(cells)))
    return dealt.groupBy("cell").applyInPandasWithState(watch, REPORT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def stamp(us: int | None) -> pd.Timestamp:
    return pd.NaT if us is None else pd.Timestamp(us, unit="us")


def last_reports(reports: DataFrame) -> DataFrame:
    """The report that holds for each key."""
    values = ["first_at", "second_at", "outcome"]
    return reports.groupBy("key").agg(F.max_by(F.struct(*values), "number").alias("_last")).select("key", "_last.*")
