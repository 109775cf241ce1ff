"""Finding words that repeat periodically, by extending matches along diagonals.

A run is a stretch of words in which every word equals the one ``period`` places earlier,
four periods long or more. Compared with the text shifted by its period, a run therefore
matches over three periods at least, so it is full of equal k-grams one period apart, where k
is the overlap that the shortest run in question guarantees. Each size of k serves the
periods for which no shorter distance can lie between two such k-grams, hence the next
occurrence of a k-gram is the only one to look at. A match is extended once from its first
pair; the pairs that it covers on the same diagonal are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from branchflow.llm.arrays import ranges, slices

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Characters of text searched at once, or one longer text.
BATCH_CHARS = 1_000_000
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes in this order."""
    found = left * MIX[0]
    found ^= found >> np.uint64(29)
    found = (found + right) * MIX[1]
    return found ^ found >> np.uint64(32)


def _scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """``k, shortest, longest period`` for all periods that fit into a text four times.

    k is at most the overlap of the shortest run of these periods, and at least twice each
    period less one: with a shorter distance between equal k-grams the period would be shorter.
    """
    first = 1
    while first * LEAST_PERIODS <= longest:
        k = max((LEAST_PERIODS - 1) * first, LEAST_WORDS - 1)
        yield k, first, (k + 1) // 2
        first = (k + 1) // 2 + 1


def _next_equal(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose hash occurs again, the distance to the next occurrence, and all places of repeated hashes."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = np.zeros(len(places), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at, after = places[order[:-1][same]], places[order[1:][same]]
    return at, after - at, places[repeated]


def _matches(words: np.ndarray, ends: np.ndarray, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """How many words from each place on equal those ``lag`` places later, within the text that ends at ``ends``."""
    length, open_, block = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(open_):
        start = at[open_] + length[open_]
        size = np.minimum(block, ends[open_] - lag[open_] - start)
        inside = ranges(start, size)
        apart = np.flatnonzero(words[inside] != words[inside + np.repeat(lag[open_], size)])
        bounds = np.cumsum(size) - size
        first = np.searchsorted(apart, bounds)
        hit = np.append(apart, len(inside))[first] - bounds
        length[open_] += np.minimum(hit, size)
        open_, block = open_[(hit >= size) & (size == block)], 2 * block
    return length


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts given as word numbers, one text after the other: text, start, length, period.

    They are in order of text, start and period.
    """
    ends = np.cumsum(sizes)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    end_of = ends[text_of]
    places = np.arange(len(words))
    found = [tuple(np.empty(0, np.int64) for _ in range(4))]
    grams, span = words.astype(np.uint64), 1  # hashes of as many words, by first place
    for k, shortest, longest in _scales(int(sizes.max(initial=0))):
        while 2 * span <= k:
            grams, span = np.append(_mix(grams[:-span], grams[span:]), np.zeros(span, np.uint64)), 2 * span
        places = places[places + k <= end_of[places]]  # a k-gram that occurs once holds no longer one that repeats
        if not len(places):
            break
        hashes = _mix(_mix(grams[places], grams[places + k - span]), text_of[places].astype(np.uint64))
        at, lag, places = _next_equal(hashes, places)
        near = (lag >= shortest) & (lag <= longest)
        order = np.lexsort((at[near], lag[near]))
        at, lag = at[near][order], lag[near][order]
        covered = np.zeros(len(at), bool)
        covered[1:] = (lag[1:] == lag[:-1]) & (at[1:] <= at[:-1] + k) & (text_of[at[1:]] == text_of[at[:-1]])
        at, lag = at[~covered], lag[~covered]
        length = _matches(words, end_of[at], at, lag) + lag
        long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * lag)
        at, lag, length = at[long_enough], lag[long_enough], length[long_enough]
        found.append((text_of[at], at - (end_of[at] - sizes[text_of[at]]), length, lag))
    text, start, length, period = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _collapsed(words: list[bytes], starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> bytes:
    """Words joined by spaces, without what a run repeats after its first period."""
    change = np.bincount(starts + periods, minlength=len(words) + 1) - np.bincount(starts + lengths, minlength=len(words) + 1)
    kept = np.flatnonzero(np.cumsum(change)[: len(words)] == 0)
    return b" ".join([words[i] for i in kept.tolist()])


def _search(texts: pa.Array) -> pa.Array:
    """The runs of each text and the text without them."""
    all_runs, offsets, collapsed = [], [0], []
    for first, last in slices(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), BATCH_CHARS):
        split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts[first:last].to_pylist()]  # bytes: only ASCII space splits
        sizes = np.array([len(words) for words in split])
        numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
        text, start, length, period = find_runs(numbers, sizes)
        bounds = np.searchsorted(text, np.arange(len(split) + 1))
        for words, a, b in zip(split, bounds[:-1], bounds[1:], strict=True):
            collapsed.append(b" ".join(words) if a == b else _collapsed(words, start[a:b], length[a:b], period[a:b]))
        all_runs.append((start, length, period))
        offsets += (bounds[1:] + offsets[-1]).tolist()
    fields = [pa.array(np.concatenate(values)) for values in zip(*all_runs, strict=True)] or [pa.array([], pa.int64())] * 3
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, an array of start, length and period in words, and ``collapsed``, the text without repeats.

    A run has the smallest period possible, is at least six words and four periods long, and
    cannot be extended by a neighbouring word. Runs are ordered by start, then period, and may
    overlap. ``collapsed`` joins by single spaces all words that no run holds after its first
    period. A NULL text has no words, like an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _search(batch["_text"])
            columns = dict(zip(batch.schema.names[1:], batch.columns[1:], strict=True))
            yield pa.RecordBatch.from_pydict(columns | {"runs": found.field("runs"), "collapsed": found.field("collapsed")})

    others = df.drop("runs", "collapsed")
    schema = StructType([*others.schema, StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return df.select(F.col(text).alias("_text"), *others.columns).mapInArrow(search, schema)


def strongest(runs: Column) -> Column:
    """The run that repeats most often for its period; of equal ones the first, then that of the shortest period."""

    def better(best: Column, run: Column) -> Column:
        ahead = run["length"] * best["period"] > best["length"] * run["period"]  # runs come by start and period
        return F.when(best.isNull() | ahead, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(RUN), better)
