"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance from a chosen one. The
triangle inequality bounds where neighbours can be: two fingerprints within ``radius`` bits
differ by at most ``radius`` in their distance from any vantage point. A small tree built
from a sample deals all fingerprints out to shards; those near a boundary also visit the
shards beyond it. Inside a shard a full tree leads to buckets that are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from branchflow.llm.common import stored
from branchflow.llm.components import components
from branchflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints per shard and per compared bucket; sample from which the shards' tree is built.
SHARD_SIZE = 30_000
BUCKET_SIZE = 128
SAMPLE_SIZE = 50_000
# Hashes whose bits are counted at once.
BIT_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it; 0 without words.

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"), len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BIT_ROWS):
        part = hashes[start : start + BIT_ROWS].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long."""

    def batch(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return df.withColumn("fingerprint", F.arrow_udf(batch, "long")(F.col(text)))


def build_tree(points: np.ndarray, leaves: int, bucket: int = 1) -> tuple | None:
    """Nested ``(vantage, threshold, inner, outer)`` with about ``leaves`` leaves (None).

    A point is inner if it is closer to the vantage point than the threshold, the median
    distance. Points that cannot be told apart this way stay together in one leaf.
    """
    if leaves < 2 or len(points) <= bucket:
        return None
    vantage = points[len(points) // 2]
    distance = np.bitwise_count(points ^ vantage)
    threshold = max(1, int(np.median(distance)))
    inner = distance < threshold
    if inner.all() or not inner.any():
        return None
    return vantage, threshold, build_tree(points[inner], (leaves + 1) // 2, bucket), build_tree(points[~inner], leaves // 2, bucket)


def leaves_of(tree: tuple | None, points: np.ndarray, home: np.ndarray, away: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each leaf in order, the indices of the points that live there and of those that visit.

    Any two points within the radius meet: in their common leaf, or where one of them visits.
    """
    if tree is None:
        yield home, away
        return
    vantage, threshold, inner, outer = tree
    at_home = np.bitwise_count(points[home] ^ vantage).astype(np.int16)
    abroad = np.bitwise_count(points[away] ^ vantage).astype(np.int16)
    near_edge = home[(at_home < threshold) & (at_home >= threshold - radius)]
    yield from leaves_of(inner, points, home[at_home < threshold], away[abroad < threshold + radius], radius)
    yield from leaves_of(outer, points, home[at_home >= threshold], np.concatenate([away[abroad >= threshold - radius], near_edge]), radius)


def close_groups(points: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """For each point, the smallest index it is linked with by steps of at most ``radius`` bits.

    Links between two visitors are left to the shard in which one of them lives.
    """
    tree = build_tree(points[home], 1 << 30, BUCKET_SIZE)
    group = np.arange(len(points))
    for own, visiting in leaves_of(tree, points, np.flatnonzero(home), np.flatnonzero(~home), radius):
        others = np.concatenate([own, visiting])
        for start in range(0, len(own), BUCKET_SIZE):
            block = own[start : start + BUCKET_SIZE]
            left, right = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[others]) <= radius)
            _join(group, block[left], others[right])
    return _roots(group)


def _roots(group: np.ndarray) -> np.ndarray:
    while not np.array_equal(group[group], group):
        group = group[group]
    return group


def _join(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked points; ``group`` always points to an index no larger than its own."""
    while len(left):
        a, b = group[left], group[right]
        while not (np.array_equal(group[a], a) and np.array_equal(group[b], b)):
            a, b = group[a], group[b]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key, fingerprint, component_id``: documents linked by chains of close fingerprints.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key reachable, the document's own included. Equal
    fingerprints become one point first, so copies never meet in pairs. Texts without
    words share fingerprint 0. Keys may repeat or be NULL: each row gets a result of its own,
    and ``component_id`` is NULL only where no document of the component has a key.
    """
    prints = stored(with_fingerprints(df.select(key, text), text, shingle_words).select(key, "fingerprint"), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    n = points.count()
    sample = points.select("fingerprint").where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, n))) < SAMPLE_SIZE)
    shards = -(-n // SHARD_SIZE)
    tree = build_tree(np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64), shards)

    def visits(found: pa.Array) -> pa.Array:
        """Shards of each fingerprint: its own as s, those that it visits as -1 - s."""
        array = found.to_numpy(zero_copy_only=False).view(np.uint64)
        everyone, nobody = np.arange(len(array)), np.empty(0, np.int64)
        rows, places = [nobody], [nobody]
        for shard, (home, away) in enumerate(leaves_of(tree, array, everyone, nobody, max_bits)):
            rows += [home, away]
            places += [np.full(len(home), shard), np.full(len(away), -1 - shard)]
        row, place = np.concatenate(rows), np.concatenate(places)
        order = np.argsort(row, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(array)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(place[order].astype(np.int32)))

    def links(shard: pa.Table) -> pa.Table:
        prints = shard["fingerprint"].to_numpy()
        group = close_groups(prints.view(np.uint64), shard["place"].to_numpy() >= 0, max_bits)
        linked = group != np.arange(len(group))
        return pa.table({"node": prints[linked], "root": prints[group[linked]]})

    dealt = points.select("fingerprint").withColumn("place", F.explode(F.arrow_udf(visits, "array<int>")("fingerprint")))
    by_shard = dealt.groupBy(F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("shard"))
    found = components(by_shard.applyInArrow(links, "node long, root long"))
    # Read from files, both sides of a join are shuffled by it alone, and Spark can split a hot component or fingerprint.
    rooted = stored(points.join(found, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "fingerprints")
    smallest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    roots = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(roots, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the component of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
