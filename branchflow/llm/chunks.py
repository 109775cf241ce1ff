"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 16 bytes marks where a text is cut, so an insertion or
deletion moves only the cuts near it. A fingerprint is the set of the chunks' digests with
their lengths; the share of a text's length in chunks that another text has as well
measures how much of it the other contains.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Chunk lengths in bytes. Cuts are rare up to the normal length and frequent beyond it,
# which keeps most chunks near it.
SHORTEST, NORMAL, LONGEST = 24, 64, 255
RARE = np.uint32(0b11111111 << 24)
FREQUENT = np.uint32(0b1111 << 24)
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)
# A chunk is 12 hexadecimal digits of a fingerprint: 10 of its digest and 2 of its length.
DIGITS = 12
PIECE_BYTES = 1 << 22


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, the sum of its and the 15 earlier bytes' gear values, each shifted by its distance."""
    hashes = GEAR[data]
    for distance in (1, 2, 4, 8):
        hashes[distance:] += hashes[:-distance] << np.uint32(distance)
    return hashes


def cuts(text: bytes) -> list[int]:
    """Where the chunks of a text begin and end, from 0 to its length."""
    data = np.frombuffer(text, np.uint8)
    frequent, rare = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(data), PIECE_BYTES):
        before = min(start, 15)
        hashes = gear_hashes(data[start - before : start + PIECE_BYTES])[before:]
        places = np.flatnonzero((hashes & FREQUENT) == 0)
        frequent.append(places + start + 1)
        rare.append(places[(hashes[places] & RARE) == 0] + start + 1)
    frequent, rare = np.concatenate(frequent).tolist(), np.concatenate(rare).tolist()
    found, end = [0], len(data)
    while (start := found[-1]) < end:
        for places, least, most in ((rare, SHORTEST, NORMAL), (frequent, NORMAL, LONGEST)):
            i = bisect_left(places, start + least)
            if i < len(places) and places[i] < start + most:
                found.append(places[i])
                break
        else:
            found.append(min(start + LONGEST, end))
    return found


def fingerprint(text: str | None) -> str:
    """The distinct chunks of a text, each as digest and length, in order of their digests."""
    data = (text or "").encode("utf-8", "surrogatepass")
    chunks = {(xxh64_intdigest(data[a:b]) >> 24) << 8 | b - a for a, b in pairwise(cuts(data))}
    return "".join(map("{:012x}".format, sorted(chunks)))


def containment(own: str, other: str) -> float:
    """Share of a fingerprint's length in chunks that the other has too; two empty ones are alike."""
    if own == other:
        return 1.0
    chunks = lambda digits: {digits[i : i + DIGITS] for i in range(0, len(digits), DIGITS)}
    length = lambda found: sum(int(chunk[-2:], 16) for chunk in found)
    mine = chunks(own)
    return length(mine & chunks(other)) / length(mine) if mine else 0.0


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text; a NULL text has that of an empty one."""
    return F.arrow_udf(lambda texts: pa.array((fingerprint(t.as_py()) for t in texts), pa.string()), "string")(text)


def containments(own: Column, other: Column) -> Column:
    """How much of the first fingerprint's text the second one's contains, from 0 to 1."""

    def batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(containment, left.to_pylist(), right.to_pylist()), pa.float64())

    return F.arrow_udf(batch, "double")(own, other)


def compare_texts(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add ``fingerprint``, and per other text column its fingerprint and the likeness to it.

    ``others`` maps each other text column to the name of the likeness column; its own
    fingerprint is named ``<column>_fingerprint``.
    """
    added = {"fingerprint": fingerprints(F.col(text))} | {f"{other}_fingerprint": fingerprints(F.col(other)) for other in others}
    df = df.drop(*(set(added) | set(others.values())) - {text, *others}).withColumns(added)
    return df.withColumns({name: containments(F.col("fingerprint"), F.col(f"{other}_fingerprint")) for other, name in others.items()})
