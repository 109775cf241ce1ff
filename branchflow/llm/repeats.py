"""Removing passages that repeat across documents, found with suffix arrays.

A byte goes if a string of 50 bytes that covers it also starts in an earlier document. One
suffix array cannot hold a corpus, so strings are dealt out to shards by their content:

1. Every 50-byte string has an anchor, the 16 bytes in it with the smallest hash. Equal
   strings have equal anchors, and neighbouring strings mostly share theirs.
2. Anchors that occur only once in the corpus cannot belong to a repeated string.
3. For each other one, the piece of text that its strings cover goes to the anchor's shard.
   A suffix array of the shard's pieces brings equal strings together, and the smallest
   document id among them decides who keeps the passage. Where many different texts surround
   one anchor, its strings are dealt out one by one instead, by a hash of all their bytes.
4. What was found returns to the documents, where it is cut out.

Documents travel in blocks and pieces in shards, so rows stay few; equal pieces of a block
are sent once, with the smallest id. No step compares documents in pairs.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.llm.arrays import flat, joined, ranges
from branchflow.llm.suffixes import common_prefixes, suffix_array
from branchflow.sources.tables import read_table

PASSAGE = 50
ANCHOR = 16
BLOCK_BYTES = 8_000_000
SHARDS_PER_BLOCK = 2
# An anchor with more pieces than this, or than this many a block, has its strings dealt out one by one.
COMMON = 30_000
COMMON_PER_BLOCK = 8
# Strings whose anchors are searched at once; places among them take the low bits of a hash.
SLICE = 1 << 20
PLACE_BITS = np.uint64((1 << 21) - 1)
NO_ID = np.iinfo(np.int64).max

SENT = "place int, block int, docs binary, starts binary, sizes binary, origins binary, ids binary, texts binary"
# An origin is the place in the block of an equal piece with the same id, whose result holds here too; -1 if all is repeated.
FOUND = "block int, docs binary, starts binary, sizes binary, origins binary"


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each place."""
    eight = np.ndarray(len(data) - 7, np.dtype("<u8"), np.ascontiguousarray(data), strides=(1,)).copy()
    found = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    found = (found + eight[8:]) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def _string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the whole string from each of the given places."""
    found = np.zeros(len(starts), np.uint64)
    if len(starts):
        eight = np.ndarray(len(data) - 7, np.dtype("<u8"), np.ascontiguousarray(data), strides=(1,))
        for offset in (*range(0, PASSAGE - 7, 8), PASSAGE - 8):
            found = (found ^ eight[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(32)
    return found


def anchors(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: its hash, the first string's place, and their number.

    ``data`` holds texts one after the other; strings that reach into the next one are left out.
    """
    text_ends = np.repeat(np.cumsum(lengths), lengths)
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(data) - PASSAGE + 1, SLICE):
        hashes = _hashes(data[start : start + SLICE + PASSAGE - 1])
        lowest = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        window, span = PASSAGE - ANCHOR + 1, 1
        while span < window:  # minima of windows that double, up to all places of an anchor in a string
            step = min(span, window - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        inside = np.flatnonzero(text_ends[start : start + len(lowest)] >= np.arange(start, start + len(lowest)) + PASSAGE)
        anchor = (lowest[inside] & PLACE_BITS).astype(np.int64)
        first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
        parts.append((hashes[anchor[first]], inside[first] + start, np.diff(np.append(first, len(inside)))))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _documents(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A block in a fixed order, with its ids, joined texts and their lengths. NULL ids come last."""
    block = block.sort_by([("id", "ascending"), ("data", "ascending")])
    return block, flat(block["id"]).fill_null(NO_ID).to_numpy(), *joined(flat(block["data"]))


def _shard_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard in the upper half, and 32 more bits of the hash in the lower one."""
    return (hashes >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return joined(flat(column))[0].view(kind)


def _by_group(group: np.ndarray) -> list[tuple[int, slice]]:
    """The values of a sorted array with the range of each."""
    if not len(group):
        return []
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
    return [(int(group[a]), slice(a, b)) for a, b in pairwise(bounds)]


def _find_anchors(shards: int):
    """Of a block, the anchors for each shard with their numbers of different pieces, at least 2 for those found twice."""

    def find(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        _, _, data, lengths = _documents(block)
        hashes, starts, sizes = anchors(data, lengths)
        keys, of, counts = np.unique(_shard_keys(hashes, shards), return_inverse=True, return_counts=True)
        rows = np.flatnonzero(counts[of] > 1)
        raw = data.tobytes()
        different = {raw[a : a + n]: key for a, n, key in zip(starts[rows].tolist(), (sizes[rows] + PASSAGE - 1).tolist(), of[rows].tolist(), strict=True)}
        pieces = np.bincount(np.fromiter(different.values(), np.int64, len(different)), minlength=len(keys))
        pieces = np.maximum(pieces, np.minimum(counts, 2)).astype(np.uint32)
        found = [(place, keys[part].astype(np.uint32).tobytes(), pieces[part].tobytes()) for place, part in _by_group((keys >> np.uint64(32)).astype(np.int64))]
        kinds = {"place": pa.int32(), "keys": pa.binary(), "pieces": pa.binary()}
        table = pa.table({name: pa.array([row[i] for row in found], kind) for i, (name, kind) in enumerate(kinds.items())})
        return table.add_column(1, "block", pa.array([number] * len(found), pa.int32()))

    return find


def _repeated_anchors(common: int):
    """For the same rows, those anchors that occur more than once in the corpus, and which of them have over ``common`` pieces."""

    def count(sent: pa.Table) -> pa.Table:
        keys, of = np.unique(_numbers(sent["keys"], np.uint32), return_inverse=True)
        pieces = np.bincount(of, _numbers(sent["pieces"], np.uint32), len(keys))
        listed = [np.frombuffer(k, np.uint32) for k in sent["keys"].to_pylist()]
        among = lambda chosen: pa.array([np.intersect1d(k, chosen, assume_unique=True).tobytes() for k in listed], pa.binary())
        return pa.table({"place": sent["place"], "block": sent["block"], "keys": among(keys[pieces > 1]), "common": among(keys[pieces > common])})

    return count


def _send_pieces(shards: int):
    """Of a block, the pieces of text around repeated anchors, for the anchors' shards.

    A piece that the block has already had is not sent again. If a document with a smaller id
    had it, it is repeated from end to end, else its result is that of the first one; this
    goes into a row for the block itself.
    """

    def send(block: pa.Table, repeated: pa.Table) -> pa.Table:
        names = SENT.replace(" int", "").replace(" binary", "").split(", ")
        kinds = [pa.int32()] * 2 + [pa.binary()] * 6
        if not len(block) or not len(repeated):
            return pa.table([pa.array([], kind) for kind in kinds], names)
        number = block["block"][0].as_py()
        _, ids, data, lengths = _documents(block)
        hashes, starts, counts = anchors(data, lengths)
        keys = _shard_keys(hashes, shards)
        known, common = (
            np.concatenate([np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(p << 32) for p, k in zip(repeated["place"].to_pylist(), repeated[name].to_pylist(), strict=True)])
            for name in ("keys", "common")
        )
        single = np.isin(keys, common)
        rows, strings = np.flatnonzero(np.isin(keys, known) & ~single), ranges(starts[single], counts[single])
        place = np.concatenate([keys[rows] >> np.uint64(32), _string_hashes(data, strings) % np.uint64(shards)]).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place, start = place[order], np.concatenate([starts[rows], strings])[order]
        size = np.concatenate([counts[rows] + PASSAGE - 1, np.full(len(strings), PASSAGE)])[order]
        text_starts = np.cumsum(lengths) - lengths
        doc = np.searchsorted(text_starts, start, "right") - 1
        raw, first = data.tobytes(), {}
        earliest = np.array([first.setdefault(raw[a : a + n], i) for i, (a, n) in enumerate(zip(start.tolist(), size.tolist(), strict=True))], np.int64)
        again = earliest < np.arange(len(start))
        origin = np.where(ids[doc] > ids[doc[earliest]], -1, start[earliest])
        within = start - text_starts[doc]

        def row(to: int, part: np.ndarray, *others: bytes) -> tuple:
            return to, number, doc[part].astype(np.int32).tobytes(), within[part].tobytes(), size[part].astype(np.int32).tobytes(), *others

        sent, here = np.flatnonzero(~again), np.flatnonzero(again)
        found = [row(-1 - number, here, origin[here].tobytes(), b"", b"")]
        for to, part in _by_group(place[sent]):
            part = sent[part]
            found.append(row(to, part, b"", ids[doc[part]].tobytes(), data[ranges(start[part], size[part])].tobytes()))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)], names)

    return send


def repeated_strings(pieces: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where distinct pieces hold strings that pieces with smaller ids hold too: piece, start and size.

    Each range has neighbouring strings only, so every string inside it is repeated.
    """
    sizes = np.array([len(piece) for piece in pieces])
    text = np.zeros(sizes.sum() + len(pieces), np.uint8)  # a zero after each piece, and no other: UTF-8 has no byte 255
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[ranges(starts, sizes)] = np.frombuffer(b"".join(pieces), np.uint8) + 1
    order = suffix_array(text, PASSAGE)
    places = ranges(starts, sizes - PASSAGE + 1)
    owner = np.full(len(text), NO_ID)
    owner[places] = np.repeat(ids, sizes - PASSAGE + 1)
    new = np.zeros(len(text), np.int8)  # 1: differs from the string before it, 2: the same one, 0: no whole string
    new[places] = np.where(common_prefixes(text, order, places, 2 * PASSAGE) < PASSAGE, 1, 2)
    order = order[new[order] > 0]
    groups = np.flatnonzero(new[order] == 1)
    smallest = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.append(groups, len(order))))
    taken = np.sort(order[owner[order] > smallest])
    piece = np.searchsorted(starts, taken, "right") - 1
    first = np.flatnonzero(np.diff(taken, prepend=-PASSAGE) != 1)
    last = np.append(first[1:], len(taken)) - 1 if len(first) else first
    return piece[first], taken[first] - starts[piece[first]], taken[last] - taken[first] + PASSAGE


def _search_shard(sent: pa.Table) -> pa.Table:
    """What is repeated of the pieces in a shard, by block. Rows for a block itself pass unchanged."""
    columns = [name.split()[0] for name in FOUND.split(", ")]
    if sent["place"][0].as_py() < 0:
        return sent.select(columns)
    docs, starts, sizes = _numbers(sent["docs"], np.int32), _numbers(sent["starts"], np.int64), _numbers(sent["sizes"], np.int32)
    ids, texts = _numbers(sent["ids"], np.int64), joined(flat(sent["texts"]))[0].tobytes()
    block = np.repeat(flat(sent["block"]).to_numpy(), joined(flat(sent["ids"]))[1] // 8)
    distinct: dict[bytes, int] = {}
    ends = np.cumsum(sizes, dtype=np.int64)
    piece = np.array([distinct.setdefault(texts[a:b], len(distinct)) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)])
    owner = np.full(len(distinct), NO_ID)
    np.minimum.at(owner, piece, ids)

    whole = np.flatnonzero(ids > owner[piece])  # an earlier document has the same piece
    partly = np.flatnonzero(ids == owner[piece])
    of, start, size = repeated_strings(list(distinct), owner)
    spans = np.bincount(of, minlength=len(distinct))
    span = ranges((np.cumsum(spans) - spans)[piece[partly]], spans[piece[partly]])
    partly = np.repeat(partly, spans[piece[partly]])
    rows = np.concatenate([whole, partly])
    from_, length = np.concatenate([starts[whole], starts[partly] + start[span]]), np.concatenate([sizes[whole], size[span]])
    by_block = np.argsort(block[rows], kind="stable")
    found = [
        (to, docs[rows[by_block[part]]].tobytes(), from_[by_block[part]].astype(np.int64).tobytes(), length[by_block[part]].astype(np.int32).tobytes(), np.full(part.stop - part.start, -1).tobytes())
        for to, part in _by_group(block[rows][by_block])
    ]
    kinds = [pa.int32()] + [pa.binary()] * 4
    values = list(zip(*found, strict=True)) or [[]] * 5
    return pa.table([pa.array(column, kind) for column, kind in zip(values, kinds, strict=True)], columns)


def _cut(block: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a block without what was found in them."""
    block, _, data, lengths = _documents(block)
    text_ends = np.cumsum(lengths)
    text_starts = text_ends - lengths
    starts = text_starts[_numbers(found["docs"], np.int32)] + _numbers(found["starts"], np.int64)
    strings, origins = _numbers(found["sizes"], np.int32) - (PASSAGE - 1), _numbers(found["origins"], np.int64)
    whole, same = origins < 0, origins >= 0
    change = np.bincount(starts[whole], minlength=len(data) + 1) - np.bincount((starts + strings)[whole], minlength=len(data) + 1)
    repeated = np.cumsum(change[:-1]) > 0  # by the string that starts at each place
    repeated[ranges(starts[same], strings[same])] = repeated[ranges(origins[same], strings[same])]
    so_far = np.cumsum(repeated, dtype=np.int32)
    removed = so_far > np.append(np.zeros(PASSAGE, np.int32), so_far)[: len(data)]
    edge = np.zeros(len(data) + 1, bool)
    edge[text_starts] = edge[-1] = True
    first = np.flatnonzero(removed & (edge[:-1] | ~np.append(False, removed[:-1])))
    last = np.flatnonzero(removed & (edge[1:] | ~np.append(removed[1:], False)))
    doc = np.searchsorted(text_ends, first, "right")
    spans = pa.StructArray.from_arrays([pa.array(first - text_starts[doc]), pa.array(last + 1 - text_starts[doc])], ["start", "end"])
    offsets = np.searchsorted(doc, np.arange(len(lengths) + 1)).astype(np.int32)
    kept_before = np.concatenate([[0], np.cumsum(~removed)])
    kept_offsets = np.append(kept_before[text_starts], kept_before[-1]).astype(np.int64)
    kept = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[~removed])])
    return pa.table({"id": flat(block["id"]), "n_bytes": pa.array(lengths), "removed": pa.ListArray.from_arrays(pa.array(offsets), spans), "kept": kept.cast(pa.binary())})


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_bytes, removed, kept`` for each document with an integer key and a text.

    ``removed`` lists the spans of bytes that strings of 50 bytes cover which also start in
    a document with a smaller key; ``kept`` has the remaining bytes, which may end inside a
    character. Repeats inside one document stay, and so do those of documents with equal
    keys. A NULL key counts as larger than all others, a NULL text as empty.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    shards = blocks * SHARDS_PER_BLOCK
    docs = df.select(F.col(key).cast("long").alias("id"), data.alias("data"), F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"))
    kept_anchors = (
        docs.groupBy("block").applyInArrow(_find_anchors(shards), "place int, block int, keys binary, pieces binary")
        .groupBy("place").applyInArrow(_repeated_anchors(max(COMMON, COMMON_PER_BLOCK * blocks)), "place int, block int, keys binary, common binary")
    )
    pieces = docs.groupBy("block").cogroup(kept_anchors.groupBy("block")).applyInArrow(_send_pieces(shards), SENT)
    found = pieces.groupBy("place").applyInArrow(_search_shard, FOUND)
    result = "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_cut, result)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left of it."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
