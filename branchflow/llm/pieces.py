"""SentencePiece encoding and decoding in numpy batches.

The distinct words of a batch are segmented together: words of equal length advance one
character at a time, the hashes of the substrings ending there are looked up among the
sorted keys of all pieces, and the best way to reach each place is kept with a
backpointer. In a unigram model the best way has the highest score. In a merge (BPE) model
it is the only one whose neighbouring pieces the merges would have left apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from branchflow.llm.arrays import joined, slices
from branchflow.sources.tables import read_table

SPACE = "▁"
UNIGRAM, MERGES = 1, 2
# Characters of text segmented at once.
BATCH_CHARS = 2_000_000
# Words that advance together; their arrays stay in a processor's cache.
GROUP_WORDS = 32_768
# Words whose pieces are remembered from one such batch to the next.
MOST_WORDS = 100_000
WORDS_AT_ONCE = 50_000
UNKNOWN_PENALTY = 10.0
BASE = 0x9E3779B97F4A7C15
SIEVE_BITS = 20
BUCKET_BITS = 17
NO_MERGE = np.iinfo(np.int64).max


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.dtype("<u4")).astype(np.uint64)


def _key(piece: str) -> int:
    key = 0
    for char in piece:
        key = (key + ord(char) + 1) * BASE % 2**64
    return key


@dataclass(frozen=True)
class KeyTable:
    """Values by sorted 64-bit keys. The keys are hashes, so their leading bits tell about where one is."""

    keys: np.ndarray
    values: np.ndarray
    sieve: np.ndarray  # which leading bits occur at all
    first: np.ndarray  # place of the first key of each bucket
    most: int  # keys in the fullest bucket

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyTable:
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[keys >> np.uint64(64 - SIEVE_BITS)] = True
        buckets = np.bincount((keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=1 << BUCKET_BITS)
        first = (np.cumsum(buckets) - buckets).astype(np.int32)
        end = np.full(1, np.iinfo(np.uint64).max, np.uint64)
        return cls(np.concatenate([keys, end]), np.append(values, 0), sieve, first, int(buckets.max()))

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted keys are there, and their values."""
        rows = np.flatnonzero(self.sieve[wanted >> np.uint64(64 - SIEVE_BITS)])
        wanted = wanted[rows]
        at = self.first[wanted >> np.uint64(64 - BUCKET_BITS)]
        for _ in range(self.most):
            at += self.keys[at] < wanted
        same = self.keys[at] == wanted
        return rows[same], self.values[at[same]]


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)) * np.uint64(BASE)


def _last_merge(piece: str, score: dict[str, float]) -> tuple[str, str] | None:
    """The final merge that makes a piece from its characters, or None if merging ends elsewhere."""
    parts = list(piece)
    while len(parts) > 1:
        options = [(-score[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in score]
        if not options:
            return None
        i = min(options)[1]
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return None


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary prepared for lookups; arrays by piece end with an entry for unknown characters."""

    kind: int
    surfaces: list[bytes]
    first_byte: int  # id of the piece for byte 0; those of the other bytes follow
    pieces: KeyTable  # ids by the hash of a piece's characters
    merges: KeyTable  # order of a merge by its two parts
    longest: int
    neighbours: np.ndarray  # sorted pairs of characters that some piece holds side by side
    scores: np.ndarray
    rank: np.ndarray  # order of the merge that makes a piece, -1 for single characters
    left: np.ndarray
    right: np.ndarray
    seen: np.ndarray  # pairs of pieces decided lately, each at the place that its leading bits name
    answers: np.ndarray

    @property
    def unknown(self) -> int:
        return len(self.surfaces)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two again.

        Goes back in time: the piece made last is undone, and the two parts then side by side
        must not have a merge that comes before the one undone. Of equal merges the left one
        is first.
        """
        apart, rows = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NO_MERGE)
        while len(rows):
            both, order = self.merges.find(_pair_key(a, b))
            joined = np.zeros(len(a), bool)
            joined[both] = 2 * order < limit[both]
            apart[rows[joined]] = False
            more = ~joined & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            rows, a, b = rows[more], a[more], b[more]
            undo_b = self.rank[b] >= self.rank[a]
            limit = np.where(undo_b, 2 * self.rank[b] + 1, 2 * self.rank[a])
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return apart

    def gains(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """What a piece adds to the score of a segmentation that ends in ``before`` (-1 at the start)."""
        if self.kind == UNIGRAM:
            return self.scores[piece]
        gain, inside = np.zeros(len(piece), np.float32), np.flatnonzero(before >= 0)
        before, piece = before[inside], piece[inside]
        key = _pair_key(before, piece)
        place = key >> np.uint64(64 - SIEVE_BITS)
        new = np.flatnonzero(self.seen[place] != key)
        apart = self.answers[place]
        apart[new] = self.stay_apart(before[new], piece[new])
        self.seen[place[new]], self.answers[place[new]] = key[new], apart[new]
        gain[inside[~apart]] = -np.inf
        return gain

    def segment(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of equally long words, one word per row of characters: all ids in order, and how many each word has."""
        words, length = chars.shape
        best = np.full((words, length + 1), -np.inf, np.float32)
        best[:, 0] = 0
        last, step = np.full((words, length + 1), -1, np.int32), np.zeros((words, length + 1), np.int32)
        for end in range(1, length + 1):
            hashes, power, options = np.zeros(words, np.uint64), BASE, []
            for size in range(1, min(end, self.longest) + 1):
                hashes += (chars[:, end - size] + np.uint64(1)) * np.uint64(power)
                power = power * BASE % 2**64
                options.append((size, *self.pieces.find(hashes)))
            known = np.full(words, self.unknown, np.int32)
            known[options[0][1]] = options[0][2]
            options[0] = 1, np.arange(words), known
            for size, rows, pieces in reversed(options):  # of equal scores, the longer last piece wins
                if self.kind == MERGES:  # only one can be right
                    still = last[rows, end] < 0
                    rows, pieces = rows[still], pieces[still]
                total = best[rows, end - size] + self.gains(last[rows, end - size], pieces)
                better = total > best[rows, end]
                rows = rows[better]
                best[rows, end], last[rows, end], step[rows, end] = total[better], pieces[better], size
        found, at, rows = np.full((words, length), -1, np.int32), np.full(words, length), np.arange(words)
        for column in range(length - 1, -1, -1):
            rows = rows[at[rows] > 0]
            ends = at[rows]
            piece = last[rows, ends]
            # an unknown character is written as its code point beyond the vocabulary
            found[rows, column] = np.where(piece == self.unknown, self.unknown + chars[rows, ends - 1].astype(np.int32), piece)
            at[rows] = ends - step[rows, ends]
        return found[found >= 0], (found >= 0).sum(axis=1)

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """The ids of each word. Words are cut where no piece spans two characters, which shortens long ones."""
        chars = _code_points("".join(words))
        starts = np.zeros(len(chars) + 1, bool)
        ends = np.cumsum([len(word) for word in words])
        starts[[0, *ends]] = True
        pairs = chars[:-1] << np.uint64(32) | chars[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        starts[1:-1] |= self.neighbours[at] != pairs
        first = np.flatnonzero(starts)
        lengths = np.diff(first)
        counts, parts = np.zeros(len(lengths), np.int64), []
        for length in np.unique(lengths):
            alike = np.flatnonzero(lengths == length)
            for rows in np.split(alike, range(GROUP_WORDS, len(alike), GROUP_WORDS)):
                found, counts[rows] = self.segment(chars[first[rows][:, None] + np.arange(length)])
                parts.append((rows, found))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(offsets[-1], np.int32)
        for rows, found in parts:
            size = counts[rows]
            ids[np.repeat(offsets[rows] - (np.cumsum(size) - size), size) + np.arange(len(found))] = found
        word_offsets = offsets[np.searchsorted(first, np.concatenate([[0], ends]))]
        return pa.ListArray.from_arrays(*self._with_bytes(ids, word_offsets))

    def _with_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Unknown characters replaced by the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(ids >= self.unknown)
        if len(odd):
            spelled = [np.frombuffer(chr(i - self.unknown).encode("utf-8", "surrogatepass"), np.uint8) for i in ids[odd].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[odd] = [len(s) for s in spelled]
            moved = np.concatenate([[0], np.cumsum(sizes)])
            longer = np.repeat(ids, sizes)
            longer[np.repeat(ids >= self.unknown, sizes)] = np.concatenate(spelled).astype(np.int32) + self.first_byte
            ids, offsets = longer, moved[offsets]
        return pa.array(offsets.astype(np.int32)), pa.array(ids)

    def encode_parts(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of each text as a list, a part of the texts at a time; none for NULL and for an empty text."""
        number: dict[str, int] = {}
        known = nothing = pa.array([], pa.list_(pa.int32()))
        for start, end in slices(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), BATCH_CHARS):
            words, bounds = _words(texts[start:end])
            words = words.dictionary_encode()
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [word for word in distinct if word not in number]
            if new:
                number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
                spelled = [word.replace(" ", SPACE) for word in new]
                parts = [self.encode_words(spelled[i : i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE)]
                known = pa.concat_arrays([known, *parts])
            which = np.fromiter(map(number.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
            pieces = known.take(pa.array(which))
            offsets = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets[bounds]), pieces.flatten())
            if len(number) > MOST_WORDS:
                number, known = {}, nothing

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *self.encode_parts(texts)])

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join([self.surfaces[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the spaces before it, and where each text's words begin and end.

    Every text that is not empty starts with one more space.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    space, between = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, sizes = joined(pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(space, texts, between)))
    is_space, ends = data == ord(" "), np.cumsum(sizes)
    first = is_space.copy()
    first[1:] &= ~is_space[:-1]
    first[(ends - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(first)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    return words, np.searchsorted(starts, np.concatenate([[0], ends]))


def load(path: str) -> PieceModel:
    """Read a ``.model`` file that keeps texts as they are and spells unknown characters as bytes."""
    with open(path, "rb") as file:
        return prepare(file.read())


def prepare(serialized: bytes) -> PieceModel:
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    normalizer, kind = model.normalizer_spec, model.trainer_spec.model_type
    if kind not in (UNIGRAM, MERGES) or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix or not model.trainer_spec.byte_fallback:
        raise ValueError("only unigram and BPE models without text normalisation and with byte fallback are supported")
    normal, byte = model.SentencePiece.NORMAL, model.SentencePiece.BYTE
    number = {p.piece: i for i, p in enumerate(model.pieces) if p.type == normal}
    score = {p.piece: p.score for p in model.pieces if p.type == normal}
    size = len(model.pieces)

    rank, left, right = (np.full(size + 1, -1, np.int64) for _ in range(3))
    order = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
    merges = {piece: _last_merge(piece, score) for piece in number if len(piece) > 1} if kind == MERGES else {}
    for piece, parts in merges.items():
        if parts:
            i = number[piece]
            rank[i], left[i], right[i] = order[score[piece]], number.get(parts[0], size), number.get(parts[1], size)
    made = np.flatnonzero(rank >= 0)
    usable = [piece for piece in number if merges.get(piece, True)]
    keys = np.array([_key(piece) for piece in usable], np.uint64)
    pairs = {ord(a) << 32 | ord(b) for piece in usable for a, b in pairwise(piece)}
    return PieceModel(
        kind=kind,
        surfaces=[bytes([int(p.piece[3:5], 16)]) if p.type == byte else p.piece.replace(SPACE, " ").encode() if p.type == normal else b"" for p in model.pieces],
        first_byte=next(i for i, p in enumerate(model.pieces) if p.type == byte),
        pieces=KeyTable.build(keys, np.array([number[p] for p in usable], np.int32)),
        merges=KeyTable.build(_pair_key(left[made], right[made]), rank[made]),
        longest=max(map(len, usable)), neighbours=np.array(sorted(pairs), np.uint64),
        scores=np.array([p.score for p in model.pieces] + [min(score.values()) - UNKNOWN_PENALTY], np.float32),
        rank=rank, left=left, right=right,
        seen=np.zeros(1 << SIEVE_BITS, np.uint64), answers=np.zeros(1 << SIEVE_BITS, bool),
    )


def encoded(text: Column, model: PieceModel) -> Column:
    """The piece ids of each text as an array."""

    return F.arrow_udf(model.encode, "array<int>")(text)


def decoded(ids: Column, model: PieceModel) -> Column:
    """The text of each array of piece ids."""

    def batch(found: pa.Array) -> pa.Array:
        return pa.array((model.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in found), pa.string())

    return F.arrow_udf(batch, "string")(ids)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text again.

    ``model_path`` defaults to the piece model in the folder that TOKENIZER_DIR names.
    """
    model = load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_pieces(read_table(spark, data_dir, "documents"), model, columns=["doc_id"])


def with_pieces(df: DataFrame, model: PieceModel, text: str = "text", columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces``, and ``restored``: whether decoding gives the text back.

    A NULL text has no pieces, like an empty one. Only the space mark of the vocabulary
    itself is not restored: it comes back as a space. Encoding and comparing share one Python
    task, which passes its results on part by part, so that they never build up. Of the
    table's own columns, ``columns`` are kept, by default all.
    """
    same = lambda ids, text: model.decode(ids.values.to_numpy().tolist()) == (text.as_py() or "")
    others = (df if columns is None else df.select(*columns)).drop("piece_ids", "n_pieces", "restored")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for ids in model.encode_parts(batch["_text"]):
                rows, start = batch.slice(start, len(ids)), start + len(ids)
                restored = pa.array(map(same, ids, rows["_text"]), pa.bool_())
                added = {"piece_ids": ids, "n_pieces": ids.value_lengths(), "restored": restored}
                yield pa.RecordBatch.from_pydict(dict(zip(rows.schema.names[1:], rows.columns[1:], strict=True)) | added)
            pa.default_memory_pool().release_unused()  # the worker stays, and its executor needs the memory

    added = [StructField("piece_ids", ArrayType(IntegerType())), StructField("n_pieces", IntegerType()), StructField("restored", BooleanType())]
    return df.select(F.col(text).alias("_text"), *others.columns).mapInArrow(encode, StructType([*others.schema, *added]))
