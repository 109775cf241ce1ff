"""Piece encoding against the SentencePiece library, for a merge model and a unigram model."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from branchflow.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with a piece model")

# Texts made up for the test.
TEXTS = ["", " ", "  a   b ", "▁a", "\n\t", "</s><s>", "a" * 500, " " * 40, "日本語テキスト 漢字", "é\x00b", "😀x😀", "word " * 3_000, "".join(map(chr, range(0xE000, 0xF900)))]


def random_texts(model: sentencepiece.SentencePieceProcessor, seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    surfaces = [model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    mixed = ["".join(rng.choices(surfaces, k=rng.randrange(1, 14))) for _ in range(n)]
    return mixed + ["".join(rng.choices(" abcdetnhi\n1é日.,=", k=60)) for _ in range(n)]


def unigram_model() -> bytes:
    """A small unigram vocabulary made up for the test, with byte fallback."""
    rng = random.Random(4)
    model = sentencepiece_model_pb2.ModelProto()
    add = lambda piece, score, kind: model.pieces.add(piece=piece, score=score, type=kind)
    kinds = model.SentencePiece
    for name, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        add(name, 0, kind)
    for byte in range(256):
        add(f"<0x{byte:02X}>", 0, kinds.BYTE)
    words = {"".join(rng.choices("▁abcdetn", k=1)) + "".join(rng.choices("abcdetn", k=rng.randrange(5))) for _ in range(400)}
    for piece in sorted(words | set("▁abcdetn")):
        add(piece, -rng.uniform(2, 4) * (1 + len(piece) / 3), kinds.NORMAL)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = pieces.UNIGRAM, True
    model.normalizer_spec.name, model.normalizer_spec.add_dummy_prefix = "identity", True
    model.normalizer_spec.remove_extra_whitespaces, model.normalizer_spec.escape_whitespaces = False, True
    return model.SerializeToString()


def assert_same(own: pieces.PieceModel, library: sentencepiece.SentencePieceProcessor, texts: list[str]) -> None:
    found = own.encode(pa.array(texts, pa.string())).to_pylist()
    assert found == library.encode(texts, num_threads=1)
    assert [own.decode(ids) for ids in found] == [text.replace("▁", " ") for text in texts]


@needs_model
@pytest.mark.parametrize("batch", [100, 4_000_000])
def test_merge_model(monkeypatch, batch):
    monkeypatch.setattr(pieces, "BATCH_CHARS", batch)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert_same(pieces.load(MODEL), library, TEXTS + random_texts(library, batch, 300 if batch == 100 else 6_000))


def test_unigram_model():
    serialized = unigram_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    assert_same(pieces.prepare(serialized), library, TEXTS + random_texts(library, 9, 1_000))


def test_columns(spark):
    model = pieces.prepare(unigram_model())
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a bé", "x"), (4, "▁", "x")], "id int, text string, n_pieces string")
    got = {r.id: (r.n_pieces > 0, r.restored) for r in pieces.with_pieces(df, model).collect()}
    assert got == {1: (False, True), 2: (False, True), 3: (True, True), 4: (True, False)}
    back = df.select(pieces.decoded(pieces.encoded(F.col("text"), model), model)).collect()
    assert [r[0] for r in back] == ["", "", "a bé", " "]
    assert pieces.with_pieces(df.limit(0), model).collect() == []


def test_other_models_are_refused():
    model = sentencepiece_model_pb2.ModelProto.FromString(unigram_model())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        pieces.prepare(model.SerializeToString())
