"""Personal-data spans against the same patterns run by Python's re module."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from branchflow.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Addresses and numbers made up for the test; the card number is a public test number.
TEXTS = [
    None,
    "",
    "a@b.c_d@e.f, x@y z@q.w.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.000.1.9",
    "é 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (234) 555-7788. or +12",
    "IBAN DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00",
    "tel 0171 555 23 68, 0171 555 23 68",
    "7" * 50_000,
    "a" * 50_000,
]


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str | None) -> set[tuple[str, int, int]]:
    if text and len(set(text)) == 1:  # the plain email pattern takes quadratic time on these
        return set()
    return {(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])}


def test_spans_match_plain_patterns(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("0123456789@..+- a_(") for _ in range(80)) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = df.select("id", personal_data.personal_spans(F.col("text")).alias("s")).collect()
    basic = {r.id: {(s.kind, s.start, s.end) for s in r.s if s.kind in PATTERNS} for r in found}
    assert basic == {i: expected(t) for i, t in enumerate(texts)}


def test_documents_count_spans_of_each_basic_kind(spark, tmp_path):
    texts = [*TEXTS[:-2], "write to 10.0.0.1 or 10.0.0.2, +1 234 555 7788, a@b.example"]  # the last one is made up too
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        spans = sorted((start, list(PATTERNS).index(kind), end, kind) for kind, start, end in expected(texts[row.doc_id]))
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s[3] == kind for s in spans) for kind in PATTERNS]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_checksums_and_context_decide_the_added_kinds(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS[6:8]], "text string")
    rows = df.select(personal_data.written(personal_data.personal_spans(F.col("text")))).collect()
    assert [r[0] for r in rows] == ["iban:5:32", "local_phone:4:18"]


def test_masking_replaces_every_span_once(spark):
    text = "write to me@home.example or +1 234 555 7788 now"
    df = spark.createDataFrame([(text,), (None,), ("clean",)], "text string")
    got = [r[0] for r in df.select(personal_data.masked(F.col("text"), personal_data.personal_spans(F.col("text")))).collect()]
    assert got == ["write to <email> or <phone> now", None, "clean"]


def test_many_spans_in_one_text(spark):
    # Made-up addresses, some in each other's way: an IP address also reads as part of an e-mail address.
    text = "".join(f"é {i % 256}.7.{i % 7}.1 and x{i}@{i % 256}.2.3.4, " for i in range(20_000))
    df = spark.createDataFrame([(text,), ("no data",)], "text string").withColumn("spans", personal_data.personal_spans(F.col("text")))
    row = df.select("spans", personal_data.masked(F.col("text"), F.col("spans")).alias("masked")).first()
    assert {(s.kind, s.start, s.end) for s in row.spans if s.kind in PATTERNS} == expected(text)
    assert row.masked == "é <ip> and <email>, " * 20_000


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(personal_data.masked(F.col("text"), personal_data.personal_spans(F.col("text")))).collect() == []
