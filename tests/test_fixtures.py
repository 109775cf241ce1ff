"""Operators on small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchflow.functions.records import decode_delimited, decode_lenient
from branchflow.operators import reports
from branchflow.operators.messages import offset_audit

PV = [3, 9, 9, 1, 6, 2, 8]


@pytest.fixture()
def page_views(spark):
    rows = [("c-7", f"2022-03-{10 + i}", pv) for i, pv in enumerate(PV)]
    return spark.createDataFrame(rows, "cookie_id string, create_time string, pv int")


def by_day(df, col):
    return [r[col] for r in df.orderBy("create_time").collect()]


def test_duration_rounding_and_walk_ins(spark):
    # Made-up journal rows: one customer per span of 0, 1, 60 and 61 seconds, plus walk-ins.
    def row(customer, t):
        return ("B1", "T1", customer, f"2019-01-20 10:{t // 60:02d}:{t % 60:02d}", "20190120")

    rows = [row("c0", 0), row("c1", 0), row("c1", 1), row("c60", 0), row("c60", 60), row("c61", 0), row("c61", 61),
            row("", 0), row(None, 5), row("   ", 0), row("   ", 30)]
    df = spark.createDataFrame(rows, "branch_id string, teller_id string, customer_no string, modified_time string, day string")
    got = {r.customer_no: r.eclipse_time for r in reports.service_duration(df, day="20190120").collect()}
    assert got == {"c0": 0, "c1": 1, "c60": 1, "c61": 2, "   ": 1}


def test_strict_and_lenient_decoding(spark):
    df = spark.createDataFrame([("a,b",), ("a,b,",), ("a,b,c,d",)], "v string")
    accepted, rejected = decode_delimited(df, "v", ["x", "y", "z"], ",")
    assert sorted(tuple(r) for r in accepted.select("x", "y", "z").collect()) == [("a", "b", ""), ("a", "b", "c")]
    assert [r.v for r in rejected.collect()] == ["a,b"]
    lenient = decode_lenient(df, "v", ["x", "y", "z"], ",").where("v = 'a,b'").first()
    assert (lenient.x, lenient.y, lenient.z) == ("a", "b", None)


def test_offset_range_is_half_open(spark):
    batch = spark.createDataFrame([("t", 0, o) for o in range(10)], "topic string, partition int, offset long")
    r = offset_audit(batch).first()
    assert (r.from_offset, r.until_offset, r.records) == (0, 10, 10)


def test_late_rows_and_restart_in_append_mode(spark, tmp_path):
    """Sliding 10 s windows every 5 s with a 10 s watermark, fed one file per run on one checkpoint."""
    from branchflow.streaming.windows import counts_to_folder, sliding_counts

    source, out, checkpoint = tmp_path / "in", tmp_path / "out", tmp_path / "cp"
    steps = [[(101, "a"), (107, "a")], [(130, "b")], [(102, "a"), (124, "b")], [(200, "z")]]
    expected = [set(), {(95, "a", 1), (100, "a", 2), (105, "a", 1)}, set(),
                {(115, "b", 1), (120, "b", 1), (125, "b", 1), (130, "b", 1)}]
    seen: set = set()
    for i, (rows, want) in enumerate(zip(steps, expected)):
        spark.createDataFrame(
            [(dt.datetime.fromtimestamp(t, dt.timezone.utc), w) for t, w in rows], "timestamp timestamp, word string"
        ).coalesce(1).write.parquet(str(source / f"step={i}"))
        stream = spark.readStream.schema("timestamp timestamp, word string").option("recursiveFileLookup", "true") \
            .parquet(str(source))
        counts_to_folder(sliding_counts(stream, "timestamp", ["word"], "10 seconds", "5 seconds", delay="10 seconds"),
                         str(out), str(checkpoint))
        now = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.word, r.n)
               for r in spark.read.parquet(str(out)).collect()} if any(out.glob("*.parquet")) else set()
        assert now - seen == want
        seen = now


def test_pin_outside_partitions_is_rejected(spark):
    from branchflow.sinks.topics import route_partition

    with pytest.raises(ValueError):
        route_partition(F.col("k"), 1)


def test_catalog_scan_of_one_partition_and_inline_rows(spark, tmp_path):
    from branchflow.session import ensure_database, run_table_name
    from branchflow.sinks.tables import create_table, insert_partition
    from branchflow.sources.tables import inline_table, scan_table

    ensure_database(spark)
    table = run_table_name("scanned")
    create_table(spark, table, "name string, day string", str(tmp_path / "t"), partition_by=["day"])
    insert_partition(inline_table(spark, [("a",), ("b",)], "name string"), table, {"day": "1"})
    insert_partition(inline_table(spark, [("c",)], "name string"), table, {"day": "2"})
    assert sorted(r.name for r in scan_table(spark, table, {"day": "1"}).collect()) == ["a", "b"]


def test_preview_takes_all_rows(spark, tmp_path):
    from branchflow.streaming.runner import preview

    spark.createDataFrame([("a",), ("b",)], "word string").write.parquet(str(tmp_path / "in"))
    query = preview(spark.readStream.schema("word string").parquet(str(tmp_path / "in")))
    assert not query.isActive and sum(p.numInputRows for p in query.recentProgress) == 2
