"""Audit reports against SQL on the test tables, and their operators on rows made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from branchflow.operators.spans import as_of_join, overlap_join
from branchflow.plans import audit_reports as ar
from tests.conftest import data_root, duck_views
START = datetime(2024, 3, 1)


def test_as_of_join_over_a_long_history(spark):
    """A thousand snapshots per key, most rows with one key: no pairs of rows and snapshots arise."""
    rng = random.Random(1)
    history = [(key, 10 * i, f"{key}{i}") for key in "ab" for i in range(1_000)] + [(None, 5, "no key"), ("a", None, "no time"), ("a", 0, "a0, greater")]
    rows = [(rng.choice("aaaaaabc"), rng.randrange(-5, 10_050), i) for i in range(4_000)] + [(None, 7, -1), ("a", None, -2)]
    df = spark.createDataFrame(rows, "key string, at long, id long")
    found = as_of_join(df, spark.createDataFrame(history, "key string, day long, name string"), ["key"], "at", "day", ["name"])

    def name(key, at):
        if key not in ("a", "b") or at is None or at < 0:
            return None
        i = min(999, at // 10)
        return "a0, greater" if key == "a" and i == 0 else f"{key}{i}"

    assert Counter(map(tuple, found.collect())) == Counter((*row, name(*row[:2])) for row in rows)


def test_overlaps_of_very_long_and_very_short_periods(spark):
    rng = random.Random(4)
    lengths = [0, 0, 1, 30, 3_600, 86_400, 40_000_000]

    def periods(n: int) -> list[tuple]:
        starts = [(rng.choice("kkkl"), START + timedelta(seconds=rng.randrange(200_000)), rng.choice(lengths)) for _ in range(n)]
        return [(k, i, a, a + timedelta(seconds=size)) for i, (k, a, size) in enumerate(starts)]

    left, right = periods(300), periods(250) + [(None, 900, START, START), ("k", 901, START + timedelta(days=1), START)]
    sides = [spark.createDataFrame(rows, f"k string, id_{x} int, from_{x} timestamp, to_{x} timestamp") for rows, x in ((left, "a"), (right, "b"))]
    got = overlap_join(*sides, ["k"], ("from_a", "to_a"), ("from_b", "to_b")).select("id_a", "id_b").collect()
    want = [(i, j) for k, i, a, b in left for m, j, c, d in right if k == m and c <= d and max(a, c) <= min(b, d)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_filed_transactions_join_without_moving_rows(spark, sf01):
    plan = ar.filed_transactions_check(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_from_stored_summaries(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = duck_views(path).sql("""
        WITH o AS (SELECT branch_id, arg_max(prov_bank_code, day) AS p FROM org_levels GROUP BY 1)
        SELECT p, substr(j.day, 1, 6), count(DISTINCT nullif(trim(customer_no), '')) FROM journal j LEFT JOIN o USING (branch_id) GROUP BY ALL""").fetchall()
    got = {(r.prov_bank_code, r.month): r.est for r in ar.province_month_customers(spark, path).collect()}
    assert set(got) == {(p, m) for p, m, _ in exact} and all(abs(got[p, m] - n) <= max(1, 0.1 * n) for p, m, n in exact)


def test_a_new_day_adds_its_own_summaries(spark, sf01):
    ar.ensure_database(spark)
    table = ar.run_table_name("customers_test")
    ar.create_table(spark, table, "branch_id string, customers binary, day string", ar.run_folder(spark, "customers_test"), partition_by=["day"])
    ar.province_month_customers(spark, sf01, ["20190118", "20190119"], table)
    files = set(spark.table(table).inputFiles())
    both = ar.province_month_customers(spark, sf01, ["20190120"], table)
    assert files < set(spark.table(table).inputFiles())
    days = spark.read.parquet(f"{sf01}/journal.parquet").where("day BETWEEN '20190118' AND '20190120'")
    exact = days.where("trim(customer_no) <> ''").select(F.trim("customer_no")).distinct().count()
    assert exact * 0.9 <= both.agg(F.sum("est")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_sample(spark, folder):
    path = os.path.join(data_root(), folder)
    journal = spark.read.parquet(f"{path}/journal.parquet")
    sizes = {r.branch_id: r["count"] for r in journal.distinct().groupBy("branch_id").count().collect()}
    drawn = ar.branch_audit_sample(spark, path).collect()
    assert Counter(r.branch_id for r in drawn) == {branch: min(20, n) for branch, n in sizes.items()}
    assert Counter(drawn) == Counter(ar.branch_audit_sample(spark, path).collect()) != Counter(ar.branch_audit_sample(spark, path, seed=2).collect())


def test_customer_panels_share_no_customer_and_hold_all(spark, odd):
    panels = [ar.customer_panel(spark, odd, b).collect() for b in range(1, 11)]
    customers = [{r.customer_no.strip(" ") for r in panel} for panel in panels]
    rows = spark.read.parquet(f"{odd}/journal.parquet").where("trim(customer_no) <> ''")
    n = rows.select(F.trim("customer_no")).distinct().count()
    assert sum(map(len, panels)) == rows.count() and sum(map(len, customers)) == len(set.union(*customers)) == n
    assert all(abs(len(c) - n / 10) <= 4 * (0.09 * n) ** 0.5 + 1 for c in customers)


def test_json_fields(spark):
    texts = ['{"a": 1, "b": [1, "x", {"c": null}], "a.b": {}}', '{"a": "t"}', "[]", "7", " true ", '"s"', "null", '{"a": 1', '{"a": 1, "a": 2}', "1 2", "1],[2", "", None, '{"a": 1} x', '1,"x"']
    df = spark.createDataFrame([(i, START + timedelta(days=i), t) for i, t in enumerate(texts)], "id int, at timestamp, value string")
    got = {(r.field, r.type): (r.messages, r.first_at, r.last_at) for r in ar.json_fields(df, ["id"], "at").collect()}
    day = lambda i: START + timedelta(days=i)
    assert got == {
        ("$", "object"): (2, day(0), day(1)), ("$", "array"): (1, day(2), day(2)), ("$", "number"): (1, day(3), day(3)), ("$", "boolean"): (1, day(4), day(4)),
        ("$", "string"): (1, day(5), day(5)), ("$", "null"): (1, day(6), day(6)), ("$", "invalid"): (8, day(7), day(14)),
        ("$.a", "number"): (1, day(0), day(0)), ("$.a", "string"): (1, day(1), day(1)), ("$.b", "array"): (1, day(0), day(0)), ("$.a.b", "object"): (1, day(0), day(0)),
        ("$.b[]", "number"): (1, day(0), day(0)), ("$.b[]", "string"): (1, day(0), day(0)), ("$.b[]", "object"): (1, day(0), day(0)), ("$.b[].c", "null"): (1, day(0), day(0)),
    }


def test_json_fields_of_the_topic(spark, odd):
    found = ar.cash_plan_json_fields(spark, odd)
    topic = spark.read.parquet(f"{odd}/envelopes.parquet").where("topic = 'cash_plan_json'").select("partition", "offset").distinct()
    assert found.where("field = '$'").agg(F.sum("messages")).first()[0] == topic.count()
