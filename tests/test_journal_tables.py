import json
import math
import os

import pytest
from pyspark.sql import functions as F

from branchflow.plans import journal_tables as jt
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views

CASES = [
    (jt.journal_dedup, jt.JOURNAL_DEDUP_SQL),
    (jt.journal_typed_view, jt.JOURNAL_TYPED_VIEW_SQL),
    (jt.journal_quarantine, jt.JOURNAL_QUARANTINE_SQL),
    (jt.journal_cluster_by_branch, jt.JOURNAL_CLUSTER_BY_BRANCH_SQL),
    (jt.journal_route_by_flag, jt.JOURNAL_ROUTE_BY_FLAG_SQL),
    (jt.journal_mask_customers, jt.JOURNAL_MASK_CUSTOMERS_SQL),
    (jt.journal_to_delimited, jt.JOURNAL_TO_DELIMITED_SQL),
    (jt.memo_tokens, jt.MEMO_TOKENS_SQL),
    (jt.memo_word_count, jt.MEMO_WORD_COUNT_SQL),
    (jt.daily_counts_append, jt.DAILY_COUNTS_APPEND_SQL),
    (jt.duration_table_partitioned, jt.DURATION_TABLE_SQL),
    (jt.duration_overwrite_days, jt.DURATION_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck_views(path), sql)


def test_current_state_matches_sql(spark, sf01, duck_sf01):
    assert_same_rows(jt.journal_current_state(spark, sf01), duck_sf01, jt.JOURNAL_CURRENT_STATE_SQL)


def test_current_state_on_odd_rows_outside_ties(spark, odd, duck_odd):
    # Entries whose two latest rows tie on (time, flag) may resolve either way.
    untied = f"""
        SELECT journal_id FROM (
          SELECT journal_id, t IS NOT NULL AS p, t, inc_flag,
                 rank() OVER (PARTITION BY journal_id ORDER BY t IS NOT NULL DESC, t DESC,
                   CASE inc_flag WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 ELSE -1 END DESC) AS r
          FROM (SELECT DISTINCT *, {jt.PARSED_TIME_SQL} AS t FROM journal))
        WHERE r = 1 GROUP BY journal_id HAVING count(*) = 1"""
    ids = [r[0] for r in duck_odd.sql(untied).fetchall()]
    got = jt.journal_current_state(spark, odd).where(F.col("journal_id").isin(ids))
    assert_same_rows(got, duck_odd, f"SELECT * FROM ({jt.JOURNAL_CURRENT_STATE_SQL}) WHERE journal_id IN ({untied})")


def test_current_state_rerun_leaves_store_unchanged(spark, tmp_path, odd):
    from tests.compare import rows_of_spark

    store = str(tmp_path / "state")
    first = rows_of_spark(jt.journal_current_state(spark, odd, store))
    second = rows_of_spark(jt.journal_current_state(spark, odd, store))
    assert first == second


def test_daily_counts_append_twice_doubles_rows(spark, odd, tmp_path):
    from branchflow.session import ensure_database
    from branchflow.sinks.tables import create_table

    ensure_database(spark)
    table = "branchflow.history_twice"
    create_table(spark, table, "d string, flag string, cnt bigint", str(tmp_path / "history"))
    once = jt.daily_counts_append(spark, odd, table).count()
    twice = jt.daily_counts_append(spark, odd, table).count()
    assert twice == 2 * once


def test_overwrite_days_touches_only_those_days(spark, odd):
    from branchflow.session import run_table_name
    from tests.compare import rows_of_spark

    table = run_table_name("durations_check")
    before = jt.duration_table_partitioned(spark, odd, table)
    other = rows_of_spark(before.where("day NOT IN ('20190119', '20190120')"))
    files_before = set(spark.table(table).where("day = '20190114'").inputFiles())
    after = jt.duration_overwrite_days(spark, odd, table=table)
    assert rows_of_spark(after.where("day NOT IN ('20190119', '20190120')")) == other
    assert set(spark.table(table).where("day = '20190114'").inputFiles()) == files_before


def test_sample_is_reproducible_and_sized(spark):
    path = os.path.join(data_root(), "sf0.1")
    first = jt.journal_sample(spark, path)
    n = spark.read.parquet(f"{path}/journal.parquet").count()
    got = first.count()
    assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    assert sorted(first.collect()) == sorted(jt.journal_sample(spark, path).collect())
    source = spark.read.parquet(f"{path}/journal.parquet").select(*first.columns)
    assert first.exceptAll(source).count() == 0


def test_cluster_layout_keeps_each_branch_in_one_sorted_folder(spark, odd):
    out = jt.journal_cluster_by_branch(spark, odd)
    files = out.select("branch_id", F.input_file_name().alias("f")).distinct().collect()
    for r in files:
        assert f"branch_id={r.branch_id}/" in r.f
    by_branch: dict = {}
    for r in files:
        part = out.sparkSession.read.parquet(r.f).collect()
        times = [t.modified_time or "" for t in part]
        assert times == sorted(times)
        by_branch.setdefault(r.branch_id, []).append((times[0], times[-1]))
    for spans in by_branch.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_json_payload_round_trips(spark, odd):
    out = jt.journal_to_json(spark, odd)
    source = spark.read.parquet(f"{odd}/journal.parquet")
    for row, src in zip(
        out.orderBy("journal_id", "payload").collect(),
        source.select(*jt.ops.JSON_FIELDS).orderBy("journal_id").collect(),
    ):
        assert row.journal_id == src.journal_id
    parsed = out.select(F.from_json("payload", "journal_id long, branch_id string, teller_id string, "
                                    "customer_no string, out_amount string, modified_time string").alias("p"))
    assert parsed.select("p.*").exceptAll(source.select(*jt.ops.JSON_FIELDS)).count() == 0
    assert all(None not in json.loads(r.payload).values() for r in out.collect())


def test_approx_distinct_customers_close_to_exact(spark, duck_sf01, sf01):
    got = {(r.day, r.branch_id): r.est for r in jt.approx_distinct_customers(spark, sf01).collect()}
    exact = duck_sf01.sql(
        "SELECT day, branch_id, count(DISTINCT CASE WHEN trim(customer_no) <> '' THEN trim(customer_no) END) "
        "FROM journal GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    close = 0
    for day, branch, n in exact:
        est = got[(day, branch)]
        assert (n == 0 and est == 0) or abs(est - n) <= 0.25 * n
        close += n == 0 or abs(est - n) <= 0.1 * n
    assert close >= 0.95 * len(exact)


def test_approx_duration_quantiles_within_rank_error(spark, duck_sf01, sf01):
    got = {r.branch_id: r for r in jt.approx_duration_quantiles(spark, sf01).collect()}
    values: dict = {}
    for branch, v in duck_sf01.sql(
        f"SELECT branch_id, eclipse_time FROM ({jt.SERVICE_DURATION_ALL_DAYS_SQL}) WHERE eclipse_time IS NOT NULL"
    ).fetchall():
        values.setdefault(branch, []).append(v)
    assert set(got) == set(values)
    for branch, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[branch].n == n
        for q, est in ((0.5, got[branch].p50), (0.9, got[branch].p90)):
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    def rows():
        return sorted(map(repr, jt.journal_sample(spark, sf01, fraction=0.05).collect()))

    whole = rows()
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert rows() == whole and len(whole) > 50
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_partitions_get_few_files(spark, tmp_path):
    from branchflow.session import ensure_database, run_table_name
    from branchflow.sinks.tables import create_table_as, overwrite_partitions

    ensure_database(spark)
    table, folder = run_table_name("few_files"), tmp_path / "table"
    df = spark.range(20_000, numPartitions=40).selectExpr("id", "cast(id % 5 as string) AS day")
    create_table_as(df, table, str(folder), partition_by=["day"])
    overwrite_partitions(df.where("day < '3'"), table)
    for day in range(5):
        assert 1 <= len(list((folder / f"day={day}").glob("*.parquet"))) <= 2
    assert spark.table(table).count() == 20_000


def test_no_passed_rows_leaves_an_empty_clean_table(spark, tmp_path):
    from branchflow.session import run_table_name

    bad = spark.createDataFrame([(None,) * 17], jt.JOURNAL_COLUMNS)
    bad.write.parquet(str(tmp_path / "journal.parquet"))
    clean = run_table_name("clean")
    assert jt.journal_quarantine(spark, str(tmp_path), clean_table=clean).count() == 1
    assert spark.table(clean).count() == 0
