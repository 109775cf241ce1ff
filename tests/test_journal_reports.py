import pytest

from branchflow.plans import journal_reports as jr
from tests.compare import assert_same_rows

CASES = [
    (jr.service_duration_report, jr.SERVICE_DURATION_REPORT_SQL),
    (jr.service_duration_all_days, jr.SERVICE_DURATION_ALL_DAYS_SQL),
    (jr.top_service_durations, jr.TOP_SERVICE_DURATIONS_SQL),
    (jr.daily_counts, jr.DAILY_COUNTS_SQL),
    (jr.teller_daily_stats, jr.TELLER_DAILY_STATS_SQL),
    (jr.appraisal_bands, jr.APPRAISAL_BANDS_SQL),
    (jr.busy_branch_days, jr.BUSY_BRANCH_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_sf001(spark, sf01, duck_sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck_sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_all_days_rerun_replaces_its_days(spark, odd, tmp_path):
    from branchflow.session import ensure_database, run_table_name
    from branchflow.sinks.tables import create_table

    ensure_database(spark)
    table = run_table_name("durations_rerun")
    create_table(spark, table, "branch_id string, teller_id string, customer_no string, eclipse_time bigint, day string",
                 str(tmp_path / "t"), partition_by=["day"])
    once = jr.service_duration_all_days(spark, odd, table).count()
    assert jr.service_duration_all_days(spark, odd, table).count() == once
