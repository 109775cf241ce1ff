import os

import pytest

from branchflow.plans import files, lineage
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views

CASES = [
    (files.bsms_file_load, files.BSMS_FILE_LOAD_SQL),
    (files.bsms_day_to_journal, files.BSMS_DAY_TO_JOURNAL_SQL),
    (files.transaction_log_lenient_decode, files.TRANSACTION_LOG_LENIENT_DECODE_SQL),
    (lineage.table_lineage, lineage.TABLE_LINEAGE_SQL),
    (lineage.run_history, lineage.RUN_HISTORY_SQL),
    (lineage.lineage_closure, lineage.LINEAGE_CLOSURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck_views(path), sql)


def test_closure_of_a_cycle_and_a_chain(spark):
    from branchflow.operators.lineage import closure

    # a -> b -> c -> a is a cycle; c -> d extends it.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    got = {(r.table_name, r.upstream): r.depth for r in closure(edges).collect()}
    assert got[("a", "a")] == 3
    assert got[("d", "a")] == 3
    assert got[("d", "c")] == 1
    assert ("a", "d") not in got
