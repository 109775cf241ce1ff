"""Branch hierarchy jobs: roll-ups, reconciliation, activity, grids, shares and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchflow.operators import hierarchy
from branchflow.session import use_utc
from branchflow.sources.tables import read_table

DEFAULT_DAY = "20190120"

_LATEST_ORG_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY day DESC) AS rn FROM org_levels)
WHERE rn = 1
"""

BRANCH_HIERARCHY_ROLLUP_SQL = f"""
SELECT o.prov_bank_code, o.snd_branch_id, o.adm_branch_id, o.branch_id,
       CAST(grouping(o.prov_bank_code, o.snd_branch_id, o.adm_branch_id, o.branch_id) AS INT) AS gid,
       count(*) AS n, CAST(sum(TRY_CAST(j.out_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount
FROM journal j JOIN ({_LATEST_ORG_SQL}) o ON j.branch_id = o.branch_id
GROUP BY ROLLUP (o.prov_bank_code, o.snd_branch_id, o.adm_branch_id, o.branch_id)
"""

BRANCH_RECONCILIATION_SQL = """
WITH j AS (SELECT branch_id, count(*) AS n FROM journal GROUP BY branch_id),
     o AS (SELECT DISTINCT branch_id FROM org_levels)
SELECT coalesce(j.branch_id, o.branch_id) AS branch_id,
       CASE WHEN o.branch_id IS NULL THEN 'journal_only' ELSE 'hierarchy_only' END AS side,
       coalesce(j.n, 0) AS journal_rows
FROM j FULL OUTER JOIN o ON j.branch_id = o.branch_id
WHERE j.branch_id IS NULL OR o.branch_id IS NULL
"""

ACTIVE_BRANCHES_SQL = f"""
SELECT * FROM org_levels WHERE branch_id IN (SELECT branch_id FROM journal WHERE day = '{DEFAULT_DAY}')
"""

BRANCH_DAY_GRID_SQL = """
WITH g AS (SELECT branch_id, unnest((SELECT list(DISTINCT day) FROM journal)) AS day
           FROM (SELECT DISTINCT branch_id FROM org_levels)),
     c AS (SELECT branch_id, day, count(*) AS n FROM journal GROUP BY ALL)
SELECT g.branch_id, g.day, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.branch_id = g.branch_id AND c.day = g.day
"""

BRANCH_DAY_SHARE_SQL = """
WITH c AS (SELECT day, branch_id, count(*) AS n FROM journal GROUP BY ALL),
     p AS (SELECT branch_id, any_value(prov_bank_code) AS prov_bank_code FROM org_levels GROUP BY branch_id),
     r AS (SELECT c.*, p.prov_bank_code FROM c LEFT JOIN p USING (branch_id))
SELECT day, branch_id, prov_bank_code, n,
       sum(n) OVER (PARTITION BY day) AS day_total,
       sum(n) OVER (PARTITION BY day, prov_bank_code) AS prov_total,
       n / sum(n) OVER (PARTITION BY day) AS share
FROM r
"""

BRANCH_PATHS_SQL = f"""
SELECT branch_id,
       struct_pack(prov := prov_bank_code, snd := snd_branch_id, adm := adm_branch_id) AS path,
       [prov_bank_code, snd_branch_id, adm_branch_id] AS ancestors,
       MAP {{'prov': prov_bank_name, 'snd': snd_branch_name, 'adm': adm_branch_name, 'branch': branch_name}} AS names
FROM ({_LATEST_ORG_SQL})
"""


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, "journal"), read_table(spark, data_dir, "org_levels")


def branch_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal counts and amounts rolled up the branch hierarchy with the grand total."""
    return hierarchy.hierarchy_rollup(*_tables(spark, data_dir))


def branch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch ids only in the journal or only in the hierarchy."""
    return hierarchy.reconciliation(*_tables(spark, data_dir))


def active_branches(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hierarchy rows of branches with at least one journal row on the day."""
    journal, org = _tables(spark, data_dir)
    return hierarchy.active_on(journal, org, day).select(*org.columns)


def branch_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every hierarchy branch on every journal day, zeros included."""
    return hierarchy.day_grid(*_tables(spark, data_dir))


def branch_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's share of its day's transactions, with day and province totals."""
    return hierarchy.day_share(*_tables(spark, data_dir))


def branch_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested path, ancestor array and level-name map per branch."""
    return hierarchy.paths(read_table(spark, data_dir, "org_levels"))
