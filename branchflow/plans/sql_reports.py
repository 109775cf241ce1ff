"""Reports written as SQL over registered views, and set comparisons of customer channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.functions.text import present
from branchflow.operators.messages import FACE_PREFIX
from branchflow.operators.relational import except_rows, intersect_rows, union_rows
from branchflow.functions.records import field, split_fields, text_of
from branchflow.sources.tables import query_views, read_table
from branchflow.sources.topics import read_envelopes

# Spark SQL: foreign-currency rows above their branch's average for that currency,
# at branches present in the hierarchy. Correlated subqueries are decorrelated by
# Spark into one aggregate per (branch, currency) and a join.
LARGE_FOREIGN_CURRENCY_SPARK_SQL = """
WITH typed AS (
  SELECT journal_id, branch_id, upper(trim(currency)) AS currency,
         try_cast(out_amount AS DECIMAL(18,2)) AS amount
  FROM journal
  WHERE upper(trim(currency)) RLIKE '^[A-Z]{3}$' AND upper(trim(currency)) <> 'CNY'
    AND try_cast(out_amount AS DECIMAL(18,2)) IS NOT NULL
)
SELECT t.journal_id, t.branch_id, t.currency, t.amount,
       CAST((SELECT avg(x.amount) FROM typed x WHERE x.branch_id = t.branch_id AND x.currency = t.currency)
            AS DECIMAL(22,6)) AS branch_avg
FROM typed t
WHERE t.amount > (SELECT avg(x.amount) FROM typed x WHERE x.branch_id = t.branch_id AND x.currency = t.currency)
  AND EXISTS (SELECT 1 FROM org_levels o WHERE o.branch_id = t.branch_id)
"""

LARGE_FOREIGN_CURRENCY_ROWS_SQL = """
WITH typed AS (
  SELECT journal_id, branch_id, upper(trim(currency)) AS currency,
         TRY_CAST(out_amount AS DECIMAL(18,2)) AS amount
  FROM journal
  WHERE regexp_matches(upper(trim(currency)), '^[A-Z]{3}$') AND upper(trim(currency)) <> 'CNY'
    AND TRY_CAST(out_amount AS DECIMAL(18,2)) IS NOT NULL
)
SELECT t.journal_id, t.branch_id, t.currency, t.amount,
       CAST((SELECT avg(x.amount) FROM typed x WHERE x.branch_id = t.branch_id AND x.currency = t.currency)
            AS DECIMAL(22,6)) AS branch_avg
FROM typed t
WHERE t.amount > (SELECT avg(x.amount) FROM typed x WHERE x.branch_id = t.branch_id AND x.currency = t.currency)
  AND EXISTS (SELECT 1 FROM org_levels o WHERE o.branch_id = t.branch_id)
"""

CHANNEL_OVERLAP_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT trim(customer_no) AS customer_no FROM journal WHERE trim(customer_no) <> ''),
     f AS (SELECT DISTINCT trim(parts[15]) AS customer_no FROM (
             SELECT string_split(decode(value), '|') AS parts FROM envelopes
             WHERE topic = 'scenario_log' AND starts_with(decode(key), 'facerecglog'))
           WHERE len(parts) >= 32 AND trim(parts[15]) <> '')
SELECT 'counter' AS channel_set, (SELECT count(*) FROM c) AS customers
UNION ALL SELECT 'face', (SELECT count(*) FROM f)
UNION ALL SELECT 'both', (SELECT count(*) FROM (SELECT * FROM c INTERSECT SELECT * FROM f))
UNION ALL SELECT 'counter_only', (SELECT count(*) FROM (SELECT * FROM c EXCEPT SELECT * FROM f))
UNION ALL SELECT 'face_only', (SELECT count(*) FROM (SELECT * FROM f EXCEPT SELECT * FROM c))
UNION ALL SELECT 'either', (SELECT count(*) FROM (SELECT * FROM c UNION SELECT * FROM f))
"""


def large_foreign_currency_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-currency transactions above their branch's average for that currency."""
    views = {"journal": read_table(spark, data_dir, "journal"), "org_levels": read_table(spark, data_dir, "org_levels")}
    return query_views(spark, LARGE_FOREIGN_CURRENCY_SPARK_SQL, views)


def channel_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the counter and face-check customer sets and of their intersection, differences and union."""
    journal = read_table(spark, data_dir, "journal")
    counter = journal.where(present("customer_no")).select(F.trim("customer_no").alias("customer_no")).distinct()
    faces = read_envelopes(spark, data_dir, "scenario_log").select(
        text_of("key").alias("_key"), split_fields(text_of("value"), "|").alias("_parts")
    ).where(F.col("_key").startswith(FACE_PREFIX) & (F.size("_parts") >= 32))
    face = faces.select(F.trim(field(F.col("_parts"), 14)).alias("customer_no")).where(F.col("customer_no") != "")
    face = face.distinct()
    sets = {
        "counter": counter,
        "face": face,
        "both": intersect_rows(counter, face),
        "counter_only": except_rows(counter, face),
        "face_only": except_rows(face, counter),
        "either": union_rows(counter, face, keep_duplicates=False),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("customers")).select(F.lit(name).alias("channel_set"), "customers")
              for name, df in sets.items()]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
