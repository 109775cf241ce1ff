"""Reports for auditors: unusual amounts and visits, reconciliation with filed records, samples.

Each job takes a session and the folder of landed tables and returns a DataFrame.
The ``*_SQL`` constants state the same result in SQL, where SQL can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchflow.functions.records import text_of
from branchflow.functions.text import amount, parse_time, present
from branchflow.operators import windows
from branchflow.operators.journal import precise_time, state_order
from branchflow.operators.relational import distinct_rows
from branchflow.operators.spans import overlap_join
from branchflow.plans.files import filed_transactions
from branchflow.plans.journal_reports import PARSED_TIME_SQL
from branchflow.plans.journal_tables import PRECISE_TIME_SQL
from branchflow.session import ensure_database, run_folder, run_table_name, use_utc, work_root
from branchflow.sinks.tables import create_table, create_table_as, overwrite_partitions
from branchflow.sources.tables import read_table
from branchflow.sources.topics import read_envelopes

VISIT_GAP_SECONDS = 1_800
DAY_MICROS = 86_400_000_000
SKETCH_SIZE = 12  # 4,096 registers: a relative standard error of 1.6 %
BUCKETS = 16

RECENT_AMOUNT_LEVELS_SQL = f"""
WITH r AS (SELECT branch_id, journal_id, inc_flag, {PRECISE_TIME_SQL} AS modified_at, TRY_CAST(out_amount AS DECIMAL(18,2)) AS amount
           FROM (SELECT DISTINCT * FROM journal))
SELECT *, CAST(count(*) OVER w AS INT) AS rows_50, min(amount) OVER w AS low, max(amount) OVER w AS high, avg(amount) OVER w AS mean
FROM r WHERE modified_at IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (PARTITION BY branch_id ORDER BY modified_at, journal_id, inc_flag, amount ROWS 49 PRECEDING)
"""

DOUBLE_SERVED_CUSTOMERS_SQL = f"""
WITH r AS (SELECT DISTINCT trim(customer_no) AS customer_no, teller_id, {PARSED_TIME_SQL} AS t FROM journal
           WHERE trim(customer_no) <> '' AND teller_id IS NOT NULL),
s AS (SELECT *, CASE WHEN date_diff('second', lag(t) OVER w, t) <= {VISIT_GAP_SECONDS} THEN 0 ELSE 1 END AS starts
      FROM r WHERE t IS NOT NULL WINDOW w AS (PARTITION BY customer_no, teller_id ORDER BY t)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY customer_no, teller_id ORDER BY t) AS visit FROM s),
v AS (SELECT customer_no, teller_id, min(t) AS a, max(t) AS b FROM n GROUP BY customer_no, teller_id, visit)
SELECT x.customer_no, x.teller_id AS teller_a, y.teller_id AS teller_b, greatest(x.a, y.a) AS both_from, least(x.b, y.b) AS both_until
FROM v x JOIN v y ON x.customer_no = y.customer_no AND x.teller_id < y.teller_id AND x.a <= y.b AND y.a <= x.b
"""

PEAK_24_HOUR_TOTALS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY journal_id ORDER BY t IS NOT NULL DESC, t DESC,
                  CASE inc_flag WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 ELSE -1 END DESC,
                  customer_no DESC NULLS LAST, currency DESC NULLS LAST, out_amount DESC NULLS LAST, modified_time DESC NULLS LAST) AS rn
           FROM (SELECT *, {PARSED_TIME_SQL} AS t FROM journal)),
e AS (SELECT upper(trim(currency)) AS currency, trim(customer_no) AS customer_no, {PRECISE_TIME_SQL} AS since, TRY_CAST(out_amount AS DECIMAL(18,2)) AS amount
      FROM s WHERE rn = 1 AND inc_flag <> 'D' AND trim(customer_no) <> ''),
w AS (SELECT currency, customer_no, since, count(*) OVER d AS entries, sum(amount) OVER d AS total FROM e WHERE since IS NOT NULL AND amount IS NOT NULL
      WINDOW d AS (PARTITION BY currency, customer_no ORDER BY since RANGE BETWEEN CURRENT ROW AND INTERVAL '86399.999999 seconds' FOLLOWING))
SELECT currency, customer_no, since AS started_at, entries, CAST(total AS DECIMAL(28,2)) AS total FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, customer_no ORDER BY total DESC, since) AS rn FROM w) WHERE rn = 1
"""

FILED_TRANSACTIONS_CHECK_SQL = """
WITH f AS (SELECT DISTINCT TRY_CAST(p[4] AS BIGINT) AS id, p[7] AS b, coalesce(upper(trim(p[12])), '') AS c, TRY_CAST(p[15] AS DECIMAL(18,2)) AS a
           FROM (SELECT string_split(line, '|') AS p FROM trans_files WHERE starts_with(file_name, 'bsms_trans/'))
           WHERE len(p) >= 39 AND regexp_matches(p[4], '^\\s*[+-]?[0-9]+\\s*$')),
j AS (SELECT DISTINCT journal_id AS id, branch_id AS b, coalesce(upper(trim(currency)), '') AS c, TRY_CAST(out_amount AS DECIMAL(18,2)) AS a FROM journal),
m AS (SELECT coalesce(f.id, j.id) AS id, bool_or(j.id IS NULL) AS no_journal, bool_or(f.id IS NULL) AS no_file, bool_or(f.b = j.b) AS branch,
             bool_or(f.b = j.b AND f.c = j.c) AS currency, bool_or(f.b = j.b AND f.c = j.c AND f.a IS NOT DISTINCT FROM j.a) AS amount
      FROM f FULL JOIN j ON f.id = j.id GROUP BY 1)
SELECT id AS journal_id, CASE WHEN no_file THEN 'not_filed' WHEN no_journal THEN 'not_in_journal' WHEN branch IS NOT TRUE THEN 'branch'
       WHEN currency IS NOT TRUE THEN 'currency' ELSE 'amount' END AS finding
FROM m WHERE no_file OR no_journal OR amount IS NOT TRUE
"""


def _journal(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "journal")


def recent_amount_levels(spark: SparkSession, data_dir: str, rows: int = 50) -> DataFrame:
    """Each amount beside the smallest, largest and mean amount of its branch's last 50 transactions."""
    timed = distinct_rows(_journal(spark, data_dir)).select(
        "branch_id", "journal_id", "inc_flag", precise_time("modified_time").alias("modified_at"), amount("out_amount").alias("amount")
    ).where("modified_at IS NOT NULL AND amount IS NOT NULL")
    order = [F.col(c).asc() for c in ("modified_at", "journal_id", "inc_flag", "amount")]
    levels = {
        f"rows_{rows}": F.count(F.lit(1)), "low": F.min("amount"), "high": F.max("amount"), "_sum": F.sum("amount"),
    }
    found = windows.moving(timed, ["branch_id"], order, rows - 1, 0, levels)
    count = F.col(f"rows_{rows}")
    return found.withColumns({f"rows_{rows}": count.cast("int"), "mean": F.col("_sum").cast("double") / count}).drop("_sum")


def double_served_customers(spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Customers served at two tellers at the same time: a shared login, or a wrong customer number.

    A visit is a run of a customer's transactions at one teller without a gap of over 30 minutes.
    """
    rows = _journal(spark, data_dir).where(present("customer_no") & F.col("teller_id").isNotNull()).select(
        F.trim("customer_no").alias("customer_no"), "teller_id", parse_time("modified_time").alias("at")
    ).where("at IS NOT NULL").distinct()
    by, order = ["customer_no", "teller_id"], [F.col("at").asc()]
    spaced = windows.neighbours(rows, by, order, "at", {"_before": -1})
    starts = F.coalesce(F.unix_seconds("at") - F.unix_seconds("at_before") > gap_seconds, F.lit(True)).cast("int")
    numbered = windows.running_count(spaced.withColumn("_starts", starts), by, order, "_starts", "visit")
    visits = numbered.groupBy(*by, "visit").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    sides = [visits.select("customer_no", F.col("teller_id").alias(f"teller_{x}"), F.col("first").alias(f"first_{x}"), F.col("last").alias(f"last_{x}")) for x in "ab"]
    pairs = overlap_join(*sides, ["customer_no"], ("first_a", "last_a"), ("first_b", "last_b")).where("teller_a < teller_b")
    return pairs.select(
        "customer_no", "teller_a", "teller_b", F.greatest("first_a", "first_b").alias("both_from"), F.least("last_a", "last_b").alias("both_until")
    )


def peak_24_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest total within 24 hours per currency, after corrections and deletions.

    Shows payments that were split up to stay below a reporting limit.
    """
    payload = ["customer_no", "currency", "out_amount", "modified_time"]
    last = F.max_by(F.struct(*payload, "inc_flag"), F.struct(*state_order(), *payload))
    entries = _journal(spark, data_dir).groupBy("journal_id").agg(last.alias("_last")).select("_last.*").where("inc_flag <> 'D'")
    by = ["currency", "customer_no"]
    timed = entries.where(present("customer_no")).select(
        F.upper(F.trim("currency")).alias("currency"), F.trim("customer_no").alias("customer_no"),
        F.unix_micros(precise_time("modified_time")).alias("at"), amount("out_amount").alias("amount"),
    ).where("at IS NOT NULL AND amount IS NOT NULL")
    sums = windows.range_sums(timed, by, "at", "amount", 0, DAY_MICROS - 1, "total", "entries")
    best = F.max_by(F.struct("at", "entries", "total"), F.struct("total", -F.col("at"))).alias("_best")
    return sums.groupBy(*by).agg(best).select(
        *by, F.timestamp_micros("_best.at").alias("started_at"), "_best.entries", F.col("_best.total").cast("decimal(28,2)").alias("total")
    )


def province_month_customers(spark: SparkSession, data_dir: str, days: Sequence[str] | None = None, table: str | None = None) -> DataFrame:
    """Approximate distinct customers per province and month, from one stored summary per branch and day.

    ``days`` are the landing days to take in (all by default); only their summaries are
    written to ``table``. Months are counted from the summaries alone, which can be merged.
    """
    ensure_database(spark)
    if table is None:
        table = run_table_name("branch_day_customers")
        create_table(spark, table, "branch_id string, customers binary, day string", run_folder(spark, "branch_day_customers"), partition_by=["day"])
    journal = _journal(spark, data_dir)
    customer = F.when(present("customer_no"), F.trim("customer_no"))
    taken = journal.where(F.col("day").isin(list(days))) if days else journal
    overwrite_partitions(taken.groupBy("branch_id", "day").agg(F.hll_sketch_agg(customer, SKETCH_SIZE).alias("customers")).select("branch_id", "customers", "day"), table)

    provinces = read_table(spark, data_dir, "org_levels").groupBy("branch_id").agg(F.max_by("prov_bank_code", F.struct("day", "prov_bank_code")).alias("prov_bank_code"))
    summaries = spark.table(table).join(provinces, "branch_id", "left")
    return summaries.groupBy("prov_bank_code", F.substring("day", 1, 6).alias("month")).agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("est"))


def branch_audit_sample(spark: SparkSession, data_dir: str, rows: int = 20, seed: int = 1) -> DataFrame:
    """The same number of different journal rows from every branch, or all of a smaller branch, drawn at random.

    Those with the smallest hashes are drawn. Every task keeps only as many of a branch
    before rows are exchanged, so a large branch costs no more than a small one.
    """
    journal = _journal(spark, data_dir)
    drawn = journal.withColumn("_draw", F.xxhash64(F.lit(seed), *journal.columns))
    place = F.dense_rank().over(Window.partitionBy("branch_id").orderBy("_draw"))  # copies of a row share a place
    chosen = drawn.withColumn("_place", place).where(F.col("_place") <= rows).dropDuplicates(["branch_id", "_draw"])
    return chosen.select("branch_id", "journal_id", "inc_flag", "teller_id", "customer_no", "currency", "out_amount", "modified_time", "day")


def customer_panel(spark: SparkSession, data_dir: str, bucket: int = 1, buckets: int = 10) -> DataFrame:
    """All journal rows of a fixed tenth of the customers, who stay the same as the journal grows."""
    mine = F.pmod(F.xxhash64(F.trim("customer_no")), F.lit(buckets)) == bucket - 1
    return _journal(spark, data_dir).where(present("customer_no") & mine).select(
        "journal_id", "inc_flag", "branch_id", "customer_no", "currency", "out_amount", "modified_time", "day"
    )


def filed_transactions_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filed transactions that the journal lacks or states differently, and journal entries that were not filed.

    Both sides are stored in the same buckets by id, so they are grouped and joined where they lie.
    """
    ensure_database(spark)
    facts = lambda branch, currency, out_amount: F.struct(
        F.col(branch).alias("branch"), F.coalesce(F.upper(F.trim(currency)), F.lit("")).alias("currency"), amount(out_amount).alias("amount")
    )
    filed = filed_transactions(spark, data_dir)
    whole = F.trim("TransactionJournalID").rlike(r"^[+-]?\d+$")
    sides = {
        "filed": filed.where(whole).select(F.trim("TransactionJournalID").try_cast("bigint").alias("journal_id"), facts("BranchID", "Currency", "OutAmount").alias("facts")),
        "journal": _journal(spark, data_dir).select("journal_id", facts("branch_id", "currency", "out_amount").alias("facts")),
    }
    stored = {}
    for name, rows in sides.items():
        table = run_table_name(f"{name}_by_id")
        placed = rows.where("journal_id IS NOT NULL").repartition(BUCKETS, "journal_id")
        create_table_as(placed, table, run_folder(spark, f"{name}_by_id"), bucket_by=["journal_id"], buckets=BUCKETS, sort_by=["journal_id"])
        stored[name] = spark.table(table)
    return reconciled(stored["filed"], stored["journal"])


def reconciled(filed: DataFrame, journal: DataFrame) -> DataFrame:
    """The finding for each id on which two tables of ``journal_id, facts`` disagree."""
    versions = lambda df, name: df.groupBy("journal_id").agg(F.collect_set("facts").alias(name))
    both = versions(filed, "_filed").join(versions(journal, "_journal").hint("merge"), "journal_id", "full")

    def agree(*names: str) -> Column:
        part = lambda side: F.transform(side, lambda facts: F.struct(*[facts[name] for name in names]))
        return F.arrays_overlap(part("_filed"), part("_journal"))

    finding = (
        F.when(F.col("_filed").isNull(), "not_filed").when(F.col("_journal").isNull(), "not_in_journal").when(~agree("branch"), "branch")
        .when(~agree("branch", "currency"), "currency").when(~agree("branch", "currency", "amount"), "amount")
    )
    return both.select("journal_id", finding.alias("finding")).where("finding IS NOT NULL")


def cash_plan_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and value type in the JSON cash-plan messages, with the number of messages and their dates."""
    use_utc(spark)
    messages = read_envelopes(spark, data_dir, "cash_plan_json").groupBy("partition", "offset").agg(F.min("timestamp").alias("at"), F.first("value").alias("value"))
    return json_fields(messages.select("partition", "offset", "at", text_of("value").alias("value")), ["partition", "offset"], "at")


def json_fields(df: DataFrame, key: Sequence[str], at: str, value: str = "value") -> DataFrame:
    """``field, type, messages, first_at, last_at`` for the JSON texts of a table with one row per ``key``.

    The whole value is the field ``$``, a member of an object ``$.name``, an element of an
    array ``$[]``. A text that is not exactly one valid JSON value, or repeats a member's name,
    has the type ``invalid``. Values are opened level by level, each level as one step for all.
    """
    work_root(df.sparkSession)
    # A parser stops after the first value; a mark that no text can foresee shows whether more follows.
    mark = F.md5(F.col(value).cast("binary"))
    whole = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')))
    alone = F.coalesce((F.try_variant_get(whole, "$[1]", "string") == mark) & F.try_variant_get(whole, "$[2]", "variant").isNull(), F.lit(False))
    level = df.select(*key, at, F.lit("$").alias("field"), F.when(alone, F.try_variant_get(whole, "$[0]", "variant")).alias("_value"))
    names = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    found = None
    while True:
        schema = F.schema_of_variant("_value")
        kind = F.when(schema.isNull(), "invalid")
        for start, name in names.items():
            kind = kind.when(schema.startswith(start), name)
        level = level.withColumn("type", kind.otherwise("number")).checkpoint()
        listed = level.select(*key, at, "field", "type")
        found = listed if found is None else found.unionByName(listed)
        inner = level.where("type IN ('object', 'array')")
        if inner.isEmpty():
            break
        inner.createOrReplaceTempView("_json_level")
        step = "concat(field, CASE WHEN type = 'array' THEN '[]' ELSE concat('.', part.key) END)"
        level = df.sparkSession.sql(f"SELECT {', '.join(f'`{c}`' for c in [*key, at])}, {step} AS field, part.value AS _value FROM _json_level, LATERAL variant_explode(_value) AS part")
    once = found.groupBy("field", "type", *key).agg(F.min(at).alias("_at"))
    return once.groupBy("field", "type").agg(F.count(F.lit(1)).alias("messages"), F.min("_at").alias("first_at"), F.max("_at").alias("last_at"))
