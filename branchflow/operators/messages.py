"""Jobs over message envelopes: decoding, auditing, de-duplication, lateness and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchflow.functions.records import (
    CASH_PLAN_FIELDS,
    decode_delimited,
    field,
    split_fields,
    text_of,
)
from branchflow.functions.text import parse_time, present, whole_number
from branchflow.operators.positions import prefix_sums
from branchflow.operators.relational import join_keys

FACE_PREFIX = "facerecglog"
TRANSACTION_PREFIX = "transactionlog"


def cash_plan_records(envelopes: DataFrame, trim: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cash-plan messages split on ',' into the nine named fields: (accepted, rejected)."""
    rows = envelopes.where(F.col("topic") == "cash_plan").select(
        "partition", "offset", "timestamp", text_of("value").alias("value_text")
    )
    accepted, rejected = decode_delimited(rows, "value_text", CASH_PLAN_FIELDS, ",", trim)
    return accepted.drop("value_text"), rejected


def record_type(key_text: Column) -> Column:
    """'face', 'transaction' or 'other' from a scenario message key prefix (case-sensitive)."""
    return (
        F.when(key_text.startswith(FACE_PREFIX), "face")
        .when(key_text.startswith(TRANSACTION_PREFIX), "transaction")
        .otherwise("other")
    )


def split_by_key(envelopes: DataFrame, topic: str = "scenario_log") -> DataFrame:
    """Scenario messages labelled by record type, with their field count."""
    return envelopes.where(F.col("topic") == F.lit(topic)).select(
        "partition",
        "offset",
        record_type(text_of("key")).alias("record_type"),
        F.size(split_fields(text_of("value"), "|")).alias("fields"),
    )


def offset_audit(batch: DataFrame) -> DataFrame:
    """Per topic partition: half-open offset range and record count of a batch."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def drop_redeliveries(envelopes: DataFrame) -> DataFrame:
    """One row per message identity (topic, key, value, timestamp): the earliest delivery.

    A producer retry re-sends the same message at a later offset; a whole-row
    repeat is the same delivery twice. Both collapse to the row with the
    smallest (partition, offset), chosen by a partial aggregation.
    """
    identity = ["topic", "key", "value", "timestamp"]
    first = F.min_by(F.struct("partition", "offset", "timestampType"), F.struct("partition", "offset"))
    return envelopes.groupBy(*identity).agg(first.alias("_first")).select(
        "key", "value", "topic", "_first.partition", "_first.offset", "timestamp", "_first.timestampType"
    )


def late_messages(envelopes: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Messages older than the watermark formed by earlier offsets of their partition.

    The running maximum of timestamps over offsets is computed with range-sliced
    prefix maxima, so one busy topic partition is spread over many tasks.
    """
    deliveries = envelopes.select("topic", "partition", "offset", "timestamp").dropDuplicates(
        ["topic", "partition", "offset"]
    )
    micros = F.unix_micros(F.col("timestamp"))
    seen = prefix_sums(
        deliveries.withColumn("_t", micros),
        ["topic", "partition"],
        [F.col("offset").asc()],
        {"_max_before": F.col("_t")},
        kinds={"_max_before": "max"},
    )
    lag = F.col("_max_before") - F.col("_t")
    return seen.where(lag > F.lit(delay_seconds * 1_000_000)).select(
        "topic", "partition", "offset", "timestamp", F.floor(lag / 1000).cast("bigint").alias("lateness_ms")
    )


def cash_amounts(plans: DataFrame) -> DataFrame:
    """Amount columns from named formulas that build on one another.

    amount = cash_num * face_value; bundles = amount div 100 (toward zero);
    rest = amount % 100; big = 1 above 100000. NULL operands give NULL.
    """
    derived = plans.withColumn("cash_num", whole_number("cash_num")).withColumn(
        "face_value", whole_number("face_value")
    )
    formulas = {
        "amount": "CAST(cash_num AS BIGINT) * face_value",
        "bundles": "amount div 100",
        "rest": "amount % 100",
        "big": "CASE WHEN amount IS NULL THEN NULL WHEN amount > 100000 THEN 1 ELSE 0 END",
    }
    for name, formula in formulas.items():
        derived = derived.withColumn(name, F.expr(formula))
    return derived


def minute_totals(plans: DataFrame) -> DataFrame:
    """Cash amount per branch and currency in one-minute tumbling windows of message time.

    Works on a stream as well: add a watermark on ``timestamp`` first.
    """
    amounts = cash_amounts(plans).where(F.col("cash_num").isNotNull() & F.col("face_value").isNotNull())
    return amounts.groupBy(F.window("timestamp", "1 minute"), "branch_no", "currency").agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount")
    ).select(F.col("window.start").alias("window_start"), "branch_no", "currency", "records", "amount")


def near_in_time(plans: DataFrame, journal: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of cash plans and journal rows at the same branch at most ``seconds`` apart.

    A band join done as an equi-join: both sides get a time bucket of width
    ``seconds``; each cash plan is copied into its own and the two neighbouring
    buckets, so every pair within the band meets on (branch, bucket) exactly
    once, and the band condition filters the rest.
    """
    width = F.lit(seconds)
    p = plans.select(
        "partition", "offset", F.col("branch_no").alias("_branch"),
        F.unix_seconds(parse_time("oper_time")).alias("_p_at"),
    ).where(F.col("_p_at").isNotNull())
    p = p.withColumn("_bucket", F.explode(F.array(*[F.floor(F.col("_p_at") / width) + d for d in (-1, 0, 1)])))
    j = journal.select(
        "journal_id", "branch_id", F.unix_seconds(parse_time("modified_time")).alias("_j_at")
    ).where(F.col("_j_at").isNotNull()).withColumn("_bucket", F.floor(F.col("_j_at") / width))
    pairs = p.join(j, (p["_branch"] == j["branch_id"]) & (p["_bucket"] == j["_bucket"]))
    return pairs.where(F.abs(F.col("_j_at") - F.col("_p_at")) <= width).select(
        "partition", "offset", "journal_id", "branch_id", (F.col("_j_at") - F.col("_p_at")).alias("gap_s")
    )


def written_date(c: str | Column) -> Column:
    """The calendar date as written at the start of a well-formed time text, else NULL."""
    trimmed = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(parse_time(trimmed).isNotNull(), F.to_date(F.substring(trimmed, 1, 10)))


def plan_vs_journal(plans: DataFrame, journal_entries: DataFrame) -> DataFrame:
    """Daily cash-plan amount per branch and currency next to the journal's amount.

    ``plans`` are decoded cash-plan records (redeliveries already removed);
    a plan counts on its payment day with amount cash_num * face_value.
    ``journal_entries`` hold one current row per entry; an entry counts on the
    date written in its modified time, or on its landing day when that time is
    malformed. Rows without a day, branch or amount are left out; a missing
    currency is kept as its own (NULL) group. Both sides
    are aggregated before the full outer join, so the shuffle carries one row
    per (day, branch, currency) and side, whatever the skew of the branches.
    difference = plan amount - journal amount, a missing side counting as 0.
    """
    keys = ["day", "branch_id", "currency"]
    planned = cash_amounts(plans).select(
        F.try_to_date(F.trim("term_payment_day"), "yyyy-MM-dd").alias("day"),
        F.trim("branch_no").alias("branch_id"),
        F.upper(F.trim("currency")).alias("currency"),
        "amount",
    ).where(F.col("day").isNotNull() & present("branch_id") & F.col("amount").isNotNull())
    plan_side = planned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plan_records"), F.sum("amount").alias("plan_amount")
    )
    booked = journal_entries.select(
        F.coalesce(written_date("modified_time"), F.try_to_date("day", "yyyyMMdd")).alias("day"),
        F.trim("branch_id").alias("branch_id"),
        F.upper(F.trim("currency")).alias("currency"),
        F.col("out_amount").try_cast("decimal(18,2)").alias("amount"),
    ).where(F.col("day").isNotNull() & present("branch_id") & F.col("amount").isNotNull())
    journal_side = booked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("journal_rows"), F.sum("amount").alias("journal_amount")
    )
    both = join_keys(plan_side, journal_side, keys, how="full")
    return both.select(
        *keys,
        F.coalesce("plan_records", F.lit(0)).alias("plan_records"),
        F.coalesce("plan_amount", F.lit(0)).alias("plan_amount"),
        F.coalesce("journal_rows", F.lit(0)).alias("journal_rows"),
        F.coalesce("journal_amount", F.lit(0)).cast("decimal(28,2)").alias("journal_amount"),
        (F.coalesce("plan_amount", F.lit(0)) - F.coalesce("journal_amount", F.lit(0)))
        .cast("decimal(29,2)").alias("difference"),
    )


def face_customers(envelopes: DataFrame) -> DataFrame:
    """The trimmed customer number of every face check that names one, with the message's place and time."""
    faces = envelopes.where(F.col("topic") == "scenario_log").select(
        "partition", "offset", "timestamp", text_of("key").alias("_key"), split_fields(text_of("value"), "|").alias("_parts")
    ).where(F.col("_key").startswith(FACE_PREFIX) & (F.size("_parts") >= 32))
    return faces.select(
        F.trim(field(F.col("_parts"), 14)).alias("customer_no"), "partition", "offset", "timestamp"
    ).where(F.col("customer_no") != "")


def channel_sets(journal: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Customers seen at counters, in face checks, or both."""
    counter = journal.where(present("customer_no")).select(F.trim("customer_no").alias("customer_no")).distinct()
    face = face_customers(envelopes).select("customer_no").distinct()
    both = join_keys(
        counter.withColumn("_counter", F.lit(True)), face.withColumn("_face", F.lit(True)),
        ["customer_no"], how="full", null_safe=False,
    )
    return both.select(
        "customer_no",
        F.when(F.col("_counter") & F.col("_face"), "both")
        .when(F.col("_counter"), "counter_only")
        .otherwise("face_only")
        .alias("set"),
    )
