"""Decoding and encoding of message and file records with built-in column expressions.

Positional records are split with SQL ``split`` (limit -1, so trailing empty
fields are kept) on an escaped literal separator; neither form knows quoting.
Fields are read with ``get``, which gives NULL past the end instead of failing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names of the record layouts, in wire order.
CASH_PLAN_FIELDS = [
    "id", "machine_no", "term_payment_day", "currency", "branch_no",
    "teller_id", "oper_time", "cash_num", "face_value",
]
ORG_LEVEL_FIELDS = [
    "prov_bank_code", "prov_bank_name", "snd_branch_id", "snd_branch_name", "adm_branch_id",
    "adm_branch_name", "branch_id", "branch_name", "day",
]
BSMS_TRANS_FIELDS = [
    "IncFlg", "ModifiedDate", "ProvBankCode", "TransactionJournalID", "TransactionNo", "TellerID", "BranchID",
    "TransactionGroupID", "TransactionGroupName", "ModifiedTime", "ProductNoForOcrm", "Currency",
    "TranMarketRelationID", "ServiceID", "OutAmount", "OutCurrency", "ProductSubType", "flag1", "flag2", "flag3",
    "flag4", "flag5", "EntryTransactionNo", "ISCALL", "TICKETNUMBER", "TAKETYPE", "CUSTTYPE", "CUSTLVL",
    "TRANTOPID", "TRANTYPEID", "ARRIVETIME", "BOOKWAY", "WINID", "ISARRIVE", "TOWINID", "Appraisal",
    "UnsatisfactoryCode", "TRANKIND", "Day",
]
FACE_RECG_LOG_FIELDS = [
    "IncreaseFlag", "Date", "LogDate", "LogTime", "ProvBranchNoEHR", "SupBranchNum", "BranchNo", "BranchName",
    "MachineId", "ScenarioNo", "Trandesc", "CustomerName", "IdentityType", "IdentityNo", "CustomerNo",
    "ImageType", "ImageId", "ImageDesc", "FaceRgResult", "ErrorMessage", "FaceRecgID", "ScenarioInstanceId",
    "TaskType", "DealerId", "PadResult", "DBServerId", "Aliveness1", "Aliveness1Result", "Aliveness2",
    "Aliveness2Result", "TaskId", "Day",
]
TRANSACTION_LOG_FIELDS = [
    "IncreaseFlag", "Date", "TransactionLogId", "ProvBranchNoEHR", "SupBranchNum", "BranchNo", "MachineId",
    "StartTime", "ScenarioNo", "ScenarioName", "ScenarioInstanceId", "BusinessTypeNo", "BusinessTypeName",
    "UUID", "CustomerNo", "CustomerName", "IdentityType", "IdentityNo", "CardNum", "Amount", "statusId",
    "TransactionMessage", "ImageId", "AgreementId", "ErrorMessage", "LogTime", "LogDate", "DBServerId",
    "DBType", "Day",
]

# Fixed schema of the JSON cash-plan messages.
CASH_PLAN_JSON_SCHEMA = (
    "machineNo string, termPaymentDay string, currency string, branchNo string, tellerID string, "
    "operTime string, cashNum int, faceValue int"
)

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def text_of(c: str | Column) -> Column:
    """Binary as UTF-8 text; invalid bytes become U+FFFD, NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def split_fields(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping trailing empty fields."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, re.escape(sep), -1)


def field(parts: Column, i: int) -> Column:
    """0-based field of a split record, NULL when the record is shorter."""
    return F.get(parts, i)


def decode_envelope(df: DataFrame) -> DataFrame:
    """Message key and value as text next to the message metadata."""
    return df.select(
        text_of("key").alias("key_text"),
        text_of("value").alias("value_text"),
        "topic", "partition", "offset", "timestamp", "timestampType",
    )


def with_fields(df: DataFrame, col: str, names: Sequence[str], sep: str, trim: bool = False,
                parts: str = "_parts") -> DataFrame:
    """Add one column per positional field (NULL where the record is short) and the split array."""
    split = df.withColumn(parts, split_fields(col, sep))
    cols = [field(F.col(parts), i) for i in range(len(names))]
    if trim:
        cols = [F.trim(c) for c in cols]
    return split.select("*", *[c.alias(n) for c, n in zip(cols, names)])


def decode_delimited(df: DataFrame, col: str, names: Sequence[str], sep: str, trim: bool = False
                     ) -> tuple[DataFrame, DataFrame]:
    """Split records into named fields: (accepted, rejected).

    A record needs at least ``len(names)`` fields; extra fields are ignored.
    Rejected rows keep their original columns for quarantine.
    """
    split = with_fields(df, col, names, sep, trim)
    complete = F.size("_parts") >= F.lit(len(names))
    accepted = split.where(complete).drop("_parts")
    rejected = split.where(~complete).select(*df.columns)
    return accepted, rejected


def decode_lenient(df: DataFrame, col: str, names: Sequence[str], sep: str) -> DataFrame:
    """Split records into named fields; missing fields become NULL, nothing is rejected."""
    return with_fields(df, col, names, sep).drop("_parts")


def decode_json(df: DataFrame, col: str, schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse JSON text with a fixed schema and flatten it.

    Invalid JSON gives NULL in every field; a field of the wrong type is NULL
    alone; member names match case-sensitively.
    """
    return df.select(*keep, F.from_json(F.col(col), schema).alias("_json")).select(*keep, "_json.*")


def extract_json(df: DataFrame, col: str, paths: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Extract JSON members as text without a schema (NULL when missing or invalid)."""
    return df.select(*keep, *[F.get_json_object(F.col(col), p).alias(name) for name, p in paths.items()])


def encode_delimited(cols: Sequence[str | Column], sep: str, name: str = "payload") -> Column:
    """Fields joined by ``sep``; NULL becomes an empty field so positions never shift."""
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit("")) for f in fields]).alias(name)


def encode_json(cols: Sequence[str], name: str = "payload") -> Column:
    """Row as a JSON object (NULL members omitted)."""
    return F.to_json(F.struct(*cols)).alias(name)
