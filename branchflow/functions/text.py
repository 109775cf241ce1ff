"""Column expressions that read the journal's raw text fields safely.

Every expression here is a built-in Spark expression (no Python per row), and
none of them can fail a job on dirty input: malformed values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted transaction time text: 'yyyy-MM-dd HH:mm:ss' with an optional fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
AMOUNT_TYPE = "decimal(18,2)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Trimmed text as a timestamp in whole seconds, NULL when it does not parse.

    Slash dates, '0000-00-00 00:00:00', blanks and NULL all give NULL; a
    fractional part is dropped rather than rounded.
    """
    trimmed = F.trim(col_of(c))
    return F.when(
        trimmed.rlike(TIME_TEXT_PATTERN),
        F.try_to_timestamp(F.substring(trimmed, 1, 19), F.lit(TIME_FORMAT)),
    )


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(col_of(ts))


def day_key(c: str | Column) -> Column:
    """First eight characters of the trimmed text with every '-' removed."""
    return F.substring(F.translate(F.trim(col_of(c)), "-", ""), 1, 8)


def elapsed_minutes(first: str | Column, last: str | Column) -> Column:
    """Whole seconds between two timestamps divided by 60, rounded up."""
    seconds = epoch_seconds(last) - epoch_seconds(first)
    return F.ceil(seconds / F.lit(60)).cast("bigint")


def amount(c: str | Column) -> Column:
    """Decimal amount, NULL for NULL, empty or non-numeric text."""
    return col_of(c).try_cast(AMOUNT_TYPE)


def whole_number(c: str | Column) -> Column:
    """Trimmed text as an int when it is a whole number, else NULL."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast("int"))


def present(c: str | Column) -> Column:
    """True when the text is not NULL and not blank after trimming."""
    return F.coalesce(F.trim(col_of(c)) != F.lit(""), F.lit(False))
