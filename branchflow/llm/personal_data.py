"""Finding and masking personal data with regular expressions, checksums and context words.

A pattern proposes spans, a validator (digit counts, Luhn, remainder modulo 97) confirms
them, and words shortly before a span raise its score. Everything is an expression on the
text column, so the search runs inside Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.llm.common import bind
from branchflow.sources.tables import read_table

CONTEXT_CHARS = 40
THRESHOLD = 0.6
CONTEXT_BONUS = 0.3
# Matches, or characters of a text, that are handled together.
CHUNK = 400


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _any(value: Column) -> Column:
    return F.lit(True)


def _address_parts(value: Column) -> Column:
    """Each of the four numbers is at most 255, whatever zeros lead it."""
    plain = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return F.forall(plain, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))


def luhn(digits: Column) -> Column:
    """Luhn's check: from the right, every second digit counts double, less 9 if that is over 9."""
    n = F.length(digits)
    digit = lambda i: F.ascii(F.substr(digits, n - i, F.lit(1))) - 48
    value = lambda i: F.when(i % 2 == 0, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _card(value: Column) -> Column:
    return bind(_digits(value), lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _iban(value: Column) -> Column:
    """The first four characters moved to the end and letters read as 10 to 35 give 1 modulo 97."""

    def remainder(code: Column) -> Column:
        def step(rest: Column, i: Column) -> Column:
            char = F.ascii(F.substr(code, i, F.lit(1)))
            return F.when(char < 65, rest * 10 + char - 48).otherwise(rest * 100 + char - 55) % 97

        return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), step) == 1

    plain = F.replace(value, F.lit(" "), F.lit(""))
    return bind(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), remainder)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how spans are proposed, confirmed and scored.

    Quantifiers in the patterns are possessive and starts inside a longer run are skipped;
    both leave the matches as they are and keep the search linear on very long runs.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: Sequence[str] = ()


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _any, 0.9, ("mail", "contact", "write")),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, 0.7, ("ip", "server", "host", "address")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.7, ("card", "visa", "credit", "payment")),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.7, ("phone", "tel", "call", "mobile")),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban, 0.8, ("iban", "account", "konto")),
    Kind("local_phone", r"(?<![0-9+])0[0-9][\x20()/0-9-]{5,14}[0-9](?![0-9])", _phone, 0.4, ("phone", "tel", "call", "mobile", "fax")),
)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, what its predecessors combine to, starting from 0.

    Every step of a fold copies the results so far, so values are folded in chunks, whose own
    results are folded in turn.
    """

    def fold(part: Column) -> Column:
        step = lambda state, value: F.struct(combine(state["now"], value).alias("now"), F.concat(state["before"], F.array(state["now"])).alias("before"))
        return F.reduce(part, F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("before")), step)

    def joined(chunks: Column) -> Column:
        starts = fold(F.transform(chunks, lambda chunk: chunk["now"]))["before"]
        return F.flatten(F.zip_with(chunks, starts, lambda chunk, start: F.transform(chunk["before"], lambda value: combine(start, value))))

    places = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(CHUNK))
    return bind(F.transform(places, lambda place: fold(F.slice(values, place, F.lit(CHUNK)))), joined)


def _spans_of(kind: Kind, number: int, text: Column) -> Column:
    """Spans of one kind: the text between matches gives their positions and their context."""
    proposed = "array<struct<start:int,end:int,value:string,before:string>>"

    def locate(matches: Column) -> Column:
        def span(pair: Column, at: Column) -> Column:
            start = at + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            return F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"))

        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
        pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        sizes = lambda pairs: F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["value"]))
        found = bind(pairs, lambda pairs: F.zip_with(pairs, running(sizes(pairs), lambda total, size: total + size), span))
        return F.when(F.size(matches) == 0, F.array().cast(proposed)).otherwise(found)

    near = F.lit(rf"(?i)\b(?:{'|'.join(kind.context) or '(?!)'})")
    scored = F.transform(
        F.filter(bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), locate), lambda s: kind.valid(s["value"])),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("number"), s["end"].alias("end"), F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(F.regexp(s["before"], near), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        ),
    )
    return F.filter(scored, lambda s: s["score"] >= THRESHOLD)


def personal_spans(text: Column, kinds: Sequence[Kind] = KINDS) -> Column:
    """All spans of a text as an array of (start, number, end, kind, score), by start and then kind.

    Positions are code points, the end exclusive. Spans of one kind never overlap, those of
    different kinds may. A NULL or empty text has none.
    """
    body = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*(_spans_of(kind, i, body) for i, kind in enumerate(kinds))))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by ``<kind>``; overlapping spans share the first one's mark."""

    def cut(chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            near = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
            return F.substr(F.array_join(near, ""), start - first * CHUNK + 1, end - start)

        def piece(s: Column, done: Column) -> Column:
            return F.when(s["start"] >= done, F.concat(between(done, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        pieces = F.zip_with(spans, running(F.transform(spans, lambda s: s["end"]), F.greatest), piece)
        return F.concat(F.array_join(pieces, ""), between(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), cut))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four basic kinds, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    basic = KINDS[:4]
    # The lambda takes the span only: Spark would pass the span's position as a second argument.
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind.name)).cast("long")
    return docs.select("doc_id", personal_spans(F.col("text")).alias("found")).select(
        "doc_id", *[count(kind).alias(f"n_{kind.name}") for kind in basic],
        F.sha2(written(F.filter("found", lambda s: s["number"] < len(basic))).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
