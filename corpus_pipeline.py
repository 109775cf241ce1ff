"""From landed documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents for the next one,
with the columns of the table they came in; the last one returns token ids. ``run`` writes
what every stage returns to the session's shared folder, so a lost executor never sets a
later stage back to the beginning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchflow.llm import language, mixing, personal_data, pieces, simhash
from branchflow.llm.common import stored, word_count
from branchflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told; the others go. Sets ``lang`` where it was missing."""
    model = language.learn(docs)
    found = docs.withColumn("_found", language.predicted(model))
    told = (F.col("_found.lang_pred") != language.UNDETERMINED) & (F.col("_found.familiar") >= language.LEAST_FAMILIAR)
    return found.where(told).withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one row: that with the smallest id, or any id rather than none.

    Ids may repeat or be missing, so rows are told apart by a number that is written with
    them. Among rows with one id, a hash of their content decides.
    """
    content = F.xxhash64(*[field.name for field in docs.schema if "map<" not in field.dataType.simpleString()])  # maps have no hash
    rows = stored(docs.withColumn("_content", content).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_content", "_row")
    groups = simhash.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id", "_content"), "_row")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(stored(first, "first-of-groups").hint("merge"), "_row", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    text = personal_data.masked(F.col("text"), F.col("_spans"))
    masked = docs.withColumn("_spans", personal_data.personal_spans(F.col("text"))).withColumn("text", text)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix uses them, from not at all to twice."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mixing.mix(docs, mixing.mix_thresholds(sized))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with its source and language."""
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.with_pieces(docs, model, columns=["doc_id", "source", "lang"])


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("personal-data", without_personal_data),
    ("mix", mixed_sources),
    ("pieces", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the landed documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
