"""Language identification with string kernels.

Two texts are alike by the number of character n-grams (one to three long) that both
contain, however often. A few labelled texts serve as landmarks; a text is described by
its likeness to each of them (Nyström's approximation of the full kernel), and one ridge
regression per language on that description gives the scores. Texts are scored in batches,
as products of presence matrices.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchflow.sources.tables import read_table

UNDETERMINED = "und"
# The model is fitted on at most this many texts per language, none longer than this.
TEXTS_PER_LANGUAGE = 300
LONGEST_SAMPLE = 20_000
LANDMARKS_PER_LANGUAGE = 12
RIDGE = 1e-2
BATCH_ROWS = 128
# A text of which a smaller share of n-grams is familiar counts as being in none of the known
# languages. Most texts in a language left out of learning are below 0.5, others above 0.8.
LEAST_FAMILIAR = 0.6

GRAM_BITS = 18
MIX = np.uint64(0x9E3779B97F4A7C15)
LETTERS = np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool)


def grams(text: str) -> np.ndarray:
    """Hashes of all n-grams of a text, with repeats: single characters, then pairs, then triples.

    Upper and lower case are one, and so are all characters that are no letters.
    """
    one = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.dtype("<u4"))
    one = (one * LETTERS[one] + np.uint64(1)) * MIX
    two = (one[:-1] ^ one[:-1] >> np.uint64(31)) * MIX + one[1:]
    three = (two[:-1] ^ two[:-1] >> np.uint64(31)) * MIX + one[2:]
    found = np.concatenate([one, two, three]) * MIX
    return (found >> np.uint64(64 - GRAM_BITS)).astype(np.int32)


def presence(texts: list[str], known: np.ndarray) -> np.ndarray:
    """A row per text with equal weights on those of the known n-grams that it contains.

    Rows are scaled by all different n-grams of the text, so that they are shorter the more
    of these are unknown.
    """
    rows, there = np.zeros((len(texts), len(known)), np.float32), np.zeros(1 << GRAM_BITS, bool)
    for row, text in zip(rows, texts, strict=True):
        found = grams(text)
        there[found] = True
        row[:] = there[known] / np.sqrt(max(1, np.count_nonzero(there)))
        there[found] = False
    return rows


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    known: np.ndarray  # the n-grams of the landmarks
    landmarks: np.ndarray  # presence rows of the landmarks
    familiar: np.ndarray  # one column per language: which n-grams its landmarks have
    weights: np.ndarray  # one column of regression weights per language

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language a score, about 1 for the right one and 0 for others, and the share of familiar n-grams."""
        rows = presence(texts, self.known)
        return rows @ self.landmarks.T @ self.weights, rows @ self.familiar * rows.max(axis=1, keepdims=True, initial=0)


def fit(texts: Iterable[str], languages: Iterable[str]) -> LanguageModel:
    """Fit on labelled texts; the first ones of each language become landmarks."""
    texts, languages = list(texts), list(languages)
    known = sorted(set(languages))
    chosen = [i for name in known for i in [k for k, x in enumerate(languages) if x == name][:LANDMARKS_PER_LANGUAGE]]
    found = np.unique(np.concatenate([np.empty(0, np.int32), *(grams(texts[i]) for i in chosen)]))
    landmarks = presence([texts[i] for i in chosen], found)
    familiar = np.zeros((len(found), len(known)), np.float32)
    for row, i in zip(landmarks, chosen, strict=True):
        familiar[row > 0, known.index(languages[i])] = 1
    if not known:
        return LanguageModel(known, found, landmarks, familiar, np.zeros((0, 0), np.float32))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = (presence(texts, found) @ landmarks.T) @ to_features
    truth = np.array([[x == name for name in known] for x in languages], float)
    ridge = RIDGE * len(texts) / max(1, features.shape[1]) * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(features.T @ features + ridge, features.T @ truth)
    return LanguageModel(known, found, landmarks, familiar, weights.astype(np.float32))


def learn(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit on a sample of the labelled texts: bounded per language, chosen by their hashes, each text once."""
    share = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)
    rows = df.where(F.col(language).isNotNull() & F.length(text).between(1, LONGEST_SAMPLE)).select(
        F.col(text).alias("text"), F.col(language).alias("lang"), share.alias("share")
    )
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("share").alias("n")).collect()}
    limits = [F.when((F.col("lang") == name) & (F.col("share") < 2 * TEXTS_PER_LANGUAGE / n), True) for name, n in counts.items()]
    near = rows.where(F.coalesce(*limits, F.lit(False))).groupBy("lang", "share").agg(F.min("text").alias("text"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("share")) <= TEXTS_PER_LANGUAGE
    sample = near.withColumn("chosen", first).where("chosen").orderBy("share", "lang").toPandas()
    return fit(sample["text"], sample["lang"])


def predicted(model: LanguageModel, text: str = "text") -> Column:
    """``lang_pred``, ``score`` and ``familiar`` of each text; ``und``, 0 and 0 for a text that is NULL or has no letter.

    ``familiar`` is the share of the text's n-grams that the landmarks of its language have.
    """

    def batch(column: pa.Array) -> pa.Array:
        names, numbers = [], [np.zeros((0, 2))]
        for start in range(0, len(column), BATCH_ROWS):
            texts = [t or "" for t in column[start : start + BATCH_ROWS].to_pylist()]
            lettered = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts])
            found = np.stack(model.score(texts) if model.languages else np.zeros((2, len(texts), 1)), axis=2)
            best = found[:, :, 0].argmax(axis=1)
            names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            numbers.append(np.where(lettered[:, None], found[np.arange(len(texts)), best].clip(0, 1), 0))
        scores, familiar = np.concatenate(numbers).astype(float).T
        columns = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores), "familiar": pa.array(familiar)}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return F.arrow_udf(batch, "lang_pred string, score double, familiar double")(F.col(text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in four is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predicted(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
