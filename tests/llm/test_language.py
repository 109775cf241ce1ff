"""Language identification: held-out accuracy and texts without a language."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from branchflow.llm import language

# Word lists for made-up sentences.
WORDS = {"en": "the and that with from which there would about could", "de": "der und nicht mit sich auch werden einem über nach", "fr": "les des est dans pour une qui avec être même"}


def sentences(seed: int, per_language: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(" ".join(rng.choices(words.split(), k=12)), name) for name, words in WORDS.items() for _ in range(per_language)]


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    test = F.col("doc_id") % 4 == 0
    model = language.learn(docs.where(~test))
    found = docs.where(test).select("lang", language.predicted(model).alias("p"))
    right, total = found.agg(F.avg((F.col("p.lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.98


def test_likeness_is_the_share_of_common_grams():
    a, b = "abab c", "abc d"
    texts, names = zip(*sentences(1, 5), (a, "x"), (b, "y"), strict=True)
    model = language.fit(texts, names)
    rows = language.presence([a, b], model.known)
    grams = lambda t: {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)}
    assert abs(rows[0] @ rows[1] - len(grams(a) & grams(b)) / (len(grams(a)) * len(grams(b))) ** 0.5) < 1e-6


def test_unknown_ngrams_lower_the_likeness():
    model = language.fit(*zip(*sentences(2, 40), strict=True))
    scores, shares = model.score(["the and that with from", "the and that xqzj vvkk", "xqzj vvkk wwyq jjxx"])
    assert scores[0].max() > scores[1].max() > 3 * scores[2].max()
    assert shares[0].max() > 0.9 > shares[1].max() > 0.3 > shares[2].max()


def test_most_documents_of_an_unknown_language_are_told_apart(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang IS NOT NULL")
    for name in [r.lang for r in docs.select("lang").distinct().collect()]:
        model = language.learn(docs.where(F.col("lang") != name))
        stays = (language.predicted(model)["familiar"] >= language.LEAST_FAMILIAR).cast("int")
        shares = {r.unknown: r.stays for r in docs.groupBy((F.col("lang") == name).alias("unknown")).agg(F.avg(stays).alias("stays")).collect()}
        assert shares[True] < 0.2 and shares[False] > 0.98


def test_copies_enter_the_sample_once(spark, monkeypatch):
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 30)
    seen = []
    monkeypatch.setattr(language, "fit", lambda texts, languages: seen.extend(zip(languages, texts, strict=True)))
    rows = sentences(5, 50) + [("the same text again and again", "en")] * 3_000
    language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert len(seen) == len(set(seen)) == 90


def test_odd_texts_and_tables(spark):
    model = language.fit(*zip(*sentences(2, 40), strict=True))
    texts = [None, "", "123 !? _ ²½③", "ß", "Δ", "THE AND " * 50_000, "der und nicht"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(language.predicted(model)).collect()]
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and [r.score for r in got[:3]] == [0.0] * 3
    assert {r.lang_pred for r in got[3:]} <= set(WORDS) and [r.lang_pred for r in got[5:]] == ["en", "de"]
    assert all(0 <= r.score <= 1 for r in got)
    unlabelled = spark.createDataFrame([("text", None)], "text string, lang string")
    assert unlabelled.select(language.predicted(language.learn(unlabelled)).alias("p")).first().p.lang_pred == "und"
