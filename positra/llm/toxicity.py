"""Scores documents for toxicity with one Kneser-Ney word model for toxic and one for ordinary text.

A word's probability in a class rests on the number of different words it follows there (its
continuation count), so copies of a text count once. Both classes back off to the
continuation counts of all labelled text: a rare word is nearly as likely in either and
says little. A document is judged by the difference of its log-likelihoods over its
``TELLING`` most telling words, divided by their number. A mean over all words would hide
three insults in a long text. A logistic curve, fitted on labelled documents that the
models haven't seen, turns the difference into a score from 0 to 1; it passes ``CUTOFF``
where toxic and ordinary ones are best told apart.

The counts come from all labelled rows that are given, and every word counts. The ``max_words`` most
common words are looked up in memory; the rarer ones of each document are joined with the stored table.

Defined results: null and empty texts have no telling words and get the lowest score;
without labelled rows of both classes every score is 0; repeated rows get equal scores;
other columns are kept, those named like a result are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from positra.llm.line_dedup import document_key
from positra.llm.storage import broadcast_if_small, stored

TELLING = 3
DISCOUNT = 0.75
MAX_WORDS = 200_000
TEXTS_AT_ONCE = 256
CALIBRATION_ROWS = 20_000
CUTOFF = 0.7
_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def word_contexts(labelled: DataFrame) -> DataFrame:
    """(toxic, word, before): the words of each class with a number that stands for the word
    before. Texts are taken ``TEXTS_AT_ONCE`` at a time, and what these repeat comes out once."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                for toxic, rows in batch.iloc[start : start + TEXTS_AT_ONCE].groupby("toxic"):
                    pairs = set()
                    for found in map(words, rows["text"]):
                        pairs.update(zip(["", *found], found))
                    before = [xxhash.xxh64_intdigest(b) - 2**63 for b, _ in pairs]
                    yield pd.DataFrame({"toxic": toxic, "word": [w for _, w in pairs], "before": before})

    return labelled.select("toxic", "text").mapInPandas(contexts, "toxic int, word string, before long")


def evidence(labelled: DataFrame) -> DataFrame | None:
    """(word, both, ratio) for every word: its continuation count, and how much likelier it is in toxic text, as a
    log ratio above that of an unknown word. ``labelled`` has text and toxic (0 or 1); None without both classes."""
    pairs = word_contexts(labelled).groupBy("word", "before").agg(F.max("toxic").alias("bad"), F.max(1 - F.col("toxic")).alias("fine"))
    counts = stored(
        pairs.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"), F.count("*").alias("both")),
        "words",
    )
    total = counts.agg(
        *[F.sum(c).alias(c) for c in ("bad", "fine", "both")],
        *[F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_types") for c in ("bad", "fine")],
    ).first()
    if not total["bad"] or not total["fine"]:
        return None
    shared = F.col("both") / F.lit(total["both"])

    def likelihood(kind: str) -> Column:
        backed_off = DISCOUNT * total[f"{kind}_types"] / total[kind]
        return F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.lit(total[kind]) + F.lit(backed_off) * shared

    unknown = np.log(total["bad_types"] / total["bad"]) - np.log(total["fine_types"] / total["fine"])
    ratio = F.log(likelihood("bad")) - F.log(likelihood("fine")) - F.lit(float(unknown))
    return stored(counts.select("word", "both", ratio.alias("ratio")), "ratios")


def differences(docs: DataFrame, ratios: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """(doc, value) for each different document: the difference of its log-likelihoods over its most
    telling words, for each of them."""
    common = ratios.orderBy(F.desc("both"), "word").limit(max_words)
    shared = docs.sparkSession.sparkContext.broadcast({r["word"]: r["ratio"] for r in common.toLocalIterator()})

    @F.pandas_udf("struct<best: array<double>, rare: array<string>>")
    def looked_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known, rows = shared.value, []
            for found in map(set, map(words, texts)):
                best = sorted((x for w in found & known.keys() if (x := known[w]) > 0), reverse=True)[:TELLING]
                rows.append((best, [w for w in found if w not in known]))
            yield pd.DataFrame(rows, columns=["best", "rare"])

    found = stored(docs.select(document_key().alias("doc"), looked_up("text").alias("f")).select("doc", "f.*"), "found")
    rare = found.select("doc", F.explode("rare").alias("word")).join(ratios.filter("ratio > 0").select("word", "ratio"), "word")
    rare = rare.groupBy("doc").agg(F.collect_set(F.struct("ratio", "word")).alias("more"))
    every = F.concat("best", F.coalesce(F.col("more.ratio"), F.array().cast("array<double>")))
    top = F.slice(F.sort_array(every, asc=False), 1, TELLING)
    value = F.aggregate(top, F.lit(0.0), lambda a, x: a + x) / TELLING
    return stored(found.join(rare, "doc", "left").select("doc", value.alias("value")).distinct(), "values")


def fitted_curve(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve: the slope from a regression (Newton's method with
    a small penalty), the offset so that it passes CUTOFF at the value with the best F1."""
    x = np.stack([values, np.ones(len(values))], axis=1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (toxic - p) - 1e-2 * b)
        b += np.clip(step, -2, 2)
    order = np.argsort(-values, kind="stable")
    found = np.cumsum(toxic[order])
    f1 = 2 * found / (np.arange(1, len(values) + 1) + toxic.sum())
    ranked = np.append(values[order], values.min() - 1)
    f1[ranked[:-1] == ranked[1:]] = 0  # equal values lie on the same side
    best = int(f1.argmax())
    slope = max(float(b[0]), 1.0)
    return slope, float(np.log(CUTOFF / (1 - CUTOFF)) - slope * (ranked[best] + ranked[best + 1]) / 2)


def scored(docs: DataFrame, labels: DataFrame, max_words: int = MAX_WORDS, calibration_rows: int = CALIBRATION_ROWS) -> DataFrame:
    """``docs`` plus ``score`` and ``predicted``. Learns only from ``labels`` (doc_id, toxic): the
    models from two thirds of them, the curve from at most ``calibration_rows`` of the rest."""
    names = ("score", "predicted")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names])
    labelled = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = docs.select("doc_id", "text").join(broadcast_if_small(labelled), "doc_id")
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    ratios = evidence(known.filter(third != 0))
    rows = None
    if ratios is not None:
        values = differences(docs, ratios, max_words)
        held = values.select("doc.*", "value").join(broadcast_if_small(labelled.filter(third == 0)), "doc_id")
        held = held.orderBy(F.xxhash64("doc_id", F.lit(1)), "text_hash").limit(calibration_rows)
        rows = held.select("toxic", "value").toPandas()
    if rows is None or rows["toxic"].nunique() < 2:
        return kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    slope, offset = fitted_curve(rows["value"].to_numpy(), rows["toxic"].to_numpy())
    at = F.greatest(F.least(F.col("value") * slope + offset, F.lit(30.0)), F.lit(-30.0))
    judged = kept.withColumn("_doc", document_key()).join(
        values.select(F.col("doc").alias("_doc"), (1 / (1 + F.exp(-at))).alias("score")).hint("shuffle_hash"), "_doc", "left"
    )
    return judged.drop("_doc").withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document. A third of the ids is held out: their labels are never used."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    return scored(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
