"""Toxicity scores from a logistic regression over hashed n-grams, learned by FTRL-proximal.

Features are words, pairs of neighbours and pairs with one word between them,
hashed to 2 ** BITS places; each counts once per text. FTRL-proximal gives
every place its own learning rate and sets most weights to exactly zero, so
the model is a short list that goes to every task. Scoring is one pass over the
texts without a shuffle.

One task learns from a bounded sample of the labelled texts: all of them up to
MAX_EXAMPLES, and beyond that an even share chosen by a hash of the id.

Null and blank texts have no features and score by the intercept, the share of
toxic examples at first sight. Without any examples every score is 0.5. Labels
that are null are not learned from; an id with several labels counts for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.llm.common import bare_words, chunks, word_hashes

BITS = 22
MAX_EXAMPLES = 20_000
PASSES = 10
# alpha, beta, lambda1 and lambda2 of FTRL-proximal. At twice the number of
# passes, lambda1 keeps out features that only one or two texts have.
RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 20.0, 0.1
# Toxic texts are rare, so each counts as this many others.
TOXIC_WEIGHT = 8


def features(texts: pd.Series) -> Iterator[np.ndarray]:
    """The distinct feature places of each text."""
    shift = np.uint64(64 - BITS)
    for part in chunks(texts):
        hashes, ends = word_hashes(texts.iloc[part], bare_words)
        for words in np.split(hashes, ends[:-1]):
            pairs = [(words[:-k] * np.uint64(2 * k + 1)) ^ (words[k:] >> np.uint64(k)) for k in (1, 2) if len(words) > k]
            mixed = np.concatenate([words, *pairs]) * np.uint64(0x9E3779B97F4A7C15)
            yield np.unique(mixed >> shift).astype(np.int32)


def learn(examples: list[tuple[np.ndarray, int]], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights that are not zero. Place 2 ** BITS is the intercept, free of the penalty."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    l1 = np.full(len(z), L1)
    l1[-1] = 0
    weights = lambda z, n, l1: np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2), 0.0)
    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            places, label = examples[k]
            places = np.append(places, 1 << BITS)
            z_at, n_at = z[places], n[places]
            w = weights(z_at, n_at, l1[places])
            slope = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (TOXIC_WEIGHT if label else 1)
            z[places] = z_at + slope - (np.sqrt(n_at + slope * slope) - np.sqrt(n_at)) / RATE * w
            n[places] = n_at + slope * slope
    w = weights(z, n, l1)
    places = np.flatnonzero(w)
    return places, w[places]


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A model of ``labels`` (doc_id, toxic) from the texts of ``docs``."""
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, MAX_EXAMPLES / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "toxic": b["toxic"], "places": [x.tobytes() for x in features(b["text"])]})

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "toxic", "places"])
        found, weights = learn([(np.frombuffer(p, np.int32), t) for p, t in zip(rows["places"], rows["toxic"])])
        return pd.DataFrame({"place": found, "weight": weights})

    # the sample is at most MAX_EXAMPLES rows of two numbers
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(places, "doc_id long, toxic int, places binary")
    model = examples.groupBy().applyInPandas(train, "place long, weight double").toPandas().sort_values("place")
    return model["place"].to_numpy(np.int64), model["weight"].to_numpy(float)


def toxicity_score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros((1 << BITS) + 1, dtype=np.float32)
        weights[sent.value[0]] = sent.value[1]
        for texts in batches:
            sums = np.array([weights[p].sum() for p in features(texts)], dtype=float) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score("text")


def run_toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    A third of all ids, by their checksum, is held out from learning.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
