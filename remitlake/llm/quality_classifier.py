"""A quality classifier learnt from trusted good documents and unlabelled ones.

Nobody has to collect bad examples: positive-unlabelled learning takes the unlabelled web
text as the mixture it is, of which an estimated share (the class prior) is good. The fit
minimises the non-negative unbiased risk

    prior * risk(positives as good) + max(0, risk(unlabelled as bad) - prior * risk(positives as bad))

for a linear model over figures of the whole text: shares of single bytes, symbols,
repeated lines and repeated word sequences, length. The fit uses a random sample of about
FIT_ROWS documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.perplexity import measure
from remitlake.llm.text_arrays import as_texts, find_words, sliced
from remitlake.sources.tables import read_table

FIT_ROWS = 40_000
FIT_STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3


class Classifier(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def text_features(column: pa.Array) -> np.ndarray:
    """One row of figures per text; a null text counts as empty."""
    texts = as_texts(column)
    n, size = len(column), np.maximum(np.diff(texts.offsets), 1)[:, None]
    text_of = np.repeat(np.arange(n), np.diff(texts.offsets))
    plain = np.minimum(texts.data, 128).astype(np.int64)
    shares = np.bincount(text_of * 129 + plain, minlength=129 * n).reshape(n, 129) / size
    found = measure(texts, find_words(texts))
    words = np.maximum(found["n_words"], 1)
    lines = 1 + np.round(shares[:, 10] * size[:, 0])
    more = [np.log1p(found["n_words"]), found["word_chars"] / words, found["n_symbols"] / words,
            found["n_dup_lines"] / lines, found["n_repeat_words"] / words, np.log1p(found["n_words"] / lines)]
    return np.column_stack([np.sqrt(shares), *more])


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> Classifier:
    """Minimise the non-negative unbiased risk with the sigmoid loss by Adam."""
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, mixed = (np.clip((x - centre) / scale, -8, 8) for x in (positives, unlabelled))
    good, mixed = (np.column_stack([x, np.ones(len(x))]) for x in (good, mixed))
    weights = np.zeros(good.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, FIT_STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, mixed))
        # the loss of calling x good is 1 - p(x), that of calling it bad is p(x)
        rise_p, rise_u = good.T @ (p * (1 - p)) / len(p), mixed.T @ (u * (1 - u)) / len(u)
        negative_risk = u.mean() - prior * p.mean()
        slope = -prior * rise_p + (rise_u - prior * rise_p if negative_risk > 0 else prior * rise_p - rise_u)
        slope[:-1] += WEIGHT_DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Classifier(centre, scale, weights[:-1], float(weights[-1]))


def _features_of(docs: DataFrame) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))],
                names=["doc_id", "features"])

    return docs.mapInArrow(compute, "doc_id bigint, features array<double>")


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Fit on documents labelled good and unlabelled ones; None without either kind.

    The prior is the share of good rows among all labels outside the held-out third.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    learnt = known.where(~is_held_out(F.col("doc_id")))
    counts = learnt.agg(F.count(F.lit(1)).alias("n"), F.sum("quality").alias("good")).first()
    if not counts.n or not counts.good:
        return None
    share = min(1.0, FIT_ROWS / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (_features_of(drawn).join(known, "doc_id", "left")
            .where(F.col("quality").isNull() | (F.col("quality") == 1) & ~is_held_out(F.col("doc_id")))
            .select("features", F.col("quality").isNotNull().alias("good")).toArrow())
    if not rows.num_rows:
        return None
    features = np.array(rows.column("features").combine_chunks().flatten()).reshape(rows.num_rows, -1)
    good = rows.column("good").to_numpy()
    if not good.any() or good.all():
        return None
    return fit(features[good], features[~good], float(np.clip(counts.good / counts.n, 0.01, 0.99)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: better text) and predicted for every document.

    A null text is scored as an empty one. Equal texts have equal scores; repeated rows
    are each returned. Where there is nothing to learn from, every score is 0.5. Language,
    source, ids and other columns are no inputs of the score.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    classifier = train(docs, labels.select("doc_id", "quality"))
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            scores = (np.full(batch.num_rows, 0.5) if shared.value is None
                      else shared.value.score(text_features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.mapInArrow(rate, "doc_id bigint, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all stored documents, learnt from the stored labels."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
