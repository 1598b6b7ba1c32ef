"""A text quality classifier: n-gram indicators scaled by naive Bayes, and a linear hinge-loss model.

Features say which hashed byte n-grams a text has. Their log-count ratios between the two
classes are taken over at most ``RATIO_ROWS`` labelled rows; the model is fitted by dual
coordinate descent on at most ``FIT_ROWS`` of them. Scores are the model's margins as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from canalcast.llm.words import byte_blocks, mix
from canalcast.session import checkpoint_root

RATIO_ROWS = 50_000
FIT_ROWS = 4000
FEATURE_BITS = 15
NGRAM_BYTES = (1, 2, 4)
SMOOTHING = 1.0
PENALTY = 1.0
EPOCHS = 30
#: Texts are hashed in blocks of so many bytes; each byte takes some 40 bytes of memory.
BLOCK_BYTES = 500_000


@dataclass(frozen=True)
class QualityModel:
    """``weights`` holds one number per hashed n-gram, log-count ratio included."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(max(1, len(features))) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def ngram_features(column) -> Iterator[np.ndarray]:
    """The sorted hashed byte n-grams that each text has; none for a null or empty text."""
    shift = np.uint64(64 - FEATURE_BITS)
    for _, data, bounds in byte_blocks(column, BLOCK_BYTES):
        values, hashes, width = data.astype(np.uint64), [], 1
        while width <= max(NGRAM_BYTES):
            if width in NGRAM_BYTES:
                hashes.append((width, (mix(values + np.uint64(width << 40)) >> shift).astype(np.int32)))
            values = values[:-width] | values[width:] << np.uint64(8 * width)
            width *= 2
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            has = np.zeros(1 << FEATURE_BITS, bool)
            for width, h in hashes:
                has[h[first : max(first, end - width + 1)]] = True
            yield np.flatnonzero(has)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class counts of each feature over the whole partition, and the features of the rows to fit on."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    names = ["feature", "low", "high", "label", "features"]
    for batch in batches:
        labels, features = [], []
        for label, fit, has in zip(batch["label"].to_pylist(), batch["fit"].to_pylist(), ngram_features(batch["text"])):
            counts[label, has] += 1
            if fit:
                labels.append(label)
                features.append(has.astype("<i4").tobytes())
        none = pa.nulls(len(labels), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(labels, pa.int64()), pa.array(features, pa.binary())], names)
    seen = np.flatnonzero(counts.any(axis=0))
    none = pa.nulls(len(seen), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen]), none, pa.nulls(len(seen), pa.binary())], names
    )


def hinge_model(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = PENALTY, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """(weights, bias) of the linear model with the least hinge loss, by dual coordinate descent.

    Both classes weigh the same in total. Rows are scaled indicators divided by the root of their number.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.where(labels > 0, (labels > 0).mean(), (labels <= 0).mean())
    limits = penalty / (2 * np.maximum(share, 1e-9))
    values = [ratios[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    weights, bias, alphas = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            alpha = min(max(alphas[i] - gradient / norms[i], 0.0), limits[i])
            step = (alpha - alphas[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
                alphas[i] = alpha
        if moved < 1e-3:
            break
    return weights, bias


def _sigmoid_fit(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton steps, smoothed targets)."""
    high, low = (labels > 0).sum(), (labels <= 0).sum()
    targets = np.where(labels > 0, (high + 1) / (high + 2), 1 / (low + 2))
    x, theta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - targets) + 1e-3 * (theta - [1, 0]))
        theta = theta - step
        if abs(step).max() < 1e-6:
            break
    return max(float(theta[0]), 1e-3), float(theta[1])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, ratio_rows: int = RATIO_ROWS
) -> QualityModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) of ``docs`` (doc_id, text).

    Of more than ``ratio_rows`` labels, those with the smallest hashes of their ids count. They
    are few enough to be broadcast, so no text moves to find the labelled ones.
    Rows with a null id or label are left out, and an id counts once. Without labels of
    both classes the model scores every text alike, by the smoothed share of label 1.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = labels.withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(ratio_rows)
    last = chosen.orderBy("order", "doc_id").limit(fit_rows).agg(F.max("order")).first()[0]
    labelled = chosen.select("doc_id", "label", (F.col("order") <= F.lit(last)).alias("fit"))
    schema = "feature long, low long, high long, label long, features binary"
    rows = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").select("text", "label", "fit")
    rows = rows.mapInArrow(_training_rows, schema).checkpoint()

    # One row per hashed n-gram and ``fit_rows`` rows reach the driver.
    sums = rows.where("feature is not null").groupBy("feature").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for row in sums.toLocalIterator():
        counts[:, row.feature] = row.low, row.high
    sample = rows.where("features is not null").select("label", "features").orderBy("label", F.xxhash64("features")).collect()
    found = np.array([r.label for r in sample], np.int64)
    features = [np.frombuffer(r.features, "<i4") for r in sample]
    if len(set(found.tolist())) < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, 0.0, float(np.log((found.sum() + 1) / (len(found) - found.sum() + 1))))

    smoothed = counts + SMOOTHING
    ratios = np.log(smoothed[1] / smoothed[1].sum()) - np.log(smoothed[0] / smoothed[0].sum())
    held = np.arange(len(found)) % 4 == 0
    weights, bias = hinge_model([f for f, h in zip(features, held) if not h], found[~held], ratios)
    weights = weights * ratios
    margins = np.array([weights[f].sum() / np.sqrt(max(1, len(f))) + bias for f, h in zip(features, held) if h])
    slope, offset = _sigmoid_fit(margins, found[held])
    return QualityModel(weights.astype(np.float32), bias, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; a null text scores as an empty one.

    An earlier ``score`` column is replaced, other columns are passed on.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(f) for f in ngram_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, schema)


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from training, a third of all."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    root = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out("doc_id"))
    model = fit_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
