"""Multinomial logistic regression for a target with hundreds of classes.

Each step of the fit multiplies every row with every class, so rows are kept
as blocks of standardised features, and a block is one matrix product inside a
task. Only the classes' coefficients and their gradient reach the Spark driver,
which takes L-BFGS steps with them. The steps are taken in coordinates in which
the loss bends about equally in every direction, so that few are needed: rare
classes and features that move together would otherwise settle slowly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a stored block, and numbers that are worked on at once, so that they stay in a core's cache.
_BLOCK_ROWS, _AT_ONCE = 4096, 1 << 16


class SoftmaxModel(Transformer, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the likeliest of ``labels``; ``coefficients`` holds the features' weights, label by label."""

    labels = Param(Params._dummy(), "labels", "value of each class", TypeConverters.toListFloat)
    intercepts = Param(Params._dummy(), "intercepts", "intercept of each class", TypeConverters.toListFloat)
    coefficients = Param(Params._dummy(), "coefficients", "weights of all classes", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", labels=None, intercepts=None, coefficients=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def numFeatures(self) -> int:
        return len(self.getOrDefault("coefficients")) // len(self.getOrDefault("labels"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels, intercepts, weights = (np.array(self.getOrDefault(p)) for p in ("labels", "intercepts", "coefficients"))
        weights = weights.reshape(len(labels), -1).T
        step = max(1, _AT_ONCE // len(labels))

        @F.arrow_udf("double")
        def likeliest(features: pa.Array) -> pa.Array:
            rows = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
            best = [np.argmax(rows[i:i + step] @ weights + intercepts, axis=1) for i in range(0, len(rows), step)]
            return pa.array(labels[np.concatenate(best)] if best else [], pa.float64())

        return dataset.withColumn(self.getPredictionCol(), likeliest(vector_to_array(self.getFeaturesCol())))


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """L-BFGS with a strong Wolfe line search; ``loss`` gives value and gradient.

    Ends after ``max_iter`` steps, when 20 steps together gain less than
    ``tol`` of the first value, or when all steps to come promise less than a
    tenth of ``tol`` of the value.
    """
    x, (value, slope) = start, loss(start)
    first, values, past = value, [], deque(maxlen=10)
    while len(values) < max_iter:
        way = slope.copy()
        shares = []
        for moved, turned in reversed(past):
            shares.append(moved @ way / (moved @ turned))
            way -= shares[-1] * turned
        if past:
            moved, turned = past[-1]
            way *= (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(past, reversed(shares)):
            way += (share - turned @ way / (moved @ turned)) * moved
        if slope @ way / 2 <= tol / 10 * abs(value):
            break
        found = _along(loss, x, -way, value, slope, 1.0 if past else 1 / np.linalg.norm(way))
        if found is None:
            if not past:
                break
            past.clear()  # once more, straight down
            continue
        new, new_value, new_slope = found
        if (new - x) @ (new_slope - slope) > 0:
            past.append((new - x, new_slope - slope))
        x, value, slope = new, new_value, new_slope
        values.append(value)
        if len(values) >= 20 and max(values[-20:]) - value <= tol * abs(first):
            break
    return x


def _along(loss, x: np.ndarray, way: np.ndarray, value: float, slope: np.ndarray, length: float):
    """A point on the way that is low and flat enough, with its value and gradient; None if there is none."""
    steep = slope @ way
    low, high = (0.0, value, steep), None
    for _ in range(20):
        if high is not None:
            left, right = sorted((low, high))
            # The lowest point of the cubic through both ends, kept off them.
            d1 = left[2] + right[2] - 3 * (left[1] - right[1]) / (left[0] - right[0])
            d2 = np.sqrt(max(d1 * d1 - left[2] * right[2], 0.0))
            gap, bend = right[0] - left[0], right[2] - left[2] + 2 * d2
            share = (right[2] + d2 - d1) / bend if bend else 0.5
            length = right[0] - gap * min(max(share, 0.1), 0.9)
        point = x + length * way
        new_value, new_slope = loss(point)
        if not np.isfinite(new_value):
            length /= 2
            continue
        here = (length, new_value, new_slope @ way)
        if new_value > value + 1e-4 * length * steep or (new_value >= low[1] and low[0] > 0):
            high = here
            continue
        if abs(here[2]) <= 0.9 * abs(steep):
            return point, new_value, new_slope
        if high is None and here[2] < 0:
            low, length = here, length * 1.5
            continue
        if high is None or here[2] * (high[0] - low[0]) >= 0:
            high = low
        low = here
    return None


def _packed(centre: np.ndarray, scale: np.ndarray):
    """Rows as blocks of standardised features in single precision, with a one behind them."""
    def run(batches):
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(centre))
            rows = np.hstack([(rows - centre) * scale, np.ones((len(rows), 1))]).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"block": pa.array(
                [rows[i:i + _BLOCK_ROWS].tobytes() for i in range(0, len(rows), _BLOCK_ROWS)], pa.binary())})

    return run


def _products(width: int):
    """Over a task's rows, the sum of the products of each two features."""
    def run(blocks):
        total = np.zeros((width, width))
        for block in blocks:
            rows = np.frombuffer(block, np.float32).reshape(-1, width)
            total += rows.T @ rows
        yield total

    return run


def _sums(weights: np.ndarray):
    """Over a task's rows, the sum of the logarithms of all classes' weight, and its gradient."""
    step = max(1, _AT_ONCE // len(weights))
    single = weights.T.astype(np.float32)

    def run(blocks):
        total, slope = 0.0, np.zeros_like(weights)
        for block in blocks:
            rows = np.frombuffer(block, np.float32).reshape(-1, weights.shape[1])
            for part in (rows[i:i + step] for i in range(0, len(rows), step)):
                odds = part @ single
                top = odds.max(axis=1, keepdims=True)
                np.exp(np.subtract(odds, top, out=odds), out=odds)
                sums = odds.sum(axis=1, keepdims=True)
                total += float((np.log(sums) + top).sum(dtype=np.float64))
                slope += odds.T @ (part / sums)
        yield total, slope

    return run


def fit_softmax(rows: DataFrame, label: str, reg: float, max_iter: int, max_classes: int | None = None,
                tol: float = 1e-6, features: str = "features", prediction: str = "prediction") -> SoftmaxModel:
    """Every distinct ``label`` is a class; ``reg`` holds back the weights of the standardised features.

    Fails if there are more than ``max_classes``.
    """
    if max_classes is not None:
        n_classes = rows.select(label).distinct().count()
        if n_classes > max_classes:
            raise ValueError(f"{n_classes} distinct training scores exceed max_classes={max_classes}")
    summary = Summarizer.metrics("mean", "std").summary(F.col(features))
    whole = rows.agg(summary.alias("s"), F.count(F.lit(1)).alias("n")).first()
    if not whole["n"]:
        raise ValueError("no training rows")
    n, centre, spread = whole["n"], whole["s"]["mean"].toArray(), whole["s"]["std"].toArray()
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    # One row a class.
    classes = rows.groupBy(label).agg(Summarizer.sum(F.col(features)).alias("sum"), F.count(F.lit(1)).alias("n")).collect()
    classes.sort(key=lambda r: str(r[label]))
    counts = np.array([r["n"] for r in classes], dtype=float)
    own = np.column_stack([(np.array([r["sum"].toArray() for r in classes]) - counts[:, None] * centre) * scale, counts])

    spark = rows.sparkSession
    blocks = rows.select(vector_to_array(features).alias("x")).coalesce(spark.sparkContext.defaultParallelism)
    # An RDD, as each of the many short steps would otherwise plan a query.
    blocks = blocks.mapInArrow(_packed(centre, scale), "block binary").rdd.map(lambda row: bytes(row[0]))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
        weights = flat.reshape(own.shape) / bend @ turn.T
        value, slope = -(weights * own).sum(), -own
        for total, gradient in blocks.mapPartitions(_sums(weights)).collect():  # one a task
            value, slope = value + total, slope + gradient
        held = np.column_stack([weights[:, :-1], np.zeros(len(weights))])
        return value / n + reg / 2 * (held ** 2).sum(), ((slope / n + reg * held) @ turn / bend).ravel()

    try:
        # How much the loss bends: by a class's share of the rows, along the features' principal axes.
        spreads, axes = np.linalg.eigh(sum(blocks.mapPartitions(_products(own.shape[1])).collect())[:-1, :-1] / n)
        turn = np.eye(own.shape[1])
        turn[:-1, :-1] = axes
        share = (counts / n * (1 - counts / n))[:, None]
        bend = np.sqrt(np.maximum(share * np.append(spreads, 1.0) + reg * np.append(np.ones_like(spreads), 0.0), 1e-6))
        start = np.zeros_like(own)
        start[:, -1] = np.log1p(counts) - np.log1p(counts).mean()
        # Only intercepts differ from zero, and those are not turned.
        found = minimise(loss, (start * bend).ravel(), max_iter, tol).reshape(own.shape) / bend @ turn.T
    finally:
        blocks.unpersist()
    weights = found[:, :-1] * scale
    return SoftmaxModel(featuresCol=features, predictionCol=prediction, labels=[float(r[label]) for r in classes],
                        intercepts=(found[:, -1] - weights @ centre).tolist(), coefficients=weights.ravel().tolist())
