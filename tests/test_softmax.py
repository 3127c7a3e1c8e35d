"""The score model's own fit against MLlib's."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from threadlens.models.softmax import fit_softmax


def test_block_fit_predicts_what_mllib_predicts(spark, scratch_dir):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(7, 4))
    rows = [(int(k), [*map(float, centres[k] + rng.normal(size=4)), 1.0]) for k in rng.integers(0, 7, 400)]
    # Scores of both signs; the last feature is the same everywhere.
    frame = spark.createDataFrame(rows, "k int, x array<double>").select(
        F.col("k"), (F.col("k") * 5 - 11).alias("score"), array_to_vector("x").alias("features")).cache()
    theirs = LogisticRegression(labelCol="k", family="multinomial", regParam=0.001, maxIter=100).fit(frame)
    ours = PipelineModel(stages=[fit_softmax(frame, "score", 0.001, 100, prediction="found")])
    path = os.path.join(scratch_dir, "model")
    ours.write().save(path)
    both = PipelineModel.load(path).transform(theirs.transform(frame))
    assert both.filter(F.col("found") == F.col("prediction") * 5 - 11).count() >= 398
    assert PipelineModel.load(path).stages[0].numFeatures == 5
    assert both.limit(0).select("found").collect() == []


def test_rare_classes_and_features_that_move_together_need_few_steps(spark):
    rng = np.random.default_rng(5)
    kinds = rng.choice(8, 2000, p=[0.5, 0.3, 0.1, 0.05, 0.02, 0.01, 0.01, 0.01])
    x = rng.normal(size=(8, 5))[kinds] + rng.normal(size=(2000, 5))
    x[:, 1:] = x[:, :1] + 0.05 * x[:, 1:]
    frame = spark.createDataFrame([(int(k), row.tolist()) for k, row in zip(kinds, x)], "score int, x array<double>")
    frame = frame.select("score", array_to_vector("x").alias("features")).cache()
    early, late = (fit_softmax(frame, "score", 0.001, steps, prediction=name, tol=1e-9)
                   for steps, name in ((12, "early"), (200, "late")))
    both = late.transform(early.transform(frame))
    assert both.filter("early = late").count() >= 1980
