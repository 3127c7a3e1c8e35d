"""The three post models and how they are fitted.

* ``score``: multinomial logistic regression where every distinct training
  score is a class. Predictions are always training scores (negative ones
  included), never class indexes.
* ``nsfw``: one-vs-rest logistic regression on the adult-content flag (1.0/0.0).
* ``upvote_class``: a random forest over the up-vote ratio classes.

Each fitted model is a :class:`~pyspark.ml.PipelineModel` reading the vector
column ``features`` and writing distinct output columns; :func:`predict` keeps
only the prediction column, so the three can be chained on one frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.models.softmax import fit_softmax

#: Model name -> (target column, prediction column).
MODELS = {
    "score": ("score", "score_pred"),
    "nsfw": ("is_nsfw", "nsfw_pred"),
    "upvote_class": ("upvote_class", "upvote_class_pred"),
}

MODEL_NAMES = list(MODELS)


@dataclass
class ModelParams:
    """Hyper-parameters of the three models."""

    score_reg: float = 0.001
    score_max_iter: int = 100
    score_max_classes: int | None = None
    nsfw_tol: float = 1e-6
    nsfw_reg: float = 0.0
    forest_trees: int = 10
    forest_depth: int = 5
    forest_bins: int = 32
    forest_impurity: str = "gini"
    seed: int = 42


def with_features(df: DataFrame, embedding: str = "text_embedded") -> DataFrame:
    """Adds the MLlib vector column ``features`` from the embedding array."""
    return df.withColumn("features", array_to_vector(F.col(embedding)))


def fit_score(train: DataFrame, params: ModelParams = ModelParams()) -> PipelineModel:
    """Multinomial logistic regression over the distinct training scores."""
    model = fit_softmax(train, "score", params.score_reg, params.score_max_iter, params.score_max_classes,
                        prediction=MODELS["score"][1])
    return PipelineModel(stages=[model])


def fit_nsfw(train: DataFrame, params: ModelParams = ModelParams()) -> PipelineModel:
    """One-vs-rest logistic regression on the flag; fits even if every label is 0."""
    inner = LogisticRegression(tol=params.nsfw_tol, fitIntercept=True, regParam=params.nsfw_reg)
    ovr = OneVsRest(classifier=inner, featuresCol="features", labelCol="_nsfw_label",
                    predictionCol="nsfw_pred", parallelism=2)
    model = ovr.fit(train.withColumn("_nsfw_label", F.col("is_nsfw").cast("double")))
    return PipelineModel(stages=[model])


def fit_upvote_class(train: DataFrame, params: ModelParams = ModelParams()) -> PipelineModel:
    """Random forest (Gini) over the ratio classes, with an explicit seed."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="upvote_class",
                                numTrees=params.forest_trees, maxDepth=params.forest_depth,
                                maxBins=params.forest_bins, impurity=params.forest_impurity,
                                seed=params.seed, predictionCol="upvote_class_pred",
                                rawPredictionCol="_rf_raw", probabilityCol="_rf_prob")
    return PipelineModel(stages=[rf.fit(train)])


FITTERS = {"score": fit_score, "nsfw": fit_nsfw, "upvote_class": fit_upvote_class}


def fit(model: str, train: DataFrame, params: ModelParams = ModelParams()) -> PipelineModel:
    """Fit one of the three models on rows holding ``features`` and its target."""
    if model not in FITTERS:
        raise ValueError(f"unknown model {model!r}; expected one of {MODEL_NAMES}")
    return FITTERS[model](train, params)


def predict(name: str, model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply one fitted model; adds only its prediction column (internal columns dropped)."""
    before = set(df.columns)
    out = model.transform(df)
    extra = [c for c in out.columns if c not in before and c != MODELS[name][1]]
    return out.drop(*extra)


def predict_all(models: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Chain the fitted models over rows holding ``features``; adds the three prediction columns."""
    out = df
    for name in MODEL_NAMES:
        out = predict(name, models[name], out)
    return out
