"""Evaluation metrics as distributed aggregations (optionally per group).

Predictions never travel to the Spark driver: each metric is an aggregate
over ``(label, prediction)`` rows. F1 first reduces the rows to a confusion
table (one row per group, label and prediction), which is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(pred: DataFrame, group: list[str] | None = None, label: str = "label",
         prediction: str = "prediction") -> DataFrame:
    """``n`` and ``sqrt(mean((prediction - label)^2))``; null when there are no rows."""
    g = group or []
    sq = F.pow(F.col(prediction).cast("double") - F.col(label).cast("double"), 2)
    return (pred.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(sq)).alias("rmse")))


def accuracy(pred: DataFrame, group: list[str] | None = None, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """``n`` and the share of rows whose prediction equals the label."""
    g = group or []
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return pred.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def weighted_f1(pred: DataFrame, group: list[str] | None = None, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """F1 per label value weighted by its support: ``sum_c (n_c / n) * 2 t_c / (n_c + p_c)``.

    Prediction values that never occur as labels add no term.
    """
    g = group or []
    conf = (pred.select(*g, F.col(label).cast("double").alias("_l"), F.col(prediction).cast("double").alias("_p"))
            .groupBy(*g, "_l", "_p").agg(F.count(F.lit(1)).alias("_m")))
    per_label = conf.groupBy(*g, "_l").agg(
        F.sum("_m").alias("_n_c"),
        F.sum(F.when(F.col("_l") == F.col("_p"), F.col("_m")).otherwise(0)).alias("_t_c"))
    per_pred = conf.groupBy(*g, F.col("_p").alias("_l")).agg(F.sum("_m").alias("_p_c"))
    joined = per_label.join(per_pred, [*g, "_l"], "left")
    term = F.col("_n_c") * 2.0 * F.col("_t_c") / (F.col("_n_c") + F.coalesce(F.col("_p_c"), F.lit(0)))
    out = joined.groupBy(*g).agg(F.sum("_n_c").alias("n"), F.sum(term).alias("_s"))
    out = out.select(*g, F.col("n").cast("long").alias("n"), (F.col("_s") / F.col("n")).alias("f1"))
    if not g:
        # An ungrouped aggregate over no rows still gives one row, with n = 0.
        out = out.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "f1")
    return out


#: Metric of each model, by model name.
MODEL_METRICS = {"score": "rmse", "nsfw": "f1", "upvote_class": "accuracy"}


# --- Reference SQL (DuckDB) over a table ``pred(label, prediction)`` -------------------

RMSE_SQL = "SELECT count(*) AS n, sqrt(avg(power(prediction - label, 2))) AS rmse FROM pred"

ACCURACY_SQL = "SELECT count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM pred"

WEIGHTED_F1_SQL = """WITH c AS (SELECT label AS v, count(*) AS n_c, count(*) FILTER (WHERE prediction = label) AS t_c
                FROM pred GROUP BY label),
p AS (SELECT prediction AS v, count(*) AS p_c FROM pred GROUP BY prediction)
SELECT sum(n_c)::BIGINT AS n, sum(n_c * 2.0 * t_c / (n_c + coalesce(p_c, 0))) / sum(n_c) AS f1
FROM c LEFT JOIN p USING (v)"""
