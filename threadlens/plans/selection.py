"""How good the post models are against plain guesses, and which of their settings is best."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.models.estimators import MODELS, ModelParams, fit, with_features
from threadlens.operators.quantiles import FEATURE_ROWS_CTE
from threadlens.plans.training import OrderedSplit, metrics_table, ordered_split, predictions, train_rows

#: Settings tried for each model: the parameter that changes, and its values.
CANDIDATES = {"score": ("score_reg", (0.0001, 0.001, 0.01)), "nsfw": ("nsfw_reg", (0.0, 0.001, 0.01)),
              "upvote_class": ("forest_trees", (10, 30, 100))}


# --- plain guesses -------------------------------------------------------------------

def _guesses(train: DataFrame, group: list[str]) -> DataFrame:
    """Per group and model the guess: the mean score, the commonest flag and the commonest class."""
    out = train.groupBy(*group).agg(F.avg("score").alias("score"))
    for model in ("nsfw", "upvote_class"):
        label = MODELS[model][0]
        counts = train.groupBy(*group, label).agg(F.count(F.lit(1)).alias("n"))
        # Of equally common labels, the smaller one.
        most = counts.groupBy(*group).agg(F.max_by(label, F.struct("n", -F.col(label))).alias(model))
        out = out.join(most, group) if group else out.crossJoin(most)  # one row each
    return out


def baseline_report(store: DataFrame) -> DataFrame:
    """Test metrics of guesses that know no embedding: model, guess, metric, value, n.

    ``overall`` guesses from all train rows, ``topic`` from those of the test
    row's forum, or from all if it has none. Metrics and split are those of
    the train report.
    """
    split = ordered_split(store)
    train = split.part("train").select("topic", "score", "is_nsfw", "upvote_class")
    test = split.part("test").select("topic", "score", "is_nsfw", "upvote_class")
    overall = F.broadcast(_guesses(train, []))  # one row
    by_topic = _guesses(train.filter(F.col("topic").isNotNull()), ["topic"])
    names = list(MODELS)
    by_topic = by_topic.select("topic", *[F.col(n).alias(f"topic_{n}") for n in names])
    rows = test.join(by_topic, "topic", "left").crossJoin(overall.select(*[F.col(n).alias(f"all_{n}") for n in names]))
    pairs = ", ".join(f"'{n}', '{guess}', cast({MODELS[n][0]} as double), cast({value} as double)" for n in names
                      for guess, value in (("overall", f"all_{n}"), ("topic", f"coalesce(topic_{n}, all_{n})")))
    guessed = rows.selectExpr(f"stack({2 * len(names)}, {pairs}) AS (model, guess, label, prediction)")
    return metrics_table(guessed, ["guess"]).select("model", "guess", "metric", "value", "n")


# --- settings ------------------------------------------------------------------------

def tune_models(store: DataFrame, candidates: dict[str, tuple[str, tuple]] | None = None,
                params: ModelParams = ModelParams(), ratio: float = 0.8) -> DataFrame:
    """Fit every candidate setting on earlier train rows, judge it on the later ones, and choose the best.

    Only train rows of the ordered split are read: the first ``ratio`` of them
    fit, the rest judge. Returns model, setting, metric, value, n_fit, n_judge
    and chosen, which is true for one setting of each model; ties go to the
    smaller setting. The fits run side by side on one persisted frame.
    """
    candidates = candidates or CANDIDATES
    whole = ordered_split(store)
    n_fit = math.floor(ratio * whole.n_train)
    part = F.when(F.col("idx") < n_fit, "train").otherwise("test")
    inner = OrderedSplit(whole.part("train").withColumn("part", part), whole.n_train, n_fit, whole.cuts)
    fitting = with_features(train_rows(inner)).persist(StorageLevel.MEMORY_AND_DISK)
    tried = [(model, name, value) for model, (name, values) in candidates.items() for value in values]
    try:
        fitting.count()
        with ThreadPoolExecutor(max_workers=len(tried)) as pool:
            models = list(pool.map(lambda c: fit(c[0], fitting, replace(params, **{c[1]: c[2]})), tried))
    finally:
        fitting.unpersist()
    judged = [predictions(inner.part("test"), {model: found}, ["idx"]).withColumn("setting", F.lit(float(value)))
              for (model, _, value), found in zip(tried, models)]
    table = metrics_table(reduce(DataFrame.unionByName, judged), ["setting"])
    table = table.withColumn("rank_by", F.when(F.col("metric") == "rmse", F.col("value")).otherwise(-F.col("value")))
    best = table.groupBy("model").agg(F.min(F.struct("rank_by", "setting"))["setting"].alias("best"))
    return table.join(best, "model").select(
        "model", "setting", "metric", "value", F.lit(n_fit).cast("long").alias("n_fit"), F.col("n").alias("n_judge"),
        (F.col("setting") == F.col("best")).alias("chosen"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_F1 = """(SELECT sum(n_c * 2.0 * t_c / (n_c + coalesce(p_c, 0))) / sum(n_c)
 FROM (SELECT label AS v, count(*) AS n_c, count(*) FILTER (WHERE {guess} = label) AS t_c FROM {rows} GROUP BY label)
 LEFT JOIN (SELECT {guess} AS v, count(*) AS p_c FROM {rows} GROUP BY {guess}) USING (v))"""

BASELINE_REPORT_SQL = f"""WITH {FEATURE_ROWS_CTE},
ix AS (SELECT *, row_number() OVER (ORDER BY time, id, ingested_at) - 1 < floor((SELECT n FROM cnt) * 0.8) AS train FROM cl),
f AS (SELECT topic, score, is_nsfw::INTEGER::DOUBLE AS flag, upvote_class FROM ix WHERE train),
t AS (SELECT topic, score, is_nsfw::INTEGER::DOUBLE AS flag, upvote_class FROM ix WHERE NOT train),
flag_all AS (SELECT flag AS v FROM f GROUP BY flag ORDER BY count(*) DESC, flag LIMIT 1),
class_all AS (SELECT upvote_class AS v FROM f GROUP BY upvote_class ORDER BY count(*) DESC, upvote_class LIMIT 1),
score_topic AS (SELECT topic, avg(score) AS v FROM f GROUP BY topic),
flag_topic AS (SELECT topic, flag AS v FROM f GROUP BY topic, flag
               QUALIFY row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, flag) = 1),
class_topic AS (SELECT topic, upvote_class AS v FROM f GROUP BY topic, upvote_class
                QUALIFY row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, upvote_class) = 1),
s AS (SELECT score AS label, (SELECT avg(score) FROM f) AS o, coalesce(g.v, (SELECT avg(score) FROM f)) AS g
      FROM t LEFT JOIN score_topic g USING (topic)),
n AS (SELECT flag AS label, (SELECT v FROM flag_all) AS o, coalesce(g.v, (SELECT v FROM flag_all)) AS g
      FROM t LEFT JOIN flag_topic g USING (topic)),
c AS (SELECT upvote_class AS label, (SELECT v FROM class_all) AS o, coalesce(g.v, (SELECT v FROM class_all)) AS g
      FROM t LEFT JOIN class_topic g USING (topic))
SELECT model, guess, metric, value, (SELECT count(*) FROM t) AS n FROM (VALUES
 ('score', 'overall', 'rmse', (SELECT sqrt(avg(power(o - label, 2))) FROM s)),
 ('score', 'topic', 'rmse', (SELECT sqrt(avg(power(g - label, 2))) FROM s)),
 ('nsfw', 'overall', 'f1', {_F1.format(guess="o", rows="n")}),
 ('nsfw', 'topic', 'f1', {_F1.format(guess="g", rows="n")}),
 ('upvote_class', 'overall', 'accuracy', (SELECT avg((o = label)::INTEGER) FROM c)),
 ('upvote_class', 'topic', 'accuracy', (SELECT avg((g = label)::INTEGER) FROM c))
) r(model, guess, metric, value)"""
