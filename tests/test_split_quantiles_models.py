"""Row index, ordered split, ratio classes, metrics and the three models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import store_rows
from threadlens.models import metrics as M
from threadlens.models import registry
from threadlens.operators.quantiles import class_table, exact_cuts, approx_cuts
from threadlens.operators.rowindex import with_row_index
from threadlens.plans import training as T


def test_row_index_is_contiguous_and_partition_independent(spark):
    rng = np.random.default_rng(3)
    rows = [(float(t), f"id{i}") for i, t in enumerate(rng.integers(0, 50, size=200))]
    base = spark.createDataFrame(rows, "time double, id string")
    results = []
    for parts in [1, 4, 13]:
        idx = with_row_index(base.repartition(parts), ["time", "id"]).orderBy("idx").collect()
        assert [r["idx"] for r in idx] == list(range(200))
        results.append([(r["time"], r["id"]) for r in idx])
    assert results[0] == results[1] == results[2] == sorted(rows)


@pytest.mark.parametrize("n,ratio,train", [(10, 0.8, 8), (8, 0.75, 6)])
def test_split_sizes(spark, n, ratio, train):
    store = store_rows(spark, [{"time": i, "upvote_ratio": i / 10} for i in range(n)]).repartition(4)
    split = T.ordered_split(store, ratio)
    counts = T.split_counts(store, ratio).first()
    assert (counts["n_total"], counts["n_train"], counts["n_test"]) == (n, train, n - train)
    parts = {r["idx"]: r["part"] for r in split.frame.collect()}
    assert all(parts[i] == ("train" if i < train else "test") for i in range(n))


def _classes(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    cuts = exact_cuts(df, "v")
    table = {r["class"]: r["n"] for r in class_table(df, "v", cuts).collect()}
    return cuts, table


def test_exact_cuts_one_to_twelve(spark):
    cuts, table = _classes(spark, range(1, 13))
    assert cuts == [2, 4, 6, 8, 10]
    assert table == {0.0: 1, 1.0: 2, 2.0: 2, 3.0: 2, 4.0: 2, 5.0: 3}


def test_equal_cuts_merge(spark):
    cuts, table = _classes(spark, [0.5, 0.6] + [1.0] * 10)
    assert sorted(set(cuts)) == [0.6, 1.0]
    assert table == {0.0: 1, 1.0: 1, 2.0: 10}


def test_single_value_goes_to_class_one(spark):
    _, table = _classes(spark, [1.0] * 5)
    assert table == {1.0: 5}


def test_approx_cuts_within_rank_error(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.random(3000), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    e = 0.01
    cuts = approx_cuts(df, "v", e)
    ordered = np.sort(values)
    n = len(values)
    for k, c in enumerate(cuts, start=1):
        lo = np.searchsorted(ordered, c, "left") + 1
        hi = np.searchsorted(ordered, c, "right")
        target = -(-k * n // 6)
        assert hi >= target - e * n and lo <= target + e * n


def test_metrics_examples(spark):
    pred = spark.createDataFrame([(0.0, 0.0)] * 4 + [(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    assert round(M.rmse(pred).first()["rmse"], 6) == 0.408248
    assert round(M.weighted_f1(pred).first()["f1"], 6) == 0.814815
    assert round(M.accuracy(pred).first()["accuracy"], 6) == 0.833333
    table = {r["model"]: r["value"] for r in T.metrics_table(
        pred.select(F.lit("score").alias("model"), "*").unionByName(
            pred.select(F.lit("nsfw").alias("model"), "*"))).collect()}
    assert round(table["score"], 6) == 0.408248 and round(table["nsfw"], 6) == 0.814815


def _separable_store(spark, n=240):
    """Three well-separated embedding clusters, interleaved in time (made-up data)."""
    centers = {0: [5.0, 0.0], 1: [0.0, 5.0], 2: [-5.0, -5.0]}
    scores = {0: -3, 1: 0, 2: 5000}
    ratios = {0: 0.1, 1: 0.5, 2: 0.9}
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        c = i % 3
        emb = (np.array(centers[c]) + rng.normal(scale=0.3, size=2)).tolist()
        rows.append({"id": f"p{i:04d}", "time": i, "score": scores[c], "is_nsfw": c == 2,
                     "upvote_ratio": ratios[c], "text_embedded": emb, "topic": f"T{c}"})
    return store_rows(spark, rows)


def test_models_learn_separable_clusters(spark):
    store = _separable_store(spark)
    split = T.ordered_split(store)
    models = T.fit_models(split)
    pred = T.prediction_table(split, models)
    score = pred.filter("model = 'score'")
    assert score.filter("label <> prediction").count() == 0
    assert {r["prediction"] for r in score.collect()} <= {-3.0, 0.0, 5000.0}
    rep = {r["model"]: r["value"] for r in T.report(split, pred).collect()}
    assert rep["score"] == 0.0 and rep["nsfw"] >= 0.95 and rep["upvote_class"] >= 0.95


def test_flag_model_fits_when_every_label_is_zero(spark):
    store = store_rows(spark, [{"time": i, "is_nsfw": False, "upvote_ratio": 0.5,
                                "text_embedded": [float(i), 1.0]} for i in range(20)])
    split = T.ordered_split(store)
    pred = T.prediction_table(split, T.fit_models(split, ["nsfw"]))
    assert {r["prediction"] for r in pred.collect()} == {0.0}


def test_max_classes_limit(spark):
    store = _separable_store(spark, 60)
    split = T.ordered_split(store)
    with pytest.raises(Exception):
        T.fit_models(split, ["score"], T.ModelParams(score_max_classes=2))


def test_labeled_frame_rejects_unknown_target(spark):
    with pytest.raises(ValueError):
        T.labeled_frame(_separable_store(spark, 12), "nope")


def test_registry_versions_and_modes(spark, scratch_dir):
    store = _separable_store(spark, 90)
    root = f"{scratch_dir}/models"
    # A version folder without a manifest row does not count.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/versions/partial/score")
    assert registry.newest_version(spark, root) is None
    with pytest.raises(ValueError):
        T.train_or_load(spark, store, root, "retrain")
    assert registry.newest_version(spark, root) is None
    first = {r["model"]: r for r in T.train_or_load(spark, store, root).collect()}
    assert {r["mode"] for r in first.values()} == {"train"}
    v1 = registry.newest_version(spark, root)
    second = {r["model"]: r for r in T.train_or_load(spark, store, root).collect()}
    assert {r["mode"] for r in second.values()} == {"load"}
    for name in first:
        assert first[name]["value"] == pytest.approx(second[name]["value"])
    summary, _, _ = T.retrain_and_save(spark, store, root)
    v2 = {r["version"] for r in summary.collect()}
    assert len(v2) == 1 and v1 not in v2 and registry.newest_version(spark, root) in v2
    saved = registry.load_version(spark, root)
    assert len(saved.cuts) == 5


def test_model_drift_covers_each_version_on_newer_posts(spark, scratch_dir):
    store, root = _separable_store(spark, 120), f"{scratch_dir}/models"
    with pytest.raises(FileNotFoundError):
        T.model_drift(spark, store, root)
    T.retrain_and_save(spark, store.filter("time < 90"), root)
    T.retrain_and_save(spark, store, root)
    day = F.when(F.col("time") < 110, F.lit("2026-03-01 10:00:00")).otherwise(F.lit("2026-03-02 10:00:00"))
    dated = store.withColumn("ingested_at", day.cast("timestamp"))
    got = T.model_drift(spark, dated, root).collect()
    old, new = sorted({r["version"] for r in got})
    # The versions learned from times up to 71 and 95.
    sizes = {(r["version"], r["model"], str(r["day"])): (r["trained_until"], r["n"]) for r in got}
    assert sizes == {(v, m, d): (until, n) for v, until, first in [(old, 71.0, 38), (new, 95.0, 14)]
                     for m in ("score", "nsfw", "upvote_class") for d, n in [("2026-03-01", first), ("2026-03-02", 10)]}
    assert {r["value"] for r in got if r["model"] == "score"} == {0.0}
    assert all(r["value"] >= 0.9 for r in got if r["model"] != "score")


def test_metrics_by_forum(spark):
    rows = [("A", "score", 3.0, 0.0), ("A", "score", 1.0, 5.0), ("B", "score", 2.0, 2.0),
            ("A", "upvote_class", 1.0, 1.0), ("A", "upvote_class", 2.0, 1.0), ("B", "nsfw", 1.0, 0.0)]
    pred = spark.createDataFrame(rows, "topic string, model string, label double, prediction double")
    got = {(r["topic"], r["model"]): (r["metric"], r["n"], r["value"]) for r in T.eval_by_topic(pred).collect()}
    assert got == {("A", "score"): ("rmse", 2, pytest.approx(12.5 ** 0.5)), ("B", "score"): ("rmse", 1, 0.0),
                   ("A", "upvote_class"): ("accuracy", 2, 0.5), ("B", "nsfw"): ("f1", 1, 0.0)}


def test_metrics_equal_their_reference_sql(spark):
    import duckdb
    import pandas as pd

    rng = np.random.default_rng(9)
    labels = rng.integers(0, 4, size=300).astype(float)
    preds = np.where(rng.random(300) < 0.7, labels, rng.integers(0, 5, size=300)).astype(float)
    frame = pd.DataFrame({"label": labels, "prediction": preds})
    pred = spark.createDataFrame(frame)
    con = duckdb.connect()
    con.register("pred", frame)
    for spark_df, sql in [(M.rmse(pred), M.RMSE_SQL), (M.accuracy(pred), M.ACCURACY_SQL),
                          (M.weighted_f1(pred), M.WEIGHTED_F1_SQL)]:
        got = spark_df.first()
        want = con.execute(sql).fetchone()
        assert got[0] == want[0]
        assert got[1] == pytest.approx(want[1], rel=1e-12)


def test_large_training_frames_keep_many_cores_busy(spark):
    rows = spark.range(240_000).select(F.col("id").alias("idx"), F.lit("train").alias("part"))
    train = T.train_rows(T.OrderedSplit(rows, 240_000, 240_000))
    sizes = [r["n"] for r in train.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) >= 12 and max(sizes) == min(sizes)
