"""Plan shape: JVM-side execution, no single-task windows over post rows, pruned scans."""

from __future__ import annotations

import re

import pytest

from builders import store_rows
from threadlens import jobs
from threadlens.plans import training as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

LIBRARY_QUERIES = [
    "arrivals_per_minute", "to_points", "batch_stats", "normalize_posts", "recency_filter", "topic_filter",
    "latest_posts", "format_time", "validate_submissions", "tokenize", "thread_tokens", "drop_tokenless",
    "lookup_vectors", "embed_posts", "embed_texts", "token_counts", "vector_coverage", "listing_new",
    "listing_hot", "listing_top", "listing_controversial", "listing_per_topic", "created_per_hour",
    "topic_daily_activity", "author_activity", "poll_stats", "ingest_lag", "ingest_lag_quantiles",
    "approx_distinct_authors", "refetch_stats", "latest_comments", "attach_comments",
    "comment_thread_stats", "count_posts", "preview", "sql_view", "feature_frame", "row_index",
    "ordered_split", "quantile_classes",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_row_index_has_no_single_partition_exchange(spark, sf0001):
    text = plan_text(jobs.row_index(spark, sf0001))
    assert "SinglePartition" not in text


@pytest.mark.parametrize("name", ["row_index", "ordered_split", "split_counts"])
def test_row_positions_leave_embeddings_out(spark, sf0001, name):
    assert "text_embedded" not in plan_text(getattr(jobs, name)(spark, sf0001))


def test_per_topic_listing_windows_are_partitioned(spark, sf0001):
    text = plan_text(jobs.listing_per_topic(spark, sf0001))
    assert "SinglePartition" not in text


def test_vocabulary_is_not_grouped_by_post(spark, sf0001):
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan_text(jobs.token_counts(spark, sf0001)))
    assert any("token#" in k for k in keys)
    assert not any("token#" in k and "id#" in k for k in keys)


def test_embedding_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.embed_posts(spark, sf0001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "submissions" in line]
    assert scans and all("title" not in s and "url" not in s for s in scans)


def test_unseen_test_scores_keep_their_rows(spark):
    rows = [{"id": f"p{i:03d}", "time": i, "score": i % 3, "upvote_ratio": 0.1 * (i % 7),
             "text_embedded": [float(i % 3), 1.0]} for i in range(40)]
    rows += [{"id": "z", "time": 1000, "score": 999, "upvote_ratio": 0.5, "text_embedded": [0.0, 1.0]}]
    split = T.ordered_split(store_rows(spark, rows))
    pred = T.prediction_table(split, T.fit_models(split, ["score"]))
    assert pred.count() == split.n_test
    assert {r["prediction"] for r in pred.collect()} <= {0.0, 1.0, 2.0}
    assert pred.filter("id = 'z'").first()["label"] == 999.0


def test_forest_repeats_with_the_same_seed(spark):
    rows = [{"id": f"p{i:03d}", "time": i, "upvote_ratio": (i % 10) / 10,
             "text_embedded": [float(i % 10), float(i % 4)]} for i in range(120)]
    split = T.ordered_split(store_rows(spark, rows))
    first = T.prediction_table(split, T.fit_models(split, ["upvote_class"])).orderBy("idx").collect()
    second = T.prediction_table(split, T.fit_models(split, ["upvote_class"])).orderBy("idx").collect()
    assert [r["prediction"] for r in first] == [r["prediction"] for r in second]
