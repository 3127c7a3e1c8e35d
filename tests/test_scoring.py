"""Scoring free texts with a saved model version, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from builders import polls, raw_post, raw_posts, store_rows, vectors
from threadlens.plans import scoring, training
from threadlens.schema import TEXT_REQUESTS
from threadlens.streaming import ingest as streams

CENTERS = {0: [5.0, 0.0], 1: [0.0, 5.0], 2: [-5.0, -5.0]}
SCORES = {0: -3.0, 1: 0.0, 2: 5000.0}


def _trained_root(spark, scratch_dir):
    """A committed version trained on three separable clusters (made-up data)."""
    rng = np.random.default_rng(2)
    rows = [{"id": f"p{i:04d}", "time": i, "score": int(SCORES[i % 3]), "is_nsfw": i % 3 == 2,
             "upvote_ratio": [0.1, 0.5, 0.9][i % 3],
             "text_embedded": (np.array(CENTERS[i % 3]) + rng.normal(scale=0.2, size=2)).tolist()}
            for i in range(150)]
    root = os.path.join(scratch_dir, "models")
    training.retrain_and_save(spark, store_rows(spark, rows), root)
    return root


def _requests(spark):
    at = dt.datetime(2026, 2, 3, 12, 0, 0)
    rows = [(1, at, "x0 x0"), (2, at, "x1"), (3, at, "x2 x2 x2"), (4, at, "   "), (5, at, None),
            (2, at, "x1")]  # request 2 is a client retry of the same row
    return spark.createDataFrame(rows, TEXT_REQUESTS)


def test_score_texts_predicts_clusters_and_keeps_tokenless_rows(spark, scratch_dir):
    root = _trained_root(spark, scratch_dir)
    vec = vectors(spark, {f"x{c}": v for c, v in CENTERS.items()})
    got = {r["request_id"]: r for r in scoring.score_texts(spark, _requests(spark), vec, root).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for rid, cluster in [(1, 0), (2, 1), (3, 2)]:
        assert got[rid]["score_pred"] == SCORES[cluster]
        assert got[rid]["nsfw_pred"] == (1.0 if cluster == 2 else 0.0)
    classes = [got[rid]["upvote_class_pred"] for rid in (1, 2, 3)]
    assert len(set(classes)) == 3 and all(0.0 <= c <= 5.0 for c in classes)
    for rid in (4, 5):
        assert (got[rid]["score_pred"], got[rid]["nsfw_pred"], got[rid]["upvote_class_pred"]) == (None, None, None)


def test_new_posts_are_scored_when_recent_and_with_tokens(spark, scratch_dir):
    root = _trained_root(spark, scratch_dir)
    vec = vectors(spark, {f"x{c}": v for c, v in CENTERS.items()})
    raw = raw_posts(spark, [raw_post("new", 1, 900, 1000, text="x0", comments=["x0"]), raw_post("old", 1, 500, 1000, text="x1"),
                            raw_post("bare", 1, 900, 1000, text=""), raw_post("late", 2, 1900, 2000, text="x2")])
    log = polls(spark, [(1, "Forum", 300), (2, "Forum", 300)])
    got = {(r["id"], r["poll_id"]): r["score_pred"] for r in scoring.score_new_posts(spark, raw, log, vec, root).collect()}
    assert got == {("new", 1): SCORES[0], ("late", 2): SCORES[2]}


def test_stream_scoring_equals_batch(spark, scratch_dir):
    root = _trained_root(spark, scratch_dir)
    vec = vectors(spark, {f"x{c}": v for c, v in CENTERS.items()})
    requests = _requests(spark)
    landed = os.path.join(scratch_dir, "requests")
    requests.coalesce(1).write.parquet(landed)
    out = os.path.join(scratch_dir, "scored")
    streams.start_score_texts(spark, landed, vec, root, out, os.path.join(scratch_dir, "cp")).awaitTermination()
    streamed = sorted(tuple(r) for r in streams.read_scored_texts(spark, out).collect())
    batch = sorted(tuple(r) for r in scoring.score_texts(spark, requests, vec, root).collect())
    assert streamed == batch
