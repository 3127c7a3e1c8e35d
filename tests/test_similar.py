"""Similar posts against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from threadlens import jobs
from threadlens.operators import embedding as E
from threadlens.operators import posts as PO
from threadlens.operators import similar
from threadlens.operators.similar import nearest_posts
from threadlens.sources.tables import Tables


def exact(texts: dict, posts: dict, k: int) -> dict[int, list[float]]:
    """Similarity at each rank by brute force."""
    unit = np.array([v for v in posts.values() if np.any(v)], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for i, v in texts.items():
        if v is not None and np.any(v):
            out[i] = np.sort(unit @ (np.array(v) / np.linalg.norm(v)))[::-1][:k].tolist()
    return out


def check(got, texts, posts, k, tolerance):
    want, found = exact(texts, posts, k), {}
    for r in got:
        found.setdefault(r["request_id"], {})[r["rank"]] = (r["id"], r["similarity"])
    assert set(found) == set(want)
    for i, best in want.items():
        assert sorted(found[i]) == list(range(1, len(best) + 1))
        ids, values = zip(*[found[i][rank] for rank in sorted(found[i])])
        assert len(set(ids)) == len(ids) and list(values) == sorted(values, reverse=True)
        for post, value, at_best in zip(ids, values, best):
            a, b = np.array(texts[i]), np.array(posts[post])
            assert value == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-9)
            assert value >= at_best - tolerance - 1e-9


@pytest.mark.parametrize("tolerance", [0.0, 0.01])
def test_nearest_posts_match_all_pairs(spark, tolerance):
    rng = random.Random(4)
    posts = {f"p{i}": [rng.gauss(i % 7, 1) for _ in range(5)] for i in range(600)}
    posts |= {f"same{i}": posts["p0"] for i in range(300)} | {"zero": [0.0] * 5}
    texts = {i: [rng.gauss(i % 5, 2) for _ in range(5)] for i in range(40)}
    texts |= {100: posts["p0"], 101: [0.0] * 5, 102: None}
    got = nearest_posts(spark.createDataFrame(list(texts.items()), "request_id long, text_embedded array<double>"),
                        spark.createDataFrame(list(posts.items()), "id string, text_embedded array<double>"),
                        k=7, tolerance=tolerance, width=5).collect()
    check(got, texts, posts, 7, tolerance)


def test_full_cells_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(similar, "POST_BLOCK", 20)
    monkeypatch.setattr(similar, "TEXT_BLOCK", 9)
    rng = random.Random(5)
    posts = {f"p{i}": [1.0, rng.gauss(0, 0.1), rng.gauss(0, 0.1)] for i in range(400)}
    texts = {i: [1.0, rng.gauss(0, 0.1), rng.gauss(0, 0.1)] for i in range(30)}
    got = nearest_posts(spark.createDataFrame(list(texts.items()), "request_id long, text_embedded array<double>"),
                        spark.createDataFrame(list(posts.items()), "id string, text_embedded array<double>"),
                        k=5, tolerance=0.0, width=3).collect()
    check(got, texts, posts, 5, 0.0)


def test_fewer_posts_than_asked_for(spark):
    texts = spark.createDataFrame([(1, [1.0, 0.0])], "request_id long, text_embedded array<double>")
    posts = spark.createDataFrame([("a", [0.0, 2.0]), ("b", [3.0, 0.0])], "id string, text_embedded array<double>")
    assert [tuple(r) for r in nearest_posts(texts, posts, width=2).orderBy("rank").collect()] == [(1, 1, "b", 1.0), (1, 2, "a", 0.0)]
    assert nearest_posts(texts, posts.limit(0), width=2).count() == 0


def test_similar_posts_of_the_tables(spark, odd):
    t = Tables(spark, odd)
    texts = {r["request_id"]: r["text_embedded"] for r in E.embed_texts(t.text_requests(), t.word_vectors()).collect()}
    threads = E.with_thread_tokens(PO.latest_posts(t.submissions(), t.polls())).select("id", "tokens")
    means = E.mean_vectors(E.token_occurrences(threads, ["id"]), ["id"], t.word_vectors())
    check(jobs.similar_posts(spark, odd).collect(), texts, {r["id"]: r["text_embedded"] for r in means.collect()}, 10, 0.01)
