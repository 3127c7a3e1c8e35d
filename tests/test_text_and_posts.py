"""Hand-worked cases for tokenising, embedding, recency, points and time formats."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import polls, raw_post, raw_posts, vectors
from threadlens.functions.text import TOKEN_PATTERN, tokens
from threadlens.functions.timefmt import POINT_TIME_FORMAT, PREVIEW_TIME_FORMAT, format_epoch
from threadlens.operators import embedding as E
from threadlens.operators import points as P
from threadlens.operators import posts as PO
from threadlens.schema import TEXT_REQUESTS

A, B = [1.0, 0.0], [0.0, 1.0]


def test_tokenize_example(spark):
    df = spark.createDataFrame([("Don't pay $3.88... zażółć a_b",)], "text string")
    got = df.select(tokens("text").alias("t")).first()["t"]
    assert got == ["Don", "'", "t", "pay", "$", "3", ".", "88", "...", "zażółć", "a_b"]


def test_tokenize_blank_and_null_give_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("  \t\n ",)], "text string")
    assert [r["t"] for r in df.select(tokens("text").alias("t")).collect()] == [[], [], []]


# Python's \w+|[^\w\s]+ run on ASCII-and-Latin text is the behaviour the pattern reproduces.
_PY = re.compile(r"\w+|[^\w\s]+")


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab Z9_.,!?'\t\nçé€-")), max_size=40))
def test_tokens_equal_python_and_cover_text(spark, text):
    got = spark.createDataFrame([(text,)], "text string").select(tokens("text").alias("t")).first()["t"]
    assert got == _PY.findall(text)
    assert "".join(got) == "".join(text.split())


def test_pattern_is_plain_text():
    assert TOKEN_PATTERN.startswith("[\\p{L}")


def _embed(spark, rows, table):
    raw = raw_posts(spark, rows)
    poll = polls(spark, [(1, "Forum", 300)])
    return {r["id"]: r["text_embedded"] for r in
            E.embed_posts(raw, poll, vectors(spark, table), dim=2).collect()}


def test_mean_over_occurrences_title_ignored(spark):
    rows = [raw_post("p1", 1, 1000, 1000, title="b b", text="a a a", comments=["b"])]
    assert _embed(spark, rows, {"a": A, "b": B})["p1"] == [0.75, 0.25]


def test_unknown_token_counts_as_zeros(spark):
    rows = [raw_post("p1", 1, 1000, 1000, text="a unknown")]
    assert _embed(spark, rows, {"a": A, "b": B})["p1"] == [0.5, 0.0]


def test_null_author_text_and_comment_stub(spark):
    rows = [raw_post("p1", 1, 1000, 1000, text=None, author=None, comments=[None, "b"])]
    assert _embed(spark, rows, {"a": A, "b": B})["p1"] == [0.0, 1.0]


def test_mean_matches_numpy(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(20)]
    table = {w: rng.normal(size=2).astype(np.float32).tolist() for w in words[:15]}
    texts = [" ".join(rng.choice(words, size=rng.integers(1, 30))) for _ in range(10)]
    rows = [raw_post(f"p{i}", 1, 1000, 1000, text=t) for i, t in enumerate(texts)]
    got = _embed(spark, rows, table)
    for i, t in enumerate(texts):
        vecs = [np.array(table.get(w, [0.0, 0.0]), dtype=np.float64) for w in t.split()]
        np.testing.assert_allclose(got[f"p{i}"], np.mean(vecs, axis=0), rtol=1e-12, atol=1e-12)


def test_recency_bounds(spark):
    times = [699, 700, 700.9, 701, 1005]
    raw = raw_posts(spark, [raw_post(f"p{i}", 1, t, 1000) for i, t in enumerate(times)])
    kept = PO.recency_filter(raw, polls(spark, [(1, "Forum", 300)]))
    assert sorted(r["time"] for r in kept.collect()) == [701.0, 1005.0]


def test_normalize_keeps_one_row_per_fetch_and_canonical_topic(spark):
    row = raw_post("p1", 1, 1000, 1000, topic="forum", comments=None)
    raw = raw_posts(spark, [row, row, raw_post("p1", 2, 1000, 1100)])
    out = PO.normalize_posts(raw, polls(spark, [(1, "Forum", 300), (2, "Forum", 300)])).collect()
    assert len(out) == 2
    assert {r["topic"] for r in out} == {"Forum"}
    assert [r["comments"] for r in out if r["poll_id"] == 1] == [[]]


def test_topic_filter_ignores_case(spark):
    raw = raw_posts(spark, [raw_post("p1", 1, 1000, 1000, topic="askanything"),
                            raw_post("p2", 1, 1000, 1000, topic="Other")])
    poll = polls(spark, [(1, "AskAnything", 300)])
    for name in ["AskAnything", "ASKANYTHING", "askanything"]:
        assert [r["id"] for r in PO.topic_filter(raw, poll, name).collect()] == ["p1"]


def test_zero_filled_minutes(spark):
    base = 1_767_225_600  # a whole minute
    pts = spark.createDataFrame([("x", base), ("y", base + 59), ("z", base + 180)], "id string, s long")
    pts = pts.select("id", F.timestamp_seconds("s").alias("ts"))
    out = P.zero_fill(spark, P.bucket_counts(pts, 60), 60).orderBy("bucket_start").collect()
    assert [r["n"] for r in out] == [2, 0, 0, 1]


def test_points_keep_greatest_poll_in_same_second(spark):
    raw = raw_posts(spark, [raw_post("p1", 1, 1000, 1000.2, score=1), raw_post("p1", 2, 1000, 1000.7, score=2)])
    out = P.to_points(raw, polls(spark, [(1, "Forum", 300), (2, "Forum", 300)])).collect()
    assert len(out) == 1 and out[0]["score"] == 2


def test_time_layouts(spark):
    df = spark.createDataFrame([(1704067207.9,)], "t double")
    row = df.select(format_epoch("t", POINT_TIME_FORMAT).alias("a"),
                    format_epoch("t", PREVIEW_TIME_FORMAT).alias("b")).first()
    assert (row["a"], row["b"]) == ("2024-01-01 00:00:07", "2024-01-01, 00:00:07")


def test_zero_filled_counts_sum_to_points(spark, sf001):
    from threadlens import jobs

    total = jobs.arrivals_per_minute(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == jobs.to_points(spark, sf001).count()
    wide = jobs.count_per_interval(spark, sf001, width_s=300)
    assert wide.agg(F.sum("n")).first()[0] == total
    starts = [r["bucket_start"] for r in wide.orderBy("bucket_start").collect()]
    assert all((b - a).total_seconds() == 300 for a, b in zip(starts, starts[1:]))


def test_unknown_listing_type_is_an_error(spark):
    import pytest

    from threadlens.operators import listings as L

    raw = raw_posts(spark, [raw_post("p1", 1, 1000, 1000)])
    with pytest.raises(ValueError):
        L.listing_of(raw, polls(spark, [(1, "Forum", 300)]), "rising", "Forum")


def test_controversial_leaves_out_missing_ratios_and_breaks_ties(spark):
    from threadlens.operators import listings as L

    rows = [raw_post("a", 1, 1000, 1000, ratio=0.5, comments=["x"]),
            raw_post("b", 1, 1000, 1000, ratio=0.5, comments=["x", "y"]),
            raw_post("c", 1, 1000, 1000, ratio=None),
            raw_post("d", 1, 1000, 1000, ratio=float("nan")),
            raw_post("e", 1, 1000, 1000, ratio=0.9)]
    out = L.listing_of(raw_posts(spark, rows), polls(spark, [(1, "Forum", 300)]), "controversial", "forum")
    assert [r["id"] for r in out.orderBy("rank").collect()] == ["b", "a", "e"]


@pytest.mark.parametrize("width", [3, 300])
def test_embeddings_are_as_wide_as_the_word_vectors(spark, width):
    vec = vectors(spark, {"a": [1.0] * width, "b": [float(i) for i in range(width)]})
    requests = spark.createDataFrame([(1, None, "a b")], TEXT_REQUESTS)
    assert E.embed_texts(requests, vec).first()["text_embedded"] == [(1 + i) / 2 for i in range(width)]


def test_word_vectors_of_mixed_width_are_refused(spark):
    requests = spark.createDataFrame([(1, None, "a b")], TEXT_REQUESTS)
    with pytest.raises(ValueError):
        E.embed_texts(requests, vectors(spark, {"a": [1.0], "b": [1.0, 2.0]}))
    with pytest.raises(ValueError):
        E.embed_texts(requests, vectors(spark, {"a": [1.0]}), dim=2)
