"""Choosing settings on held-back train rows, and plain guesses against hand-worked values."""

from __future__ import annotations

import math
import random

import pytest

from builders import store_rows
from threadlens.plans.selection import baseline_report, tune_models


def test_plain_guesses_against_hand_worked_values(spark):
    # Eight train rows and two test rows; the last one's forum has no train row.
    rows = [{"time": i, "score": i % 4, "is_nsfw": i % 2 == 0, "topic": "ab"[i % 2], "upvote_ratio": 0.5} for i in range(8)]
    rows += [{"time": 8, "score": 1, "is_nsfw": True, "topic": "b"}, {"time": 9, "score": 2, "is_nsfw": False, "topic": "c"}]
    got = {(r["model"], r["guess"]): r["value"] for r in baseline_report(store_rows(spark, rows)).collect()}
    # The forum "b" has a mean score of 2 and no flag; "c" falls back to 1.5 and, of two equally common flags, the smaller.
    assert got == pytest.approx({
        ("score", "overall"): 0.5, ("score", "topic"): math.sqrt((1 + 0.25) / 2), ("nsfw", "overall"): 1 / 3,
        ("nsfw", "topic"): 1 / 3, ("upvote_class", "overall"): 1.0, ("upvote_class", "topic"): 1.0})


def test_tuning_reads_train_rows_only_and_chooses_one_setting_each(spark):
    rng = random.Random(2)
    rows = []
    for i in range(100):
        flag = rng.random() < 0.5
        rows.append({"time": i, "score": 3 if flag else 1, "is_nsfw": flag, "upvote_ratio": 0.9 if flag else 0.1,
                     "text_embedded": [1.0 if flag else -1.0, rng.random()] if i < 80 else None})
    candidates = {"score": ("score_reg", (0.001, 0.01)), "nsfw": ("nsfw_reg", (0.0, 0.01)), "upvote_class": ("forest_trees", (2, 3))}
    # A test row has no embedding here, so reading one would fail.
    got = tune_models(store_rows(spark, rows), candidates).collect()
    assert len(got) == 6 and {(r["n_fit"], r["n_judge"]) for r in got} == {(64, 16)}
    for model, (_, values) in candidates.items():
        mine = [r for r in got if r["model"] == model]
        assert [r["setting"] for r in mine if r["chosen"]] == [values[0]]
        assert all(r["value"] == (0.0 if model == "score" else 1.0) for r in mine)
