"""Refreshing targets, embedding the store anew, and migrating it."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from builders import polls, store_rows
from threadlens.plans import maintenance as M

DAY = 86_400


def files(path: str) -> dict[str, float]:
    found = (os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet"))
    return {name: os.stat(name).st_mtime_ns for name in found}


def test_migration_pairs_every_row_and_shows_differences(spark, scratch_dir):
    odd = [{"id": "1", "upvote_ratio": math.nan, "text": "line\nbreak   é", "comments": ["", None], "ingested_at": 5.000001},
           {"id": "2", "author": None, "upvote_ratio": None, "is_nsfw": None, "text_embedded": [0.1, -0.0, 1e-300]}]
    rows = store_rows(spark, odd + [{"id": "3", "time": DAY, "ingested_at": 9}] * 3)
    path = os.path.join(scratch_dir, "source")
    rows.write.parquet(path)
    target = M.json_documents(os.path.join(scratch_dir, "target"))
    got = M.migrate_store(spark, M.Place("parquet", {"path": path}), target).orderBy("created_date").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 2, 0, 0), (3, 3, 0, 0)]

    # A changed row, and two of three equal ones dropped.
    worse = rows.filter("id <> '3'").withColumn("score", F.when(F.col("id") == "1", 5).otherwise(F.col("score")))
    worse = worse.unionByName(rows.filter("id = '3'").limit(1))
    got = M.compare_stores(rows, worse).orderBy("created_date").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 2, 1, 1), (3, 1, 2, 0)]
    assert M.compare_stores(worse, rows).agg(F.sum("n_extra")).first()[0] == 3
