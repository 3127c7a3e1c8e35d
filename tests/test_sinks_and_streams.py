"""Sinks (store, keyed store, points, landed dumps) and streams against their batch results."""

from __future__ import annotations

import datetime as dt
import os

from builders import polls, raw_post, raw_posts, vectors
from threadlens.sources.landed import land, read_landed
from threadlens.streaming import ingest as streams

A, B = [1.0, 0.0], [0.0, 1.0]
DAY = 86_400


def rows_equal(got, want) -> bool:
    return sorted(map(repr, got)) == sorted(map(repr, want))


def fetch_key(row) -> tuple:
    return (row["id"], row["poll_id"])


def _inputs(spark):
    rows = [
        raw_post("p1", 1, 1000, 1100, text="a b"),
        raw_post("p2", 1, 1050, 1100, text="b"),
        raw_post("p3", 1, 10, 1100, text="a"),              # too old: a point-free, store-free row
        raw_post("p1", 2, 1000, 1200, text="a b", score=5),  # re-fetch, still recent
        raw_post("p4", 3, 2 * DAY, 2 * DAY + 60, text="   "),  # recent but token-less
        raw_post("p5", 3, 2 * DAY + 10, 2 * DAY + 60, text="b b"),
    ]
    rows.append(rows[0])  # a replayed copy
    return (raw_posts(spark, rows),
            polls(spark, [(1, "Forum", 300), (2, "Forum", 300), (3, "Other", 300)]),
            vectors(spark, {"a": A, "b": B}))


def test_landed_round_trip_and_quarantine(spark, scratch_dir):
    raw, _, _ = _inputs(spark)
    landed = os.path.join(scratch_dir, "landed")
    land(raw, landed)
    with open(os.path.join(landed, "part-zz-broken.json"), "w") as fh:
        fh.write('{"id": "bad", "score": "not a number"\n')  # made-up corrupt line
    quarantine = os.path.join(scratch_dir, "quarantine")
    back = read_landed(spark, landed, "json", quarantine)
    assert rows_equal(back.collect(), raw.collect())
    assert spark.read.parquet(quarantine).count() == 1


def test_new_posts_and_minute_counts_keep_polls_logged_late(spark, scratch_dir):
    polls_path, landed = os.path.join(scratch_dir, "polls"), os.path.join(scratch_dir, "landed")
    polls(spark, [(1, "Forum", 300)]).write.parquet(polls_path)

    def run() -> tuple[list, list]:
        out = []
        for name, start, read in (("new", streams.start_new_posts, streams.read_new_posts),
                                  ("counts", streams.start_minute_counts, streams.read_minute_counts)):
            path = os.path.join(scratch_dir, name)
            start(spark, landed, lambda: spark.read.parquet(polls_path), path, f"{path}_checkpoint").awaitTermination()
            out.append(read(spark, path).collect())
        return sorted(r["id"] for r in out[0]), sorted(r["n"] for r in out[1])

    land(raw_posts(spark, [raw_post("p1", 1, 1000, 1100), raw_post("p2", 2, 1000, 1100), raw_post("p3", 2, 10, 1100),
                           raw_post("later", 1, 10, 9000)]).coalesce(1), landed)
    assert run() == (["p1"], [1])
    polls(spark, [(2, "Forum", 300)]).write.mode("append").parquet(polls_path)
    for at in (20_000, 30_000):
        land(raw_posts(spark, [raw_post("later", 1, 10, at)]).coalesce(1), landed)
        assert run() == (["p1", "p2"], [2])
