"""Approximate reports against exact values computed in DuckDB, within their stated bounds."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import duck
from threadlens import jobs
from threadlens.operators.posts import NORMALIZED_POSTS_CTE

LAGS_SQL = f"""WITH {NORMALIZED_POSTS_CTE}
SELECT topic, epoch_us(ingested_at) / 1000000.0 - time AS lag FROM normalized_full"""

AUTHORS_SQL = f"""WITH {NORMALIZED_POSTS_CTE}
SELECT topic, (ingested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, count(DISTINCT author) AS authors
FROM normalized WHERE author IS NOT NULL GROUP BY ALL"""

RATIOS_SQL = """SELECT upvote_ratio FROM post_store
WHERE is_nsfw IS NOT NULL AND upvote_ratio IS NOT NULL AND NOT isnan(upvote_ratio)"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lag_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    lags = {}
    for topic, lag in duck(base).execute(LAGS_SQL).fetchall():
        lags.setdefault(topic, []).append(lag)
    got = {r["topic"]: r for r in jobs.ingest_lag_quantiles(spark, base).collect()}
    assert set(got) == set(lags)
    for topic, values in lags.items():
        ordered = np.sort(np.array(values))
        n = len(ordered)
        assert got[topic]["n"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[topic][col]
            lo = np.searchsorted(ordered, v, "left") + 1
            hi = np.searchsorted(ordered, v, "right")
            assert hi >= lo, "reported value must be one of the lags"
            # A value at 1-based ranks lo..hi covers positions (lo - 1, hi] of the n sorted lags.
            assert hi >= p * n - 0.01 * n and lo - 1 <= p * n + 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_authors_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {(t, d): (n, a) for t, d, n, a in duck(base).execute(AUTHORS_SQL).fetchall()}
    got = {(r["topic"], r["day"]): r for r in jobs.approx_distinct_authors(spark, base).collect()}
    assert set(got) == set(exact)
    for key, (n, authors) in exact.items():
        assert got[key]["n_fetches"] == n
        assert got[key]["authors"] <= n
        assert abs(got[key]["authors"] - authors) <= 0.05 * authors


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_classes_are_consistent(spark, request, which):
    base = request.getfixturevalue(which)
    values = np.sort(np.array([r[0] for r in duck(base).execute(RATIOS_SQL).fetchall()]))
    rows = sorted(jobs.quantile_classes_approx(spark, base).collect(), key=lambda r: r["class"])
    assert sum(r["n"] for r in rows) == len(values)
    for r in rows:
        inside = values[(values >= (r["lower"] if r["lower"] is not None else -np.inf))
                        & (values < (r["upper"] if r["upper"] is not None else np.inf))]
        assert len(inside) == r["n"]
