"""Whole-table jobs against their DuckDB reference SQL on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from threadlens import jobs
from threadlens.operators import activity as A
from threadlens.operators import comments as C
from threadlens.operators import embedding as E
from threadlens.operators import listings as L
from threadlens.operators import overlap as OV
from threadlens.operators import store as ST
from threadlens.operators import quantiles as Q
from threadlens.operators import validate as V
from threadlens.plans import selection as SE
from threadlens.plans import training as T
from threadlens.operators import points as P
from threadlens.operators import posts as PO

CASES = {
    "normalize_posts": (jobs.normalize_posts, PO.NORMALIZE_POSTS_SQL),
    "recency_filter": (jobs.recency_filter, PO.RECENCY_FILTER_SQL),
    "topic_filter": (jobs.topic_filter, PO.TOPIC_FILTER_SQL),
    "latest_posts": (jobs.latest_posts, PO.LATEST_POSTS_SQL),
    "to_points": (jobs.to_points, P.TO_POINTS_SQL),
    "count_per_interval": (jobs.count_per_interval, P.COUNT_PER_MINUTE_SQL),
    "arrivals_per_minute": (jobs.arrivals_per_minute, P.ARRIVALS_PER_MINUTE_SQL),
    "batch_stats": (jobs.batch_stats, P.BATCH_STATS_SQL),
    "tokenize": (jobs.tokenize, E.TOKENIZE_SQL),
    "thread_tokens": (jobs.thread_tokens, E.THREAD_TOKENS_SQL),
    "drop_tokenless": (jobs.drop_tokenless, E.DROP_TOKENLESS_SQL),
    "lookup_vectors": (jobs.lookup_vectors, E.LOOKUP_VECTORS_SQL),
    "embed_posts": (jobs.embed_posts, E.EMBED_POSTS_SQL),
    "embed_texts": (jobs.embed_texts, E.EMBED_TEXTS_SQL),
    "token_counts": (jobs.token_counts, E.TOKEN_COUNTS_SQL),
    "vector_coverage": (jobs.vector_coverage, E.VECTOR_COVERAGE_SQL),
    "listing_new": (jobs.listing_new, L.LISTING_NEW_SQL),
    "listing_hot": (jobs.listing_hot, L.LISTING_HOT_SQL),
    "listing_top": (jobs.listing_top, L.LISTING_TOP_SQL),
    "listing_controversial": (jobs.listing_controversial, L.LISTING_CONTROVERSIAL_SQL),
    "listing_per_topic": (jobs.listing_per_topic, L.LISTING_PER_TOPIC_SQL),
    "created_per_hour": (jobs.created_per_hour, A.CREATED_PER_HOUR_SQL),
    "topic_daily_activity": (jobs.topic_daily_activity, A.TOPIC_DAILY_ACTIVITY_SQL),
    "author_activity": (jobs.author_activity, A.AUTHOR_ACTIVITY_SQL),
    "poll_stats": (jobs.poll_stats, A.POLL_STATS_SQL),
    "ingest_lag": (jobs.ingest_lag, A.INGEST_LAG_SQL),
    "refetch_stats": (jobs.refetch_stats, A.REFETCH_STATS_SQL),
    "missed_posts": (jobs.missed_posts, A.MISSED_POSTS_SQL),
    "format_time": (jobs.format_time, PO.FORMAT_TIME_SQL),
    "validate_submissions": (jobs.validate_submissions, V.VALIDATE_SUBMISSIONS_SQL),
    "latest_comments": (jobs.latest_comments, C.LATEST_COMMENTS_SQL),
    "attach_comments": (jobs.attach_comments, C.ATTACH_COMMENTS_SQL),
    "comment_thread_stats": (jobs.comment_thread_stats, C.COMMENT_THREAD_STATS_SQL),
    "comment_activity_per_hour": (jobs.comment_activity_per_hour, C.COMMENT_ACTIVITY_PER_HOUR_SQL),
    "topic_top_tokens": (jobs.topic_top_tokens, E.TOPIC_TOP_TOKENS_SQL),
    "topic_overlap": (jobs.topic_overlap, OV.TOPIC_OVERLAP_SQL),
    "baseline_report": (jobs.baseline_report, SE.BASELINE_REPORT_SQL),
    "store_scan": (jobs.store_scan, ST.STORE_SCAN_SQL),
    "count_posts": (jobs.count_posts, ST.COUNT_POSTS_SQL),
    "preview": (jobs.preview, ST.PREVIEW_SQL),
    "sql_view": (jobs.sql_view, ST.SQL_VIEW_SQL),
    "feature_frame": (jobs.feature_frame, T.FEATURE_FRAME_SQL),
    "labeled_frame": (jobs.labeled_frame, T.LABELED_FRAME_SCORE_SQL),
    "row_index": (jobs.row_index, T.ROW_INDEX_SQL),
    "ordered_split": (jobs.ordered_split, T.ORDERED_SPLIT_SQL),
    "split_counts": (jobs.split_counts, T.SPLIT_COUNTS_SQL),
    "quantile_classes": (jobs.quantile_classes, Q.QUANTILE_CLASSES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base), sql)
