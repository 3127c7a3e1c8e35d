"""Whole-table jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler (or ``spark-submit`` wrapper) calls.
Each reads the landed tables with their declared schemas through
:class:`~threadlens.sources.tables.Tables` and returns a lazy DataFrame; the
caller decides whether to collect, show or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.models import metrics as M
from threadlens.operators import activity as A
from threadlens.operators import comments as C
from threadlens.operators import embedding as E
from threadlens.operators import listings as L
from threadlens.operators import overlap as OV
from threadlens.operators import points as P
from threadlens.operators import posts as PO
from threadlens.operators import similar as SI
from threadlens.operators import store as ST
from threadlens.operators import validate as V
from threadlens.plans import ingest as IN
from threadlens.plans import scoring as SC
from threadlens.plans import selection as SE
from threadlens.plans import training as T
from threadlens.sources.tables import Tables, tables


# --- posts -----------------------------------------------------------------------

def normalize_posts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Flat post record per distinct fetch."""
    t = tables(spark, base)
    return PO.normalize_posts(t.submissions(), t.polls())


def recency_filter(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Fetches created within one poll interval before their fetch."""
    t = tables(spark, base)
    return PO.recency_filter(t.submissions(), t.polls())


def topic_filter(spark: SparkSession, base: str | Tables, topic: str = "AskAnything") -> DataFrame:
    """Fetches of one forum, matched ignoring case."""
    t = tables(spark, base)
    return PO.topic_filter(t.submissions(), t.polls(), topic)


def latest_posts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Most recent fetch of every post."""
    t = tables(spark, base)
    return PO.latest_posts(t.submissions(), t.polls())


# --- points and activity -------------------------------------------------------------

def to_points(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Metric points of recent fetches."""
    t = tables(spark, base)
    return P.to_points(t.submissions(), t.polls())


def count_per_interval(spark: SparkSession, base: str | Tables, width_s: int = 60) -> DataFrame:
    """Points per fixed-width bucket, zero-filled."""
    t = tables(spark, base)
    return P.count_per_interval(spark, t.submissions(), t.polls(), width_s)


def arrivals_per_minute(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Fetch arrivals per minute, quiet minutes included."""
    t = tables(spark, base)
    return P.arrivals_per_minute(spark, t.submissions(), t.polls())


def batch_stats(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Recent posts and landed comments handed on per poll."""
    t = tables(spark, base)
    return P.batch_stats(t.submissions(), t.polls())


# --- text and embeddings ---------------------------------------------------------------

def tokenize(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Tokens of each free-text request."""
    t = tables(spark, base)
    return E.tokenize(t.text_requests())


def thread_tokens(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Token list of each fetch."""
    t = tables(spark, base)
    return E.thread_tokens(t.submissions(), t.polls())


def drop_tokenless(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Fetches with at least one token."""
    t = tables(spark, base)
    return E.drop_tokenless(t.submissions(), t.polls())


def lookup_vectors(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Word vector of every token occurrence."""
    t = tables(spark, base)
    return E.lookup_vectors(t.submissions(), t.polls(), t.word_vectors())


def embed_posts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Mean word vector of each token-bearing fetch."""
    t = tables(spark, base)
    return E.embed_posts(t.submissions(), t.polls(), t.word_vectors())


def embed_texts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Mean word vector of each free text."""
    t = tables(spark, base)
    return E.embed_texts(t.text_requests(), t.word_vectors())


def token_counts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Vocabulary of the latest fetches with vector coverage."""
    t = tables(spark, base)
    return E.token_counts(t.submissions(), t.polls(), t.word_vectors())


def vector_coverage(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Per-forum share of token occurrences with a vector."""
    t = tables(spark, base)
    return E.vector_coverage(t.submissions(), t.polls(), t.word_vectors())


# --- listings ------------------------------------------------------------------------

def listing_new(spark: SparkSession, base: str | Tables, topic: str = "AskAnything", k: int = 50) -> DataFrame:
    """Newest k current posts of one forum."""
    t = tables(spark, base)
    return L.listing_of(t.submissions(), t.polls(), "new", topic, k)


def listing_hot(spark: SparkSession, base: str | Tables, topic: str = "AskAnything", k: int = 50) -> DataFrame:
    """Trending k current posts of one forum."""
    t = tables(spark, base)
    return L.listing_of(t.submissions(), t.polls(), "hot", topic, k)


def listing_top(spark: SparkSession, base: str | Tables, topic: str = "AskAnything", k: int = 50) -> DataFrame:
    """Highest-scoring k current posts of one forum."""
    t = tables(spark, base)
    return L.listing_of(t.submissions(), t.polls(), "top", topic, k)


def listing_controversial(spark: SparkSession, base: str | Tables, topic: str = "AskAnything",
                          k: int = 50) -> DataFrame:
    """Most divisive k current posts of one forum."""
    t = tables(spark, base)
    return L.listing_of(t.submissions(), t.polls(), "controversial", topic, k)


def listing_per_topic(spark: SparkSession, base: str | Tables, k: int = 10) -> DataFrame:
    """All four listings for every forum, top k each."""
    t = tables(spark, base)
    return L.listing_per_topic(t.submissions(), t.polls(), k)


# --- activity reports ----------------------------------------------------------------

def created_per_hour(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Current posts created per forum and hour."""
    t = tables(spark, base)
    return A.created_per_hour(t.submissions(), t.polls())


def topic_daily_activity(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Daily ingest activity per forum."""
    t = tables(spark, base)
    return A.topic_daily_activity(t.submissions(), t.polls())


def author_activity(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Posts, total score and active period per author."""
    t = tables(spark, base)
    return A.author_activity(t.submissions(), t.polls())


def poll_stats(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Health of every poll."""
    t = tables(spark, base)
    return A.poll_stats(t.submissions(), t.polls())


def ingest_lag(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Creation-to-fetch wait per forum and day."""
    t = tables(spark, base)
    return A.ingest_lag(t.submissions(), t.polls())


def ingest_lag_quantiles(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Approximate lag percentiles per forum."""
    t = tables(spark, base)
    return A.ingest_lag_quantiles(t.submissions(), t.polls())


def approx_distinct_authors(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Approximate distinct authors per forum and day."""
    t = tables(spark, base)
    return A.approx_distinct_authors(t.submissions(), t.polls())


def refetch_stats(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Fetch count and score movement per post."""
    t = tables(spark, base)
    return A.refetch_stats(t.submissions())


def format_time(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Creation times of fetches rendered in the points and preview layouts."""
    t = tables(spark, base)
    return PO.format_times(t.submissions())


def validate_submissions(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Broken record rules per fetch."""
    t = tables(spark, base)
    return V.validate_submissions(t.submissions(), t.polls())


# --- comment dump --------------------------------------------------------------------

def latest_comments(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Latest crawl of each comment."""
    t = tables(spark, base)
    return C.latest_comments(t.post_comments())


def attach_comments(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Ordered comment bodies of each fetched post from the dump."""
    t = tables(spark, base)
    return C.attach_comments(t.submissions(), t.post_comments())


def comment_thread_stats(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Per-post statistics of the comment dump."""
    t = tables(spark, base)
    return C.comment_thread_stats(t.post_comments())


# --- post store reads ----------------------------------------------------------------

def store_scan(spark: SparkSession, base: str | Tables) -> DataFrame:
    """The post store with its declared schema."""
    return tables(spark, base).post_store()


def count_posts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Number of stored rows."""
    return ST.count_posts(tables(spark, base).post_store())


def preview(spark: SparkSession, base: str | Tables) -> DataFrame:
    """First ten stored posts by creation time."""
    return ST.preview(tables(spark, base).post_store())


def sql_view(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Training columns selected through SQL from the store view."""
    return ST.sql_view(spark, tables(spark, base).post_store())


# --- training frame and models -------------------------------------------------------

def feature_frame(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Training frame of the post store."""
    return T.feature_frame(tables(spark, base).post_store())


def labeled_frame(spark: SparkSession, base: str | Tables, target: str = "score") -> DataFrame:
    """One target of the training frame as the label."""
    return T.labeled_frame(tables(spark, base).post_store(), target)


def row_index(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Contiguous position of each training row in (time, id, ingested_at) order."""
    return T.row_positions(tables(spark, base).post_store()).drop("part")


def ordered_split(spark: SparkSession, base: str | Tables, ratio: float = T.TRAIN_RATIO) -> DataFrame:
    """Ordered, non-random train/test split of the training rows."""
    return T.row_positions(tables(spark, base).post_store(), ratio)


def split_counts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Total, train and test row counts of the ordered split."""
    return T.split_counts(tables(spark, base).post_store())


def quantile_classes(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Up-vote ratio classes at exact sextiles."""
    return T.quantile_classes(tables(spark, base).post_store())


def quantile_classes_approx(spark: SparkSession, base: str | Tables, relative_error: float = 0.001) -> DataFrame:
    """Up-vote ratio classes at approximate sextiles."""
    return T.quantile_classes(tables(spark, base).post_store(), exact=False, relative_error=relative_error)


def fit_score_model(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Score predictions of the test rows (each distinct score a class)."""
    return T.fit_and_predict(tables(spark, base).post_store(), "score")


def fit_flag_model(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Adult-flag predictions of the test rows (one-vs-rest)."""
    return T.fit_and_predict(tables(spark, base).post_store(), "nsfw")


def fit_ratio_model(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Ratio-class predictions of the test rows (random forest)."""
    return T.fit_and_predict(tables(spark, base).post_store(), "upvote_class")


def prediction_table(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Per model and test row: true target and prediction of freshly trained models."""
    split = T.ordered_split(tables(spark, base).post_store())
    pred = T.prediction_table(split, T.fit_models(split))
    return pred.select("model", "idx", "id", "label", "prediction")


def _single_model_predictions(spark: SparkSession, base: str | Tables, model: str) -> DataFrame:
    split = T.ordered_split(tables(spark, base).post_store(), cuts=None if model == "upvote_class" else [])
    return T.prediction_table(split, T.fit_models(split, [model]))


def eval_rmse(spark: SparkSession, base: str | Tables) -> DataFrame:
    """RMSE of the score model on the test rows."""
    return M.rmse(_single_model_predictions(spark, base, "score"))


def eval_f1(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Support-weighted F1 of the flag model on the test rows."""
    return M.weighted_f1(_single_model_predictions(spark, base, "nsfw"))


def eval_accuracy(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Accuracy of the ratio-class model on the test rows."""
    return M.accuracy(_single_model_predictions(spark, base, "upvote_class"))


def train_report(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Fit the three models and report one test metric each."""
    return T.train_report(tables(spark, base).post_store())


def eval_by_topic(spark: SparkSession, base: str | Tables) -> DataFrame:
    """The three test metrics per forum."""
    split = T.ordered_split(tables(spark, base).post_store())
    return T.eval_by_topic(T.prediction_table(split, T.fit_models(split)))


def retrain_and_save(spark: SparkSession, base: str | Tables, model_root: str) -> DataFrame:
    """Fit the three models and commit them, with the ratio cuts, as a new version."""
    return T.retrain_and_save(spark, tables(spark, base).post_store(), model_root)[0]


def evaluate_saved(spark: SparkSession, base: str | Tables, model_root: str) -> DataFrame:
    """Metrics of the newest saved version on the current test split."""
    return T.evaluate_saved(spark, tables(spark, base).post_store(), model_root)


def model_drift(spark: SparkSession, base: str | Tables, model_root: str) -> DataFrame:
    """Metrics of every saved version on the posts newer than its train rows, by day."""
    return T.model_drift(spark, tables(spark, base).post_store(), model_root)


def train_or_load(spark: SparkSession, base: str | Tables, model_root: str, mode: str = "auto") -> DataFrame:
    """Train and save when no complete version exists, else evaluate the saved one."""
    return T.train_or_load(spark, tables(spark, base).post_store(), model_root, mode)


# --- further reports -----------------------------------------------------------------

def comment_activity_per_hour(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Comments per forum and hour of writing."""
    t = tables(spark, base)
    return C.comment_activity_per_hour(t.submissions(), t.polls(), t.post_comments())


def topic_top_tokens(spark: SparkSession, base: str | Tables, k: int = 10, min_count: int = 5) -> DataFrame:
    """Per forum, the tokens most over-represented against the corpus."""
    t = tables(spark, base)
    return E.topic_top_tokens(t.submissions(), t.polls(), k, min_count)


def missed_posts(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Posts per forum and creation hour that no poll fetched while recent."""
    t = tables(spark, base)
    return A.missed_posts(t.submissions(), t.polls())


# --- jobs that write (paths given by the caller) --------------------------------------

def ingest(spark: SparkSession, base: str | Tables, landed_path: str, store_path: str, points_path: str,
           quarantine_path: str, run_id: str, fmt: str = "json") -> DataFrame:
    """The ingest job over landed dumps: points and embedded posts, idempotent per ``run_id``."""
    t = tables(spark, base)
    return IN.ingest_landed(spark, landed_path, t.polls(), t.word_vectors(), store_path, points_path,
                            quarantine_path, run_id, fmt)


def backfill(spark: SparkSession, base: str | Tables, store_path: str, first=None, last=None) -> DataFrame:
    """Rebuild the store's rows for creation dates in ``[first, last]`` from the landed posts."""
    t = tables(spark, base)
    return IN.backfill_store(spark, t.submissions(), t.polls(), t.word_vectors(), store_path, first, last)


def score_texts(spark: SparkSession, base: str | Tables, model_root: str) -> DataFrame:
    """Predictions for each free-text request with the newest saved model version."""
    t = tables(spark, base)
    return SC.score_texts(spark, t.text_requests(), t.word_vectors(), model_root)


def score_new_posts(spark: SparkSession, base: str | Tables, model_root: str) -> DataFrame:
    """Predictions for each recent, token-bearing fetch with the newest saved model version."""
    t = tables(spark, base)
    return SC.score_new_posts(spark, t.submissions(), t.polls(), t.word_vectors(), model_root)


# --- likeness --------------------------------------------------------------------------

def similar_posts(spark: SparkSession, base: str | Tables, k: int = 10) -> DataFrame:
    """The posts most like each free text."""
    t = tables(spark, base)
    return SI.similar_posts(t.text_requests(), t.submissions(), t.polls(), t.word_vectors(), k)


def topic_overlap(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Pairs of forums with common users, and how many."""
    t = tables(spark, base)
    return OV.topic_overlap(t.submissions(), t.polls(), t.post_comments())


# --- judging models ----------------------------------------------------------------------

def baseline_report(spark: SparkSession, base: str | Tables) -> DataFrame:
    """The test metrics of plain guesses, to compare trained models with."""
    return SE.baseline_report(tables(spark, base).post_store())


def tune_models(spark: SparkSession, base: str | Tables) -> DataFrame:
    """Metrics of several settings of each model on held-back train rows, and the best."""
    return SE.tune_models(tables(spark, base).post_store())
