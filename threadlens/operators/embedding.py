"""Token lists, word-vector lookup and mean embeddings.

A post's embedding is the element-wise mean of its token vectors over every
token occurrence in the body and the comments (repeats count; the title does
not). A token missing from the vector table counts as zeros and stays in the
denominator.

Plan shape: token occurrences are exploded as narrow ``(key, token)`` rows,
joined to the vector table on ``token`` and summed per key. The vector table
grows with the vocabulary, not with the data, so Spark's size-checked
broadcast (``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by
adaptive execution) normally makes the join map-side; the aggregation then
collapses each post to one row per partition before the only shuffle. When
the vocabulary outgrows the threshold, the join falls back to sort-merge and
adaptive skew-join handling splits the partitions of very frequent tokens.
The embedding is joined back to the post rows by key, never carrying the
post's text through the explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import thread_tokens as thread_tokens_expr
from threadlens.functions.text import tokens as tokens_expr
from threadlens.operators.posts import NORMALIZED_POSTS_CTE, flatten_raw, latest_posts
from threadlens.schema import VECTOR_DIM


def token_occurrences(df: DataFrame, key: list[str], tokens_col: str = "tokens",
                      with_pos: bool = False) -> DataFrame:
    """One narrow row per token occurrence: ``key`` (+ ``pos``) and ``token``."""
    if with_pos:
        return df.select(*key, F.posexplode(tokens_col).alias("pos", "token"))
    return df.select(*key, F.explode(tokens_col).alias("token"))


def vector_width(vectors: DataFrame, expected: int | None = None) -> int:
    """Number of components of every vector in the table.

    Raises ValueError when vectors differ in width, or from ``expected``. An
    empty table has the expected width, or the declared tables' one.
    """
    size = F.size("vector")
    narrowest, widest = vectors.where(F.col("vector").isNotNull()).agg(F.min(size), F.max(size)).first()
    if widest is None:
        return expected or VECTOR_DIM
    if narrowest != widest or widest != (expected or widest):
        raise ValueError(f"word vectors have {narrowest} to {widest} components"
                         + (f"; expected {expected}" if expected else ""))
    return widest


def mean_vectors(occurrences: DataFrame, key: list[str], vectors: DataFrame,
                 dim: int | None = None) -> DataFrame:
    """Mean vector per key over its token occurrences; unknown tokens are zeros.

    Output: ``key``, ``n_tokens`` and ``text_embedded``, as wide as the word
    vectors, which must have ``dim`` components if that is given. Keys without
    occurrences do not appear.
    """
    dim = vector_width(vectors, dim)
    joined = occurrences.join(vectors.select("token", "vector"), "token", "left")
    sums = [F.sum(F.get(F.col("vector"), i).cast("double")).alias(f"_s{i}") for i in range(dim)]
    agg = joined.groupBy(*key).agg(F.count(F.lit(1)).alias("n_tokens"), *sums)
    mean = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.col("n_tokens") for i in range(dim)])
    return agg.select(*key, "n_tokens", mean.alias("text_embedded"))


def with_thread_tokens(posts: DataFrame) -> DataFrame:
    """Adds ``tokens``: body tokens then each comment's tokens, repeats kept."""
    return posts.withColumn("tokens", thread_tokens_expr("text", "comments"))


# --- whole-table operators -----------------------------------------------------------

def tokenize(requests: DataFrame) -> DataFrame:
    """Tokens of each distinct free-text request, in text order."""
    return (requests.dropDuplicates(["request_id"])
            .select("request_id", tokens_expr("text").alias("tokens")))


def thread_tokens(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Token list of every fetch: body, then each comment in order."""
    return (flatten_raw(raw).select("id", "poll_id", "text", "comments").dropDuplicates(["id", "poll_id"])
            .select("id", "poll_id", thread_tokens_expr("text", "comments").alias("tokens")))


def drop_tokenless(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Fetches holding at least one token, with their token count.

    Tokens are counted on the scan side, so only ``(id, poll_id, n_tokens)``
    crosses the de-duplicating shuffle, never the text.
    """
    narrow = flatten_raw(raw).select("id", "poll_id", "text", "comments")
    counted = narrow.select("id", "poll_id",
                            F.size(thread_tokens_expr("text", "comments")).cast("long").alias("n_tokens"))
    return counted.filter(F.col("n_tokens") >= 1).dropDuplicates(["id", "poll_id"])


def lookup_vectors(raw: DataFrame, polls: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every token occurrence of every fetch with its word vector (null when unknown)."""
    occ = token_occurrences(thread_tokens(raw, polls), ["id", "poll_id"], with_pos=True)
    joined = occ.join(vectors.select("token", "vector"), "token", "left")
    return joined.select("id", "poll_id", "pos", "token", "vector")


def embed_posts(raw: DataFrame, polls: DataFrame, vectors: DataFrame,
                dim: int | None = None) -> DataFrame:
    """Mean word vector of each token-bearing fetch.

    Landed copies of a fetch are identical and a mean is unchanged when every
    occurrence counts c times, so no de-duplicating shuffle of the text is
    needed: the only shuffle carries one partial sum per fetch and partition.
    """
    narrow = flatten_raw(raw).select("id", "poll_id", "text", "comments")
    flat = narrow.select("id", "poll_id", thread_tokens_expr("text", "comments").alias("tokens"))
    occ = token_occurrences(flat, ["id", "poll_id"])
    return mean_vectors(occ, ["id", "poll_id"], vectors, dim).select("id", "poll_id", "text_embedded")


def embed_texts(requests: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """Mean word vector of each distinct free text; null (row kept) when it has no token."""
    toks = tokenize(requests)
    means = mean_vectors(token_occurrences(toks, ["request_id"]), ["request_id"], vectors, dim)
    out = toks.select("request_id", F.size("tokens").cast("long").alias("n_tokens"))
    return (out.join(means.select("request_id", "text_embedded"), "request_id", "left")
            .select("request_id", "n_tokens", "text_embedded"))


def token_counts(raw: DataFrame, polls: DataFrame, vectors: DataFrame) -> DataFrame:
    """Corpus vocabulary over each post's latest fetch: occurrences, posts, known or not.

    A post's tokens lie in one row, which also lists each distinct one once, so
    both counts are sums per token: a task holds the vocabulary, not a group for
    every post and token.
    """
    posts = with_thread_tokens(latest_posts(raw, polls, ["id", "text", "comments"])).select("tokens")
    listed = posts.select(F.explode(F.array(
        F.struct("tokens", F.lit(1).alias("n"), F.lit(0).alias("n_posts")),
        F.struct(F.array_distinct("tokens").alias("tokens"), F.lit(0).alias("n"), F.lit(1).alias("n_posts")))).alias("l"))
    vocab = (listed.select(F.explode("l.tokens").alias("token"), "l.n", "l.n_posts")
             .groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_posts").alias("n_posts")))
    known = vectors.select("token", F.lit(True).alias("has_vector"))
    return (vocab.join(known, "token", "left")
            .select("token", "n", "n_posts", F.coalesce(F.col("has_vector"), F.lit(False)).alias("has_vector")))


def vector_coverage(raw: DataFrame, polls: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per forum, the share of token occurrences (latest fetch per post) with a vector.

    One pass: ``explode_outer`` keeps token-less posts as a row with a null
    token, so posts, occurrences and known occurrences are counted together.
    """
    posts = with_thread_tokens(latest_posts(raw, polls, ["id", "topic", "text", "comments"]))
    occ = posts.select("topic", "id", F.explode_outer("tokens").alias("token"))
    known = vectors.select("token", F.lit(1).alias("known"))
    out = (occ.join(known, "token", "left")
           .groupBy("topic")
           .agg(F.countDistinct("id").alias("n_posts"),
                F.count("token").alias("n_tokens"),
                F.count("known").alias("n_known")))
    return out.select("topic", "n_posts", "n_tokens", "n_known",
                      F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")).alias("coverage"))


def topic_top_tokens(raw: DataFrame, polls: DataFrame, k: int = 10, min_count: int = 5) -> DataFrame:
    """Per forum, the ``k`` tokens most over-represented against the whole corpus.

    Over each post's latest fetch: ``lift = (n / n_topic) / (n_corpus_token / n_corpus)``,
    computed as one division of two products of doubles, for tokens
    occurring at least ``min_count`` times in the forum. Ranked by lift, then
    occurrences, then token; ``rank`` runs 1..k per forum. A per-forum
    ``row_number`` filtered to ``<= k`` keeps only k rows per forum and
    partition before the final shuffle.
    """
    posts = with_thread_tokens(latest_posts(raw, polls, ["id", "topic", "text", "comments"]))
    posts = posts.filter(F.col("topic").isNotNull())
    per = token_occurrences(posts.select("topic", "tokens"), ["topic"]).groupBy("topic", "token").agg(
        F.count(F.lit(1)).alias("n"))
    per = per.persist()
    corpus_token = per.groupBy("token").agg(F.sum("n").alias("n_token"))
    topic_total = per.groupBy("topic").agg(F.sum("n").alias("n_topic"))
    n_all = per.agg(F.sum("n")).first()[0] or 0
    scored = (per.filter(F.col("n") >= min_count)
              .join(corpus_token, "token").join(topic_total, "topic")
              .withColumn("lift", F.col("n").cast("double") * F.lit(float(n_all))
                          / (F.col("n_topic").cast("double") * F.col("n_token"))))
    w = Window.partitionBy("topic").orderBy(F.col("lift").desc(), F.col("n").desc(), F.col("token").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("topic", F.col("rank").cast("int"), "token", F.col("n").cast("long"), "lift")


# --- Reference SQL (DuckDB) ----------------------------------------------------------

#: Tokenizer pattern in DuckDB (RE2 dialect); the same runs as the Spark pattern.
_DUCK_TOKEN = r"'[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]+'"


def duck_tokens(expr: str) -> str:
    return f"coalesce(regexp_extract_all({expr}, {_DUCK_TOKEN}), []::VARCHAR[])"


DUCK_THREAD_TOKENS = ("flatten(list_transform(list_concat([text], comments), "
                f"lambda t: {duck_tokens('t')}))")


def duck_mean(dim: int = VECTOR_DIM) -> str:
    parts = [f"coalesce(sum(v.vector[{i + 1}]::DOUBLE), 0) / count(*)" for i in range(dim)]
    return "[" + ", ".join(parts) + "]"


THREAD_CTE = NORMALIZED_POSTS_CTE + f""",
thread AS (SELECT id, poll_id, {DUCK_THREAD_TOKENS} AS tokens FROM normalized),
occ AS (SELECT id, poll_id, unnest(tokens) AS token FROM thread)"""

TOKENIZE_SQL = f"""SELECT request_id, {duck_tokens('text')} AS tokens
FROM (SELECT DISTINCT ON (request_id) * FROM text_requests)"""

THREAD_TOKENS_SQL = f"""WITH {THREAD_CTE}
SELECT id, poll_id, tokens FROM thread"""

DROP_TOKENLESS_SQL = f"""WITH {THREAD_CTE}
SELECT id, poll_id, len(tokens)::BIGINT AS n_tokens FROM thread WHERE len(tokens) >= 1"""

LOOKUP_VECTORS_SQL = f"""WITH {THREAD_CTE},
occ_pos AS (SELECT id, poll_id, unnest(range(len(tokens))) AS pos, unnest(tokens) AS token FROM thread)
SELECT o.id, o.poll_id, o.pos::INTEGER AS pos, o.token, v.vector
FROM occ_pos o LEFT JOIN word_vectors v ON v.token = o.token"""

EMBED_POSTS_SQL = f"""WITH {THREAD_CTE}
SELECT o.id, o.poll_id, {duck_mean()} AS text_embedded
FROM occ o LEFT JOIN word_vectors v ON v.token = o.token
GROUP BY o.id, o.poll_id"""

EMBED_TEXTS_SQL = f"""WITH req AS (
    SELECT request_id, {duck_tokens('text')} AS tokens
    FROM (SELECT DISTINCT ON (request_id) * FROM text_requests)
),
occ AS (SELECT request_id, unnest(tokens) AS token FROM req),
means AS (
    SELECT o.request_id, {duck_mean()} AS text_embedded
    FROM occ o LEFT JOIN word_vectors v ON v.token = o.token GROUP BY o.request_id
)
SELECT r.request_id, len(r.tokens)::BIGINT AS n_tokens, m.text_embedded
FROM req r LEFT JOIN means m USING (request_id)"""

_LATEST_THREAD_CTE = NORMALIZED_POSTS_CTE + f""",
lthread AS (SELECT id, topic, {DUCK_THREAD_TOKENS} AS tokens FROM latest),
locc AS (SELECT id, topic, unnest(tokens) AS token FROM lthread)"""

TOKEN_COUNTS_SQL = f"""WITH {_LATEST_THREAD_CTE}
SELECT o.token, count(*) AS n, count(DISTINCT o.id) AS n_posts,
       bool_or(v.token IS NOT NULL) AS has_vector
FROM locc o LEFT JOIN word_vectors v ON v.token = o.token
GROUP BY o.token"""

VECTOR_COVERAGE_SQL = f"""WITH {_LATEST_THREAD_CTE},
tok AS (
    SELECT o.topic, count(*) AS n_tokens, count(v.token) AS n_known
    FROM locc o LEFT JOIN word_vectors v ON v.token = o.token GROUP BY o.topic
),
p AS (SELECT topic, count(*) AS n_posts FROM lthread GROUP BY topic)
SELECT p.topic, p.n_posts, coalesce(t.n_tokens, 0) AS n_tokens, coalesce(t.n_known, 0) AS n_known,
       CASE WHEN coalesce(t.n_tokens, 0) > 0 THEN t.n_known / t.n_tokens END AS coverage
FROM p LEFT JOIN tok t ON t.topic IS NOT DISTINCT FROM p.topic"""

TOPIC_TOP_TOKENS_SQL = f"""WITH {_LATEST_THREAD_CTE},
per AS (SELECT topic, token, count(*) AS n FROM locc WHERE topic IS NOT NULL GROUP BY ALL),
tok AS (SELECT token, sum(n) AS n_token FROM per GROUP BY token),
tt AS (SELECT topic, sum(n) AS n_topic FROM per GROUP BY topic),
tot AS (SELECT sum(n) AS n_all FROM per),
sc AS (
    SELECT topic, token, per.n,
           (per.n * tot.n_all)::DOUBLE / (tt.n_topic * tok.n_token)::DOUBLE AS lift
    FROM per JOIN tok USING (token) JOIN tt USING (topic), tot
    WHERE per.n >= 5
)
SELECT topic, rank::INTEGER AS rank, token, n::BIGINT AS n, lift FROM (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY lift DESC, n DESC, token) AS rank FROM sc
) WHERE rank <= 10"""
