"""The posts most like each free text, found cell by cell.

Post embeddings are dealt into cells around a few learned centres. A text is
first compared with the posts of the cells nearest to it. Of every other cell,
the angle between text and centre, less the cell's radius, tells how similar its
posts can be at most; only cells that can beat the posts found so far are
searched. Leaving out cells that could win by no more than ``tolerance`` bounds
the error of every single row, whatever the data look like.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.embedding import embed_texts, mean_vectors, token_occurrences, vector_width, with_thread_tokens
from threadlens.operators.posts import latest_posts
from threadlens.session import require_checkpoint_dir

#: Most cells, embeddings sampled for each to learn its centre, and cells that every text is compared with.
MOST_CELLS, SAMPLED, FIRST_CELLS = 1024, 16, 2
#: Posts of a cell, and texts, that are compared at once.
POST_BLOCK, TEXT_BLOCK = 4096, 4096


def _dot(a: str, b: str, width: int) -> Column:
    return reduce(add, [F.get(a, i) * F.get(b, i) for i in range(width)])


def _directions(df: DataFrame, key: str, width: int) -> DataFrame:
    """``key`` and ``v``, the embedding at unit length; null and zero embeddings are left out."""
    size = F.sqrt(_dot("text_embedded", "text_embedded", width))
    known = df.select(key, "text_embedded", size.alias("size")).filter("size > 0")
    return known.select(key, F.transform("text_embedded", lambda x: x / F.col("size")).alias("v"))


def learn_centres(sample: np.ndarray, cells: int, rounds: int = 5) -> np.ndarray:
    """Unit centres of at most ``cells`` groups of like rows."""
    centres = sample[:: max(1, len(sample) // cells)][:cells]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, (sample @ centres.T).argmax(axis=1), sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        # A centre that has lost its rows stays where it was.
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _in_cells(centres: np.ndarray):
    """Adds the nearest centre's cell and the angle to it."""
    def run(batches):
        for batch in batches:
            near = _matrix(batch.column("v"), centres.shape[1]) @ centres.T
            cell = near.argmax(axis=1)
            angle = np.arccos(np.clip(near[np.arange(len(near)), cell], -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(angle)],
                                             [*batch.schema.names, "cell", "angle"])

    return run


def _compared(centres: np.ndarray, radius: np.ndarray, k: int, tolerance: float, first: bool):
    """The ``k`` best posts of a post block for each text of a text block that has to be compared with its cell.

    These are the texts to which the cell is one of the nearest (``first``), or
    else those for which it may hold a post more similar than ``reached``.
    """
    def pairs(row: dict) -> tuple[np.ndarray, ...]:
        cell, width = row["cell"].as_py(), centres.shape[1]
        texts, posts = _matrix(row["vs"].values, width), _matrix(row["ps"].values, width)
        near = row["near"].values.flatten().to_numpy(zero_copy_only=False).reshape(len(texts), -1)
        chosen = (near == cell).any(axis=1)
        reached = row["reached"].values.to_numpy(zero_copy_only=False)
        if not first:
            angle = np.arccos(np.clip(texts @ centres[cell], -1, 1))
            most = np.cos(np.maximum(angle - radius[cell], 0))
            chosen = ~chosen & (most > reached + tolerance - 1e-12)
        at = np.flatnonzero(chosen)
        alike = texts[at] @ posts.T
        if alike.shape[1] > k:
            # Only texts with a better post than those found so far need the k best picked.
            better = alike.max(axis=1) > reached[at]
            at, alike = at[better], alike[better]
            best = np.argpartition(alike, -k, axis=1)[:, -k:]
        else:
            best = np.broadcast_to(np.arange(alike.shape[1]), alike.shape)
        text, post = np.repeat(at, best.shape[1]), best.ravel()
        # Summed in one order, so that a pair's similarity doesn't depend on its block.
        exact = reduce(add, [texts[text, i] * posts[post, i] for i in range(width)])
        good = exact > reached[text]
        ids, places = (row[name].values.to_numpy(zero_copy_only=False) for name in ("requests", "places"))
        return ids[text[good]], exact[good], places[post[good]]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                found = pairs({name: batch.column(name)[i] for name in batch.schema.names})
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["request_id", "similarity", "post"])

    return run


def _nearest_cells(centres: np.ndarray, cells: np.ndarray):
    """Adds the few cells whose centres are nearest."""
    def run(batches):
        for batch in batches:
            alike = _matrix(batch.column("v"), centres.shape[1]) @ centres[cells].T
            near = cells[np.argsort(-alike, axis=1, kind="stable")[:, :FIRST_CELLS]].astype(np.int32)
            lists = pa.array(list(near), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "near"])

    return run


def _best(pairs: DataFrame, k: int, tie: str) -> DataFrame:
    order = Window.partitionBy("request_id").orderBy(F.col("similarity").desc(), tie)
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_posts(texts: DataFrame, posts: DataFrame, k: int = 10, tolerance: float = 0.01,
                  width: int = 16) -> DataFrame:
    """The ``k`` posts of largest cosine for each text: request_id, rank, id, similarity.

    ``texts`` (request_id) and ``posts`` (id) carry ``text_embedded``. The
    similarity at a rank is at most ``tolerance`` below that of the text's truly
    r-th most similar post; 0 makes the search exact. Posts with equal
    embeddings share one row with their ``k`` smallest ids, all that a result can
    need. Blocks of texts meet blocks of posts, and a full cell has several
    blocks. At most MOST_CELLS * SAMPLED embeddings reach the Spark driver.
    """
    require_checkpoint_dir(texts.sparkSession)
    posts = _directions(posts, "id", width)
    first_ids = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = posts.withColumn("_n", first_ids).filter(F.col("_n") <= k).groupBy("v").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    cells = int(min(MOST_CELLS, distinct.count() ** 0.5 + 1))
    digest = F.xxhash64("v")
    sample = np.array([row["v"] for row in distinct.select("v").orderBy(digest).limit(cells * SAMPLED).collect()])
    if not len(sample):
        return texts.select("request_id", F.lit(0).alias("rank"), F.lit("").alias("id"),
                            F.lit(0.0).alias("similarity")).limit(0)
    centres = learn_centres(sample, cells)
    placed = distinct.mapInArrow(_in_cells(centres), "v array<double>, ids array<string>, cell int, angle double")
    placed = placed.withColumn("post", F.monotonically_increasing_id()).checkpoint()
    radii = placed.groupBy("cell").agg(F.max("angle").alias("radius")).collect()  # a row per cell
    cells_used, radius = np.array(sorted(r["cell"] for r in radii)), np.zeros(len(centres))
    for row in radii:
        radius[row["cell"]] = row["radius"]
    # A full cell is cut into several blocks.
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / POST_BLOCK).alias("parts"))
    blocks = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("v"), "parts")).groupBy("cell", "part").agg(
        F.collect_list(F.struct("v", "post")).alias("b")).select("cell", F.col("b.v").alias("ps"), F.col("b.post").alias("places"))
    blocks = blocks.repartition(-(-cells // 16)).checkpoint()
    asked = _directions(texts, "request_id", width).mapInArrow(
        _nearest_cells(centres, cells_used), "request_id long, v array<double>, near array<int>").checkpoint()
    groups = -(-asked.count() // TEXT_BLOCK)

    def compared(some: DataFrame, first: bool) -> DataFrame:
        block = F.collect_list(F.struct("request_id", "v", "near", "reached")).alias("t")
        some = some.groupBy(F.pmod(F.xxhash64("request_id"), F.lit(max(groups, 1))).alias("g")).agg(block)
        some = some.select(*[F.col(f"t.{a}").alias(b) for a, b in (("request_id", "requests"), ("v", "vs"), ("near", "near"), ("reached", "reached"))])
        found = blocks.crossJoin(some.hint("shuffle_replicate_nl")).mapInArrow(
            _compared(centres, radius, k, tolerance, first), "request_id long, similarity double, post long")
        return _best(found, k, "post").drop("rank")

    near = compared(asked.withColumn("reached", F.lit(-2.0)), True).checkpoint()
    # With fewer than k posts so far, any cell can add one.
    reached = near.groupBy("request_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("similarity")).otherwise(F.lit(-2.0)).alias("reached"))
    rest = asked.join(reached, "request_id", "left").withColumn("reached", F.coalesce("reached", F.lit(-2.0)))
    found = _best(near.unionByName(compared(rest, False)), k, "post").join(placed.select("post", "ids"), "post")
    found = _best(found.select("request_id", "similarity", F.explode("ids").alias("id")), k, "id")
    return found.select("request_id", "rank", "id", F.least("similarity", F.lit(1.0)).alias("similarity"))


def similar_posts(requests: DataFrame, raw: DataFrame, polls: DataFrame, vectors: DataFrame, k: int = 10,
                  tolerance: float = 0.01) -> DataFrame:
    """For each distinct free text, the ``k`` posts most like it; see :func:`nearest_posts`.

    Each post counts once, as its latest fetch has it. Texts and posts without a
    token, or with an all-zero embedding, take no part.
    """
    width = vector_width(vectors)
    threads = with_thread_tokens(latest_posts(raw, polls, ["id", "text", "comments"])).select("id", "tokens")
    posts = mean_vectors(token_occurrences(threads, ["id"]), ["id"], vectors, width)
    return nearest_posts(embed_texts(requests, vectors, width), posts, k, tolerance, width)
