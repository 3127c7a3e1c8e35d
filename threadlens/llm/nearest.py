"""Approximate nearest neighbours with one layered graph per shard.

Vectors are spread over shards of bounded size. Each shard holds a hierarchical
navigable small-world graph as flat arrays: one row of neighbour positions per
vector and layer. A search walks down the layers to a good start and then
keeps a beam of the best vectors seen. The shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.tables import staged

#: Vectors a shard holds, on average, and queries that one search task takes.
SHARD, QUERIES = 8192, 16384
#: Neighbours chosen per vector, slots per vector with reverse links, candidates looked at, and the beam.
CHOSEN, SLOTS, LOOKED_AT, BEAM = 16, 32, 48, 96


def _nearest(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of every vector, nearest first."""
    out = np.empty((len(unit), k), dtype=np.int32)
    for at in range(0, len(unit), 512):
        near = unit[at: at + 512] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        out[at: at + 512] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1)
    return out


def layer(unit: np.ndarray) -> np.ndarray:
    """Neighbour positions of every vector, -1 where a slot is free.

    Of the nearest candidates, each is taken unless one taken before is closer
    to it than the vector itself, so links also lead out of a cluster. Free
    slots take links back.
    """
    n = len(unit)
    links = np.full((n, SLOTS), -1, dtype=np.int32)
    if n < 2:
        return links
    candidates = _nearest(unit, min(LOOKED_AT, n - 1))
    used = np.zeros(n, dtype=np.int64)
    for at in range(0, n, 256):
        near = candidates[at: at + 256]
        vectors = unit[near]
        among = vectors @ vectors.transpose(0, 2, 1)
        own = np.einsum("qcd,qd->qc", vectors, unit[at: at + 256])
        taken = np.zeros(near.shape, dtype=bool)
        for c in range(near.shape[1]):
            closer = (taken & (among[:, c] > own[:, c, None])).any(axis=1)
            taken[:, c] = ~closer & (taken.sum(axis=1) < CHOSEN)
        rows, columns = np.nonzero(taken)
        slot = (np.cumsum(taken, axis=1) - 1)[rows, columns]
        links[at + rows, slot] = near[rows, columns]
        used[at: at + 256] = taken.sum(axis=1)
    source, slot = np.nonzero(links >= 0)
    target = links[source, slot]
    one_way = ~np.isin(target.astype(np.int64) * n + source, source * n + target)
    source, target = source[one_way], target[one_way]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    first = np.searchsorted(target, np.arange(n))
    place = used[target] + np.arange(len(target)) - first[target]
    fits = place < SLOTS
    links[target[fits], place[fits]] = source[fits]
    return links


def build(unit: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Layers from the top down, each as the positions in it and their neighbours."""
    level = np.floor(-np.log(1 - np.random.default_rng(11).random(len(unit))) / np.log(CHOSEN)).astype(int)
    layers = []
    for depth in range(int(level.max(initial=0)), 0, -1):
        members = np.flatnonzero(level >= depth).astype(np.int32)
        local = layer(unit[members])
        layers.append((members, np.where(local >= 0, members[local], -1).astype(np.int32)))
    return layer(unit), layers


def _beam(unit: np.ndarray, links: np.ndarray, row_of: np.ndarray | None, queries: np.ndarray, start: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` positions found for each query in one layer, and their nearness."""
    q = np.arange(len(queries))
    best = np.full((len(queries), width), -1, dtype=np.int64)
    score = np.full((len(queries), width), -np.inf, dtype=np.float32)
    done = np.ones((len(queries), width), dtype=bool)
    seen = np.zeros((len(queries), len(unit) + 1), dtype=bool)
    best[:, 0], score[:, 0], done[:, 0] = start, np.einsum("qd,qd->q", queries, unit[start]), False
    seen[q, start] = True
    while True:
        open_ = np.where(done, -np.inf, score)
        pick = open_.argmax(axis=1)
        live = np.flatnonzero(open_[q, pick] > -np.inf)
        if not len(live):
            return best, score
        node = best[live, pick[live]]
        done[live, pick[live]] = True
        near = links[node if row_of is None else row_of[node]].astype(np.int64)
        fresh = (near >= 0) & ~seen[live[:, None], near]
        seen[live[:, None], np.where(fresh, near, len(unit))] = True
        value = np.where(fresh, np.einsum("qcd,qd->qc", unit[near], queries[live]), -np.inf)
        ids = np.concatenate([best[live], near], axis=1)
        values = np.concatenate([score[live], value.astype(np.float32)], axis=1)
        over = np.concatenate([done[live], ~fresh], axis=1)
        top = np.argpartition(-values, width - 1, axis=1)[:, :width]
        best[live], score[live], done[live] = (np.take_along_axis(x, top, 1) for x in (ids, values, over))


def search(unit: np.ndarray, graph, queries: np.ndarray, k: int) -> np.ndarray:
    """Positions of about the ``k`` nearest vectors of each query, -1 where there are fewer."""
    base, layers = graph
    out = []
    for at in range(0, len(queries), 256):
        some = queries[at: at + 256]
        start = np.full(len(some), layers[0][0][0] if layers else 0)
        for members, links in layers:
            row_of = np.zeros(len(unit), dtype=np.int32)
            row_of[members] = np.arange(len(members))
            found, score = _beam(unit, links, row_of, some, start, 4)
            start = found[np.arange(len(some)), score.argmax(axis=1)]
        found, score = _beam(unit, base, None, some, start, max(BEAM, 2 * k))
        order = np.argsort(-score, axis=1)[:, :k]
        out.append(np.where(np.take_along_axis(score, order, 1) > -np.inf, np.take_along_axis(found, order, 1), -1))
    return np.concatenate(out)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build_shard(table: pa.Table) -> pa.Table:
    vectors = _matrix(table.column("vector"))
    base, layers = build(_unit(vectors))
    return pa.table({"shard": table.column("shard").slice(0, 1), "width": table.column("width").slice(0, 1),
                     "vectors": pa.array([vectors.tobytes()], pa.binary()),
                     "ids": pa.array([table.column("ids").to_pylist()]),
                     "base": pa.array([base.tobytes()], pa.binary()),
                     "members": pa.array([[m.tobytes() for m, _ in layers]], pa.list_(pa.binary())),
                     "links": pa.array([[n.tobytes() for _, n in layers]], pa.list_(pa.binary()))})


def _search_shard(k: int):
    def run(graphs: pa.Table, queries: pa.Table) -> pa.Table:
        ids = graphs.schema.field("ids").type.value_type.value_type
        out = {"query": [], "found": [], "score": []}
        if graphs.num_rows and queries.num_rows:
            row = graphs.slice(0, 1).to_pylist()[0]
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            graph = np.frombuffer(row["base"], dtype=np.int32).reshape(-1, SLOTS), [
                (np.frombuffer(m, dtype=np.int32), np.frombuffer(n, dtype=np.int32).reshape(-1, SLOTS))
                for m, n in zip(row["members"], row["links"])]
            asked = _matrix(queries.column("vector"))
            near = search(_unit(vectors), graph, _unit(asked), k)
            norms = np.linalg.norm(vectors, axis=1)
            for key, vector, found in zip(queries.column("key").to_pylist(), asked, near):
                found = found[found >= 0]
                scores = (vectors[found] * vector).sum(axis=1) / (norms[found] * np.linalg.norm(vector))
                for position, score in zip(found.tolist(), scores.tolist()):
                    for id_ in row["ids"][position]:
                        out["query"].append(key)
                        out["found"].append(id_)
                        out["score"].append(score)
        return pa.table({"query": pa.array(out["query"], pa.int64()), "found": pa.array(out["found"], ids),
                         "score": pa.array(out["score"], pa.float64())})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine for each row where ``is_query`` holds, itself excluded.

    Returns query_id, rank (from 1), found_id and score, nearest first and ties
    to the smaller id; fewer rows where there are fewer candidates. Vectors
    that are null, empty or zero, or hold a null or non-finite component, and
    rows without an id take no part. Vectors are compared with those of the
    same width. Equal vectors share one place in the graph with their k + 1
    smallest ids, all that a result can need; repeated rows count once.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0)).distinct()
    rows = staged(rows.withColumn("key", F.xxhash64("vector")), "vectors")

    first = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    few = rows.select("key", "id").withColumn("at", first).where(F.col("at") <= k + 1)
    few = few.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = rows.groupBy("key").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks")).join(few, "key")
    nodes = staged(nodes.withColumn("width", F.size("vector")), "vectors")

    totals = nodes.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in zip(totals, (SHARD, QUERIES)))
    id_type = rows.schema["id"].dataType.simpleString()
    placed = nodes.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    graphs = placed.select("shard", "width", "vector", "ids").groupBy("shard", "width").applyInArrow(
        _build_shard, f"shard int, width int, vectors binary, ids array<array<{id_type}>>, base binary, "
                      "members array<binary>, links array<binary>")
    graphs = staged(graphs, "graphs").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = nodes.where("asks").select(
        "key", "vector", "width", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    by = ["shard", "width", "block"]
    found = graphs.groupBy(*by).cogroup(asked.groupBy(*by)).applyInArrow(
        _search_shard(k + 1), f"query long, found {id_type}, score double")

    order = [F.col("score").desc(), F.col("found")]
    best = found.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    best = best.where(F.col("at") <= k + 1).drop("at")
    pairs = rows.where("asks").select(F.col("id").alias("query_id"), F.col("key").alias("query")).join(best, "query")
    pairs = pairs.where("query_id <> found")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias("found_id"), "score")
