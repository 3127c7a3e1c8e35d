"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are rounded to integers, and their inner products are computed exactly
by table lookups. Every eight dimensions of an anchor give a table with the sum
of each of their 256 subsets. The candidates are cut into bit planes, of which
eight dimensions are one byte: it picks the sum of those dimensions that have
the bit set. Shifted to the plane's weight, the sums add up to the product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.tables import staged

#: Anchors and rows that one task compares, and the anchors scored at once.
ANCHORS, ROWS, AT_ONCE = 2048, 16384, 32
#: Components are below this size after scaling, so that scores fit in 64 bits.
LARGEST = 1 << 24


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions, the sum of each of their subsets: (groups, 256, anchors)."""
    count, width = anchors.shape
    grouped = np.zeros((-(-width // 8) * 8, count), np.int64)
    grouped[:width] = anchors.T
    grouped = grouped.reshape(-1, 8, count)
    sums = np.zeros((len(grouped), 256, count), np.int64)
    for bit in range(8):
        sums[:, 1 << bit: 2 << bit] = sums[:, : 1 << bit] + grouped[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bits of two's complement integers, eight dimensions a byte: (planes, groups, vectors), the sign plane last."""
    largest = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0)))
    return np.stack([np.packbits((vectors.T >> bit) & 1 != 0, axis=0, bitorder="little")
                     for bit in range(largest.bit_length() + 1)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of each anchor (row) with each candidate (column)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for bit, plane in enumerate(planes):
        part = sum(table.take(picked, axis=0) for table, picked in zip(sums, plane)) << bit
        total += -part if bit == len(planes) - 1 else part
    return np.ascontiguousarray(total.T)


def _best(score: np.ndarray, usable: np.ndarray, k: int) -> list[int]:
    """The ``k`` usable places of highest score, highest first and ties in order of place."""
    at = np.flatnonzero(usable)
    if len(at) > k:
        at = at[score[at] >= -np.partition(-score[at], k - 1)[k - 1]]
    return at[np.argsort(-score[at], kind="stable")][:k].tolist()


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _compare(choose, columns: list[str]):
    """Score every anchor of a block with every row of another and keep the rows that ``choose`` names."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("id")  # ties go to the smaller id
            ids, planes, vectors = rows.column("id").to_numpy(), bit_planes(_matrix(rows)), _matrix(anchors)
            labels = pa.chunked_array(anchors.column("label").chunks + rows.column("label").chunks).combine_chunks()
            labels = labels.dictionary_encode().indices.to_numpy()
            for at in range(0, len(vectors), AT_ONCE):
                score = scores(subset_sums(vectors[at: at + AT_ONCE]), planes)
                for i, anchor in enumerate(anchors.slice(at, AT_ONCE).drop_columns(["vector"]).to_pylist()):
                    same = labels[len(vectors):] == labels[at + i]
                    for known, places in choose(anchor, ids, score[i], same):
                        found += [(anchor["id"], *known, int(ids[p]), int(score[i, p])) for p in places]
        data = zip(*found) if found else [[]] * len(columns)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(columns, data)})

    return run


def _positives(k: int):
    def choose(anchor, ids, score, same):
        yield (), _best(score, same & (ids != anchor["id"]), k)

    return choose


def _negatives(k: int, least: int, most: int):
    def choose(anchor, ids, score, same):
        for positive in anchor["positives"]:
            limit = positive["score"]
            # Whole scores from the least to the most percentage of the positive's.
            fits = (score >= -(-limit * least // 100)) & (score <= limit * most // 100)
            yield (positive["found_id"], limit), _best(score, fits & ~same, k)

    return choose


def _first(found: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels below that one.

    A component x counts as floor(scale * x), and a score is the inner product
    with the anchor. An anchor's positives are its ``positives`` other rows of
    highest score with its label. A negative's score lies between
    ``least_percent`` and ``most_percent`` of the positive's. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; ties go
    to the smaller id. A positive without such negatives has no row.

    Rows take no part if id, label, vector or a component is null, if the vector
    is empty, or if a component is not finite or reaches 2^24 after scaling.
    Vectors are compared with those of the same width. Repeated rows count once;
    of different rows with one id, the first by label and components counts.

    Blocks of anchors meet blocks of rows, so no task holds all of either, and a
    common label is spread like any other.
    """
    raw = F.col(vector_col).cast("array<double>")
    fits = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST - 1)) & (F.size(raw) > 0)
    row = F.struct(F.col(label_col).cast("string").alias("label"),
                   F.transform(raw, lambda x: F.floor(x * scale)).alias("vector"),
                   F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & fits)
    rows = rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")
    rows = staged(rows.withColumn("width", F.size("vector")), "integer-vectors")

    totals = rows.agg(F.count_if("asks"), F.count(F.lit(1))).first()
    blocks = {name: max(1, -(-n // size)) for name, n, size in zip(("anchors", "rows"), totals, (ANCHORS, ROWS))}

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        side = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks[own])))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))))

    def compared(asked: DataFrame, choose, known: list[str]) -> DataFrame:
        by, columns = ["anchors", "rows", "width"], ["anchor_id", *known, "found_id", "score"]
        others = dealt(rows.drop("asks"), "rows", "anchors").groupBy(*by)
        return dealt(asked, "anchors", "rows").groupBy(*by).cogroup(others).applyInArrow(
            _compare(choose, columns), ", ".join(f"{c} long" for c in columns))

    anchors = rows.where("asks").drop("asks")
    near = _first(compared(anchors, _positives(positives), []), positives, "anchor_id")
    # No score lies between two shares of a negative one.
    near = near.where("score >= 0").groupBy("anchor_id").agg(
        F.collect_list(F.struct("found_id", "score")).alias("positives"))
    anchors = staged(anchors.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = compared(anchors, _negatives(negatives, least_percent, most_percent), ["positive_id", "positive_score"])
    return _first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
