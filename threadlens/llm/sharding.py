"""Weighted rendezvous sharding of stable keys, in DataFrame operations only.

Every shard draws a score for every key from a hash of both; the key goes to
the shard with the highest score. A shard of twice the weight wins twice as
many keys. Adding a shard moves only the keys that the new shard wins, and
removing one moves only the keys it held.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash groups inside a shard. Their counts, one row each, are all that numbering shares.
GROUPS = 4096
#: Repeats of one row that a single generated array may hold.
RUN = 1 << 16


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard (a key of ``weights``) that wins ``key``; ties go to the smaller shard.

    The score is weight / -ln(u) with u in (0, 1) from a 64-bit hash of key and
    shard. A null key has a hash of its own and so one fixed shard.
    """
    if not weights or any(w <= 0 for w in weights.values()):
        raise ValueError("weights must name at least one shard, each with a positive weight")
    scores = []
    for shard, weight in sorted(weights.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(int(shard))), 11)
        u = (bits.cast("double") + 0.5) / float(1 << 53)
        scores.append(F.struct((F.lit(float(weight)) / -F.log(u)).alias("score"), F.lit(-int(shard)).alias("shard")))
    best = F.array_max(F.array(*[s["score"] for s in scores]))
    winner = F.coalesce(*[F.when(s["score"] == best, -s["shard"]) for s in scores])
    return winner.cast("int")


def number_within_shards(rows: DataFrame, shard: str, slot: str = "slot") -> DataFrame:
    """Add ``slot``: 0, 1, 2... without gaps within each shard.

    Rows are first counted (equal rows collapse before the shuffle), spread
    over hash groups, and numbered inside their group behind the rows of the
    groups before it. No task sees a whole shard, and a row repeated any
    number of times is one counted row until its slots are generated.
    """
    names = rows.columns
    counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(GROUPS)).cast("int"))
    sizes = counted.groupBy(shard, "_group").agg(F.sum("_n").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(shard).alias("_shard"), F.col("_group").alias("_of"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(shard, "_group").orderBy(*names).rowsBetween(Window.unboundedPreceding, 0)
    first = counted.withColumn("_start", F.sum("_n").over(inside) - F.col("_n"))
    # At most GROUPS rows a shard, whatever the input holds.
    placed = first.join(F.broadcast(offsets), (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_of")))
    runs = placed.withColumn("_run", F.explode(F.expr(f"sequence(0L, (_n - 1) div {RUN})")))
    each = F.explode(F.expr(f"sequence(_run * {RUN}, least(_n, (_run + 1) * {RUN}) - 1)"))
    return runs.withColumn("_i", each).select(*names, (F.col("_offset") + F.col("_start") + F.col("_i")).alias(slot))


def shard_documents(docs: DataFrame, weights: Mapping[int, float], grown: Mapping[int, float] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place each document by its id and describe the placement.

    Returns id, size (UTF-8 bytes plus one), text_crc32, shard, slot and
    grown_shard, the shard under the ``grown`` set of shards. A null text has
    no bytes and the checksum of an empty one. Repeated rows share a shard and
    have a slot each; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    placed = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        (rendezvous_shard(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return number_within_shards(placed, "shard")
