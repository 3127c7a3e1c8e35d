"""Up-vote ratio classes: cut points at sextiles and the class of a value.

A value's class is the number of distinct cut points not above it, so a value
on a cut goes up and equal cuts merge into fewer classes.

Exact cuts never sort the raw rows: values are first reduced to a
``value -> count`` table (a partial aggregate, so a value shared by a third of
the rows is one row), a distributed prefix sum over that table gives each
value's rank range, and the at most five values covering the target ranks are
the only rows brought to the Spark driver. Approximate cuts use Spark's
mergeable quantile sketch (``approxQuantile``), as MLlib's discretiser does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.rowindex import with_prefix_sum

#: Number of ratio classes asked for.
N_CLASSES = 6


def target_ranks(n: int, n_buckets: int = N_CLASSES) -> list[int]:
    """1-based ranks ``ceil(k * n / n_buckets)`` of the cuts, k = 1..n_buckets-1."""
    return [(k * n + n_buckets - 1) // n_buckets for k in range(1, n_buckets)]


def exact_cuts(values: DataFrame, col: str, n_buckets: int = N_CLASSES) -> list[float]:
    """Cut k is the value at 1-based rank ``ceil(k * n / n_buckets)`` in ascending order."""
    freq = values.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_prefix_sum(freq, [col], "_c", "_before").persist()
    n = ranked.agg(F.sum("_c")).first()[0]
    if not n:
        ranked.unpersist()
        return []
    ranks = target_ranks(int(n), n_buckets)
    hit = reduce(lambda a, b: a | b,
                 [(F.col("_before") < F.lit(r)) & (F.col("_before") + F.col("_c") >= F.lit(r)) for r in ranks])
    rows = ranked.filter(hit).select(col, "_before", "_c").collect()
    ranked.unpersist()
    cuts = []
    for r in ranks:
        for row in rows:
            if row["_before"] < r <= row["_before"] + row["_c"]:
                cuts.append(float(row[col]))
                break
    return cuts


def approx_cuts(values: DataFrame, col: str, relative_error: float = 0.001,
                n_buckets: int = N_CLASSES) -> list[float]:
    """Cuts from Spark's quantile sketch: rank error at most ``relative_error * n``."""
    probs = [k / n_buckets for k in range(1, n_buckets)]
    return [float(v) for v in values.approxQuantile(col, probs, relative_error)]


def distinct_cuts(cuts: list[float]) -> list[float]:
    """Equal cuts merge; the result is ascending."""
    return sorted(set(cuts))


def class_of(value: Column | str, cuts: list[float]) -> Column:
    """Number of distinct cuts less than or equal to ``value``, as double."""
    v = F.col(value) if isinstance(value, str) else value
    parts = [F.when(v >= F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in distinct_cuts(cuts)]
    return reduce(lambda a, b: a + b, parts, F.lit(0.0))


def class_table(values: DataFrame, col: str, cuts: list[float]) -> DataFrame:
    """One row per occurring class: ``class``, ``lower`` and ``upper`` cut, and ``n`` rows."""
    uniq = distinct_cuts(cuts)
    counted = values.groupBy(class_of(col, uniq).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    bounds = F.array(*[F.lit(c) for c in uniq]) if uniq else F.array().cast("array<double>")
    idx = F.col("class").cast("int")
    lower = F.when(idx > 0, F.get(bounds, idx - 1))
    upper = F.when(idx < len(uniq), F.get(bounds, idx))
    return counted.select("class", lower.cast("double").alias("lower"), upper.cast("double").alias("upper"), "n")


# --- Reference SQL (DuckDB) ----------------------------------------------------------

#: Feature rows of the store: flag known, ratio neither null nor NaN.
FEATURE_ROWS_CTE = """fr AS (
    SELECT * FROM post_store WHERE is_nsfw IS NOT NULL AND upvote_ratio IS NOT NULL AND NOT isnan(upvote_ratio)
),
cnt AS (SELECT count(*) AS n FROM fr),
sorted AS (SELECT upvote_ratio AS v, row_number() OVER (ORDER BY upvote_ratio) AS rk FROM fr),
cuts AS (
    SELECT DISTINCT s.v FROM sorted s, cnt, range(1, 6) k(k)
    WHERE s.rk = (k.k * cnt.n + 5) // 6
),
cl AS (SELECT fr.*, (SELECT count(*) FROM cuts WHERE cuts.v <= fr.upvote_ratio)::DOUBLE AS upvote_class FROM fr)"""

QUANTILE_CLASSES_SQL = f"""WITH {FEATURE_ROWS_CTE},
lc AS (SELECT row_number() OVER (ORDER BY v) AS c, v FROM cuts)
SELECT cl.upvote_class AS class,
       (SELECT v FROM lc WHERE lc.c = cl.upvote_class) AS lower,
       (SELECT v FROM lc WHERE lc.c = cl.upvote_class + 1) AS upper,
       count(*) AS n
FROM cl GROUP BY cl.upvote_class"""
