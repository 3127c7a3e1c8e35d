"""Run one whole-table job from the command line.

    python -m threadlens JOB FOLDER [--out PATH] [--show N] [--master local[8]]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet. Jobs are the functions of :mod:`threadlens.jobs` that take only a
session and the folder of tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from threadlens import jobs
from threadlens.session import RECOMMENDED_CONF


def _runnable() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if all(p.default is not inspect.Parameter.empty for p in params[2:]):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    runnable = _runnable()
    parser = argparse.ArgumentParser(prog="python -m threadlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"threadlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    df = runnable[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
