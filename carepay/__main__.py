"""Command line: run one named job and store or show its result.

    python -m carepay JOB SOURCE_DIR [--out PATH] [--show N]

``SOURCE_DIR`` holds the raw tables (``charge_feed.parquet``,
``payment_feed.parquet``, ``charge_files.parquet``). With ``--out`` the
result is written as Parquet to PATH; otherwise the first rows are shown.
Run it with ``spark-submit`` on a cluster; the session's master and
settings come from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from carepay import jobs


def job_names() -> list[str]:
    """Public jobs of ``carepay.jobs`` that take (spark, source_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carepay", description="Run a carepay job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("carepay-" + args.job).getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
