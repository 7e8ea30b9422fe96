"""Run one named job from the command line.

    python -m shopwindow window_metrics /data/shop --output /data/out/window_metrics
    spark-submit --py-files shopwindow.zip -m shopwindow hourly_rollup_report /data/shop

Without ``--output`` the first rows are shown; with it the result is written
as Parquet. The Spark master and resources come from spark-submit or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shopwindow.plans import log_jobs, metrics_jobs, stream_jobs, topic_jobs

MODULES = [topic_jobs, log_jobs, metrics_jobs, stream_jobs]


def jobs() -> dict:
    """Every job of the form ``job(spark, tables_dir) -> DataFrame``, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(fn.__code__.co_varnames[: fn.__code__.co_argcount])
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m shopwindow", description=__doc__.split("\n")[0])
    parser.add_argument(
        "job", metavar="JOB", choices=sorted(available), help="one of: " + ", ".join(sorted(available))
    )
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shopwindow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
