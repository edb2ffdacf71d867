"""Run one job from the command line.

    python -m loglens JOB TABLES_DIR [--output PATH] [--format parquet|json]

``JOB`` is a job name such as ``daily_stats`` or ``ingest_logs`` (see
``--list``); ``TABLES_DIR`` holds the tables as ``<name>.parquet``.  With
``--output`` the result is written there, otherwise its first rows are
shown.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from loglens.plans import batch
from loglens.streaming import jobs as streaming


def available_jobs() -> dict:
    found = {}
    for module in (batch, streaming):
        for name in dir(module):
            if name.endswith("_job"):
                found[name.removesuffix("_job")] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m loglens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job or not args.tables_dir:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0 if args.list else 2
    # No web UI: a batch run needs no listening port.
    spark = (
        SparkSession.builder.appName(f"loglens-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
