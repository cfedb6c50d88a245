"""Command line: build the star schema or run one job over a folder of raw tables.

    python -m blueline build SOURCE_DIR
    python -m blueline query NAME SOURCE_DIR [--limit N]
    python -m blueline list

Stored tables go below the session's ``spark.blueline.warehouse`` or
``spark.checkpoint.dir`` (pass them with ``spark-submit --conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blueline.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="blueline")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="run the whole job and print the stored tables' row counts")
    b.add_argument("source_dir")
    q = sub.add_parser("query", help="run one job and show its rows")
    q.add_argument("name", choices=job_names())
    q.add_argument("source_dir")
    q.add_argument("--limit", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName("blueline").getOrCreate()
    if args.command == "build":
        jobs.build_star_schema(spark, args.source_dir).show(100, truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.source_dir).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
