"""Run a job over a folder of tables from the command line.

    python -m eventide list
    python -m eventide run chat_user_counts --tables /warehouse/topics --out /out/chat_users
    python -m eventide run event_minute_rollup --tables /warehouse/topics --show 20

``--out`` writes Parquet (``--format text`` writes the ``line`` or ``record`` column as
text); ``--show`` prints the first rows.  Spark settings come from ``spark-submit`` or
the environment; checkpoints go to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eventide import jobs

_SKIP = {"table"}


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and n not in _SKIP and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding one Parquet table per name")
    run.add_argument("--out")
    run.add_argument("--format", choices=("parquet", "text"), default="parquet")
    run.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        if args.format == "text":
            col = "line" if "line" in df.columns else "record"
            df.select(col).write.mode("overwrite").text(args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
