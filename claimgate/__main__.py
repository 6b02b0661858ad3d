"""Command line: run one job over a folder of tables, or the nightly gated batch.

    python -m claimgate list
    python -m claimgate run control_suite --tables /data/claims --show 20
    python -m claimgate run daily_mart --tables /data/claims --out /data/out/daily_mart
    python -m claimgate nightly --tables /data/claims --store /data/warehouse --date 2026-03-02
    python -m claimgate nightly --tables /data/claims --store /data/warehouse --files /data/drops

``nightly`` exits with status 1 when any batch is blocked. With ``--files`` it
loads the CSV drops of that folder and runs all of their dates in order. Under
spark-submit the session takes the cluster's settings; outputs that jobs
store go below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
import uuid

from pyspark.sql import SparkSession

from claimgate import jobs
from claimgate.plans.nightly import run_nightly
from claimgate.plans.store import Store
from claimgate.sources.received import load_received, read_drop_folder
from claimgate.sources.tables import ClaimTables


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimgate")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    nightly = sub.add_parser("nightly", help="run the nightly gated batch for one date")
    nightly.add_argument("--tables", required=True)
    nightly.add_argument("--store", required=True, help="folder for RAW, evidence, state and mart")
    what = nightly.add_mutually_exclusive_group(required=True)
    what.add_argument("--date", type=dt.date.fromisoformat)
    what.add_argument("--files", help="folder of CSV drops: <feed>/claims_<dataset>_<yyyyMMdd>.csv below landing/")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName("claimgate").getOrCreate()
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job}")
        df = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        if args.show:
            df.show(args.show, truncate=False)
        if not args.out and not args.show:
            df.write.format("noop").mode("overwrite").save()
        return 0
    store = Store(spark, args.store)
    if args.files:
        received = store.path(f"received-{uuid.uuid4().hex[:12]}")
        tables = load_received(spark, args.tables, read_drop_folder(spark, args.files), received)
    else:
        tables = ClaimTables(spark, args.tables)
    result = run_nightly(tables, store, args.date)
    result.batches.show(truncate=False)
    return 1 if result.blocked else 0


if __name__ == "__main__":
    sys.exit(main())
