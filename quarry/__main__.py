"""Command line: run the refresh, or any job over a folder of tables.

    python -m quarry refresh --archives PATH [--root PATH]
    python -m quarry run JOB --folder PATH --out PATH
    python -m quarry stream {bronze,rollup,gold} --source PATH --root PATH
                            [--companies PATH] [--every INTERVAL]
    python -m quarry list

``refresh`` reads fetched archives (Parquet rows ``url, fetched_at, content``),
runs landing -> bronze -> silver -> gold and publishes gold to the PostgreSQL
table described by the ``POSTGRES_*`` settings.  ``run`` executes one of the
ready-to-run jobs over ``--folder`` and stores its result as a table at
``--out``.  ``stream`` keeps the bronze companies, the partner rollup or the
gold table under ``--root`` current from files arriving at ``--source``;
with ``--every`` (for example ``"5 minutes"``) it runs until stopped,
otherwise it processes what is there and exits.  The same module works under
``spark-submit``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from quarry.plans import landing_queries, refresh, registry_queries
from quarry.sources.jdbc import postgres_target
from quarry.sources.tables import write_table
from quarry.streaming import registry_streams
from quarry.streaming.bronze_stream import start_bronze_companies
from quarry.streaming.rollup_stream import start_gold, start_partner_rollup

_JOB_MODULES = (registry_queries, landing_queries, registry_streams)


def jobs() -> dict:
    """Every ready-to-run job by name: public functions taking ``(spark, folder)``."""
    found = {}
    for module in _JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            required = (code.co_argcount - len(getattr(fn, "__defaults__", None) or ())
                        if code is not None else -1)
            if (not name.startswith("_") and required == 2
                    and code.co_varnames[:2] == ("spark", "folder")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    p_refresh = sub.add_parser("refresh", help="archives to serving table")
    p_refresh.add_argument("--archives", required=True)
    p_refresh.add_argument("--root", default=None)
    p_run = sub.add_parser("run", help="run one job and store its result")
    p_run.add_argument("job")
    p_run.add_argument("--folder", required=True)
    p_run.add_argument("--out", required=True)
    p_stream = sub.add_parser("stream", help="keep a table current from arriving files")
    p_stream.add_argument("table", choices=["bronze", "rollup", "gold"])
    p_stream.add_argument("--source", required=True)
    p_stream.add_argument("--root", required=True)
    p_stream.add_argument("--companies", help="company_raw Parquet path (gold only)")
    p_stream.add_argument("--every", help="processing-time trigger, e.g. '5 minutes'")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = spark or SparkSession.builder.appName(f"quarry {args.command}").getOrCreate()
    if args.command == "refresh":
        archives = spark.read.parquet(args.archives)
        gold = refresh.full_refresh(spark, archives, postgres_target(os.environ), args.root)
        print(f"published {gold.count()} gold rows")
        return 0
    if args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        root = args.root.rstrip("/")
        if args.table == "bronze":
            query = start_bronze_companies(spark, args.source, root, trigger=trigger)
        elif args.table == "rollup":
            query = start_partner_rollup(spark, args.source, f"{root}/rollup",
                                         f"{root}/checkpoint", trigger=trigger)
        else:
            if not args.companies:
                parser.error("stream gold needs --companies")
            query = start_gold(spark, spark.read.parquet(args.companies), args.source,
                               f"{root}/rollup", f"{root}/gold", f"{root}/checkpoint",
                               trigger=trigger)
        query.awaitTermination()
        return 0
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see `python -m quarry list`")
    write_table(table[args.job](spark, args.folder), args.out)
    print(f"stored {args.job} at {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
