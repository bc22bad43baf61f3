"""Command line: run a report, a cleanse, an ingest or a validation.

    python -m ironledger report soft_delete_flags --tables /data/tables --out /data/out/flags
    python -m ironledger cleanse --tables /data/tables --store /data/cleansed --consumer results_spark
    python -m ironledger ingest --inbox /data/inbox --log /data/meta/ingest_log \
        --landing /data/raw --work /data/work
    python -m ironledger validate --tables /data/tables --out /data/out/validation

The session comes from the environment (spark-defaults, master URL), so the
same commands run locally or against a cluster. Reports are the functions of
the modules in ``ironledger.jobs``; results are written as Parquet from the
executors, never collected.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys
import uuid
from datetime import datetime, timezone

REPORT_MODULES = ["snapshot_reports", "validation_reports", "log_reports", "landed_reports",
                  "profile_reports", "ingest_reports", "cleanse_jobs", "stream_jobs", "history_reports", "operations"]


def find_report(name: str):
    """The report function called ``name`` in one of the job modules."""
    for module in REPORT_MODULES:
        mod = importlib.import_module(f"ironledger.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ironledger")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run one report and write it as Parquet")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)

    cle = sub.add_parser("cleanse", help="apply pending ingest events to a cleansed store")
    cle.add_argument("--tables", required=True, help="folder with ingest_log and meet_results_raw")
    cle.add_argument("--store", required=True)
    cle.add_argument("--consumer", default="results_spark")
    cle.add_argument("--buckets", type=int, default=16)
    cle.add_argument("--max-events", type=int, default=None)

    ing = sub.add_parser("ingest", help="ingest new archives from an inbox folder")
    ing.add_argument("--inbox", required=True)
    ing.add_argument("--log", required=True, help="Parquet folder of the ingest log")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--work", required=True, help="shared folder for this run's intermediate tables")
    ing.add_argument("--producer", default="results_ingest")

    val = sub.add_parser("validate", help="validate landed files (lines) and write verdicts and errors")
    val.add_argument("--tables", required=True)
    val.add_argument("--out", required=True)

    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ironledger-{args.command}").getOrCreate()
    run_id = f"{args.command}-{uuid.uuid4().hex[:12]}"

    if args.command == "report":
        from pyspark.sql import DataFrame

        result = find_report(args.name)(spark, args.tables)
        if not isinstance(result, DataFrame):
            raise SystemExit(f"{args.name!r} is not a report")
        result.write.mode("errorifexists").parquet(args.out)
    elif args.command == "cleanse":
        from ironledger.plans.cleanse import run_reported, run_until_caught_up
        from ironledger.plans.store import CleansedStore, Run
        from ironledger.sources.tables import read_table

        store = CleansedStore(spark, args.store, buckets=args.buckets)
        run = Run("ironledger-cleanse", args.consumer, run_id, _now())
        log, raw = read_table(spark, args.tables, "ingest_log"), read_table(spark, args.tables, "meet_results_raw")
        if args.max_events:
            summary = run_until_caught_up(store, log, raw, run, args.consumer, args.max_events)
        else:
            summary = run_reported(store, log, raw, run, args.consumer)
        print(json.dumps(summary.__dict__))
        if summary.error:
            return 1
    elif args.command == "ingest":
        from ironledger.plans.ingest import IngestLogTable, IngestRun, run_ingest, summarize
        from ironledger.sources.archives import read_inbox

        outcome = run_ingest(spark, read_inbox(spark, args.inbox), IngestLogTable(spark, args.log),
                             args.landing, IngestRun(args.producer, _now(), run_id),
                             f"{args.work.rstrip('/')}/{run_id}")
        print(json.dumps(summarize(outcome).first().asDict()))
    elif args.command == "validate":
        from ironledger.plans.validation import run_validation
        from ironledger.sources.tables import read_table

        run_validation(spark, read_table(spark, args.tables, "landed_lines"), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
