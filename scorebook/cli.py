"""Command line for loads and the scheduled refresh, for an orchestrator to call.

    python -m scorebook load --csv /data/matches.csv --table match_results --tables /shared/raw
    python -m scorebook refresh --inputs /data/raw [--tags weekly --exclude staging]
                                [--gated | --changed] [--run-id ID] [--reports /shared/reports]

``load`` replaces a raw table by the rows of header CSV files and prints its name and
row count. ``refresh`` prints one line per dataset. Run under ``spark-submit`` on a cluster; the
session's ``spark.checkpoint.dir`` (or ``--checkpoint-dir``) must name shared
storage. Reusing ``--run-id`` resumes a stopped run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from scorebook.plans.changes import refresh_changed
from scorebook.plans.refresh import Refresh
from scorebook.session import RECOMMENDED_CONF, fresh_workspace
from scorebook.sources.csv_files import load_raw_table
from scorebook.sources.schemas import SCHEMA_BY_TABLE
from scorebook.sources.storage import ReportStore


def _session(master: str | None, checkpoint_dir: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("scorebook-refresh")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("refresh", help="stage, rebuild reports and run the declared checks")
    run.add_argument("--inputs", required=True, help="folder holding the input tables")
    run.add_argument("--raw-tables", help="folder of raw tables stored by load, read in place of those in --inputs")
    run.add_argument("--reports", help="folder of the report tables (default: under the checkpoint folder)")
    run.add_argument("--tags", nargs="*", default=[], help="refresh only datasets carrying all these tags")
    run.add_argument("--exclude", nargs="*", default=[], help="skip datasets carrying any of these tags")
    run.add_argument("--names", nargs="*", default=[], help="refresh only these datasets and what they are built from")
    run.add_argument("--gated", action="store_true", help="keep reports whose inputs fail a check")
    run.add_argument("--changed", action="store_true",
                     help="rebuild only what changed since the last such run into --reports, and all built from it")
    run.add_argument("--run-id", help="resume the run with this id")
    load = commands.add_parser("load", help="replace a raw table by the rows of header CSV files")
    load.add_argument("--csv", required=True, help="CSV file or folder of files")
    load.add_argument("--table", required=True, choices=sorted(SCHEMA_BY_TABLE))
    load.add_argument("--tables", required=True, help="folder of the stored raw tables")
    for command in (run, load):
        command.add_argument("--master", help="Spark master, when not set by spark-submit")
        command.add_argument("--checkpoint-dir", help="shared folder for checkpoints")
    args = parser.parse_args(argv)

    spark = _session(args.master, args.checkpoint_dir)
    if args.command == "load":
        rows = load_raw_table(spark, args.csv, SCHEMA_BY_TABLE[args.table], ReportStore(spark, args.tables))
        print(f"{args.table}\t{rows.count()}")
        return 0
    store = ReportStore(spark, args.reports or fresh_workspace(spark, "reports"))
    options = {"run_id": args.run_id} if args.run_id else {}
    if args.raw_tables:
        options["loaded"] = ReportStore(spark, args.raw_tables)
    refresh = Refresh(spark, args.inputs, store, **options)
    if args.changed:
        result = refresh_changed(refresh)
    elif args.gated:
        result = refresh.run_gated()
    elif args.names:
        result = refresh.run_named(args.names)
    elif args.tags:
        result = refresh.run_selected(args.tags, args.exclude)
    else:
        result = refresh.run_all()
    for row in result.collect():
        print("\t".join(str(v) for v in row))
    print(f"run_id\t{refresh.run_id}\treports\t{store.root}")
    return 0
