"""The command line. Each job prints what it did as JSON and ends with status 1 if it failed."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from earnmark.audits.export_files import audit_files
from earnmark.errors import EarnmarkError
from earnmark.history.deals import merge_changes
from earnmark.history.gold import rebuild_gold, refresh_gold
from earnmark.lake.layout import Lake
from earnmark.plans import settlement
from earnmark.plans.catalog import run_catalog_profile
from earnmark.plans.federation import Route, register_views, run_federation
from earnmark.plans.ingest import land_bronze
from earnmark.plans.medallion import new_run_id, run_medallion
from earnmark.plans.publishing import deliver_exports, publish_lake, register_tables
from earnmark.plans.quality import check_table, publish_if_sound
from earnmark.plans.report import run_report
from earnmark.plans.restatement import restate_months, write_monthly_silver
from earnmark.plans.rules import compile_suite
from earnmark.plans.transform import run_transform
from earnmark.queries import discover_queries
from earnmark.schemas import (
    CHANGES,
    PAYOUTS,
    PRODUCTS,
    QUALITY_RULES,
    REPS,
    TRANSACTIONS,
)
from earnmark.session import build_session
from earnmark.sources.csv_export import CsvExport
from earnmark.sources.datasets import (
    CatalogSource,
    FileSource,
    SalesSources,
    Source,
    read_sources,
)
from earnmark.sources.relational import RelationalSource
from earnmark.sources.sqlite import SqliteSource
from earnmark.streaming import closure, export, feed, sales
from earnmark.streaming.runner import Schedule, watch_folder

# Database credentials come from the environment, which keeps them out of the process list.
CREDENTIAL_ENV_VARS = {"user": "EARNMARK_DB_USER", "password": "EARNMARK_DB_PASSWORD"}

# Each stream over Parquet files: its job, the files' schema and the Bronze master tables it needs.
STREAMS = {
    "silver": (sales.append_silver, TRANSACTIONS, ("reps", "products")),
    "gold": (sales.maintain_gold, TRANSACTIONS, ("reps", "products")),
    "quota-alerts": (sales.alert_on_quota, TRANSACTIONS, ("reps",)),
    "deal-state": (feed.track_deals, CHANGES, ()),
    "hourly-postings": (feed.count_postings, CHANGES, ("reps",)),
    "feed-health": (feed.monitor_feed, CHANGES, ("reps", "products")),
    "deal-outcomes": (closure.follow_openings, CHANGES, ()),
}
CSV_STREAM = "csv-files"


def _get_rep_sources(spark: SparkSession, args: argparse.Namespace) -> list[Source]:
    """The places given for the rep table, the most up-to-date first."""
    sources: list[Source] = []
    table = args.reps_table or "sales_reps"
    if args.jdbc_url:
        login = {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        splits = {
            "split_column": args.split_column,
            "readers": args.readers,
            "predicates": args.predicates,
        }
        sources.append(
            RelationalSource(spark, args.jdbc_url, table, properties=login, **splits)
        )
    elif args.sqlite:
        sources.append(SqliteSource(spark, args.sqlite, table, readers=args.readers))
    elif args.reps_table:
        sources.append(CatalogSource(spark, args.reps_table, REPS))
    if args.reps:
        sources.append(FileSource(spark, args.reps, REPS, args.format))
    return sources


def _get_primary_rep_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    sources = _get_rep_sources(spark, args)
    if not sources:
        raise EarnmarkError(
            "give the reps as --reps, --reps-table, --jdbc-url or --sqlite"
        )
    return sources[0]


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> SalesSources:
    if args.csv:
        transactions = CsvExport(spark, args.csv)
    else:
        transactions = FileSource(spark, args.transactions, TRANSACTIONS, args.format)
    products = FileSource(spark, args.products, PRODUCTS, args.format)
    return SalesSources(transactions, _get_primary_rep_source(spark, args), products)


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return (
        read_sources(FileSource(spark, args.rules, QUALITY_RULES))[0]
        if args.rules
        else None
    )


def _store_result(lake: Lake, name: str, result: DataFrame, preview: int) -> dict:
    table = lake.table(f"results/{name}")
    rows = table.replace(result)
    first_rows = [row.asDict() for row in table.read().take(preview)]
    return {"rows": rows, "folder": table.location, "preview": first_rows}


def ingest(lake: Lake, args: argparse.Namespace) -> dict:
    """Land the sources as Bronze tables."""
    return land_bronze(_build_sources(lake.spark, args), lake)


def archive(lake: Lake, args: argparse.Namespace) -> dict:
    """Store the text of a CSV export as numbered lines, and audit its files."""
    csv_files = CsvExport(lake.spark, args.csv)
    lines = lake.table("bronze/txn_csv_lines")
    lines.replace(csv_files.archive(*read_sources(csv_files)))
    audit = _store_result(
        lake, "csv_file_audit", audit_files(lines.read()), args.preview
    )
    return {"lines": lines.location, "files": audit}


def transform(lake: Lake, args: argparse.Namespace) -> dict:
    """Build Silver and Gold from Bronze, without checks."""
    source = Lake(lake.spark, args.source_lake) if args.source_lake else lake
    return run_transform(source.bronze, lake)


def quality(lake: Lake, args: argparse.Namespace) -> dict:
    """Run the checks on Silver; fails if any check does."""
    suite = compile_suite(_load_rules(lake.spark, args), lake.silver.read().schema)
    return asdict(
        (publish_if_sound if args.publish else check_table)(lake.silver, lake, suite)
    )


def report(lake: Lake, args: argparse.Namespace) -> dict:
    """Export Gold as JSON records and as a two-table report."""
    return {
        name: {"records": rows, "folder": lake.table(name).location}
        for name, rows in run_report(lake).items()
    }


def run(lake: Lake, args: argparse.Namespace) -> dict:
    """Ingest, transform, check and report in one resumable run."""
    run_id = args.run_id or new_run_id()
    sources = _build_sources(lake.spark, args)
    rules = _load_rules(lake.spark, args)
    written = run_medallion(sources, lake, run_id, not args.warn_only, rules)
    return {"run_id": run_id, "written": written}


def catalog(lake: Lake, args: argparse.Namespace) -> dict:
    """Stage the products and export their margin profile by category."""
    products = FileSource(lake.spark, args.products, PRODUCTS, args.format)
    return run_catalog_profile(products, lake, args.limit)


def federate(lake: Lake, args: argparse.Namespace) -> dict:
    """Rank sellers on Silver and the live rep table, falling back to its file or to Bronze."""
    live = _get_primary_rep_source(lake.spark, args)
    fallback, *_ = _get_rep_sources(lake.spark, args)[1:] or [lake.bronze.reps]
    routes = Route(lake.silver, live), Route(lake.silver, fallback)
    return asdict(run_federation(*routes, lake, args.limit))


def sql(lake: Lake, args: argparse.Namespace) -> dict:
    """Run a Spark SQL query over the lake's tables and, if one is given, the live rep table."""
    register_views(lake, *_get_rep_sources(lake.spark, args)[:1])
    return _store_result(lake, "sql", lake.spark.sql(args.statement), args.preview)


def merge(lake: Lake, args: argparse.Namespace) -> dict:
    """Merge a batch of changes into Bronze and bring Gold up to date, without checks."""
    feed_batch = FileSource(lake.spark, args.changes, CHANGES, args.format)
    changes, _, reps, products = read_sources(feed_batch, *lake.bronze)
    if args.rebuild:
        return {
            "deals_moved": merge_changes(changes, lake),
            "gold_rows_written": rebuild_gold(reps, products, lake),
        }
    return refresh_gold(changes, reps, products, lake)


def settle(lake: Lake, args: argparse.Namespace) -> dict:
    """Merge changes, check Silver, and pay every rep's open balance into the ledger."""
    payouts, *_ = read_sources(
        FileSource(lake.spark, args.payouts, PAYOUTS, args.format), *lake.bronze
    )
    changes = (
        read_sources(FileSource(lake.spark, args.changes, CHANGES, args.format))[0]
        if args.changes
        else None
    )
    return settlement.settle(
        lake, payouts, changes, not args.warn_only, _load_rules(lake.spark, args)
    )


def deliver(lake: Lake, args: argparse.Namespace) -> dict:
    """Replace the five exports in a delivery folder, working them out from Bronze without checks."""
    return deliver_exports(*read_sources(*lake.bronze), args.to)


def publish(lake: Lake, args: argparse.Namespace) -> dict:
    """Rebuild Bronze, Silver and Gold without checks and name them in the session's catalog."""
    named = publish_lake(_build_sources(lake.spark, args), lake, args.prefix)
    return {name: table.location for name, table in named.items()}


def register(lake: Lake, args: argparse.Namespace) -> dict:
    """Name Bronze, Silver and Gold, as they stand, in the session's catalog."""
    return {
        name: table.location
        for name, table in register_tables(lake, args.prefix).items()
    }


def restate(lake: Lake, args: argparse.Namespace) -> dict:
    """Rebuild some months, or all, of the Silver table stored by month from Bronze."""
    bronze = read_sources(*lake.bronze)
    if args.months:
        return {"rows": restate_months(*bronze, lake, args.months)}
    return {"rows": write_monthly_silver(*bronze, lake)}


def stream(lake: Lake, args: argparse.Namespace) -> dict:
    """Run a streaming job on the files that arrive in a folder."""
    schedule = Schedule(args.every, args.accept_new_checkpoint)
    if args.job == CSV_STREAM:
        running = export.ingest_export_files(
            CsvExport(lake.spark, args.inbox), lake, schedule
        )
    else:
        start, schema, masters = STREAMS[args.job]
        tables = read_sources(*(getattr(lake.bronze, name) for name in masters))
        running = start(
            watch_folder(lake.spark, args.inbox, schema), *tables, lake, schedule
        )
    running.awaitTermination()
    return {
        "stream": args.job,
        "batches": [progress.batchId for progress in running.recentProgress],
    }


def query(lake: Lake, args: argparse.Namespace) -> dict:
    """Run one of the queries shown by `list` and store its result in the lake."""
    function = discover_queries()[args.name]
    settings = dict(args.settings)
    signature = inspect.signature(function)
    if "lake_dir" in signature.parameters:
        settings["lake_dir"] = lake.root
    try:
        signature.bind(lake.spark, args.data, **settings)
    except TypeError as error:
        raise EarnmarkError(f"{args.name}: {error}") from error
    return _store_result(
        lake, args.name, function(lake.spark, args.data, **settings), args.preview
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", default="parquet", help="format of table files, such as orc"
    )


def _add_rules_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rules", help="Parquet table of rules to use instead of the ten checks"
    )


def _add_preview_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--preview", type=int, default=10, help="number of rows to print"
    )


def _add_rep_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--reps", help="file or folder of the rep table")
    parser.add_argument(
        "--reps-table", help="its name in the database, or else in a Spark catalog"
    )
    database = parser.add_mutually_exclusive_group()
    database.add_argument(
        "--jdbc-url", help=f"log in with {' and '.join(CREDENTIAL_ENV_VARS.values())}"
    )
    database.add_argument("--sqlite", help="SQLite file that every executor can open")
    parser.add_argument(
        "--readers", type=int, default=8, help="parallel database connections"
    )
    parser.add_argument(
        "--split-column",
        default="quota",
        help="integer column whose ranges the readers take",
    )
    parser.add_argument(
        "--predicates",
        nargs="+",
        default=(),
        help="SQL conditions that split the table instead",
    )
    _add_format_option(parser)


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument("--csv", help="file or folder of the CSV export")
    either.add_argument("--transactions", help="file or folder of typed transactions")
    parser.add_argument(
        "--products", required=True, help="file or folder of the catalog"
    )
    _add_rep_options(parser)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="earnmark", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="Show the available queries.")

    def command(
        action: Callable[[Lake, argparse.Namespace], dict],
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.add_argument("--lake", required=True, help="root folder of the lake")
        added.add_argument(
            "--lake-format", help="file format of the tables written, such as orc"
        )
        added.set_defaults(action=action)
        return added

    _add_source_options(command(ingest))
    options = command(archive)
    options.add_argument(
        "--csv", required=True, help="file or folder of the CSV export"
    )
    _add_preview_option(options)

    command(transform).add_argument(
        "--source-lake", help="take Bronze from another lake"
    )

    options = command(quality)
    options.add_argument(
        "--publish", action="store_true", help="rebuild Gold on success"
    )
    _add_rules_option(options)

    command(report)

    options = command(run)
    _add_source_options(options)
    options.add_argument("--run-id", help="name of the run; repeat it to resume")
    options.add_argument(
        "--warn-only", action="store_true", help="go on although checks fail"
    )
    _add_rules_option(options)

    options = command(catalog)
    options.add_argument(
        "--products", required=True, help="file or folder of the catalog"
    )
    options.add_argument("--limit", type=int, help="stage only the first products")
    _add_format_option(options)

    options = command(federate)
    _add_rep_options(options)
    options.add_argument("--limit", type=int, default=10, help="number of sellers")

    options = command(sql)
    options.add_argument("statement")
    _add_rep_options(options)
    _add_preview_option(options)

    options = command(merge)
    options.add_argument(
        "--changes", required=True, help="file or folder of the changes"
    )
    options.add_argument(
        "--rebuild", action="store_true", help="rebuild Gold instead of updating it"
    )
    _add_format_option(options)

    command(restate).add_argument("--months", nargs="+", type=_month, metavar="YYYY-MM")

    options = command(stream)
    options.add_argument("job", choices=[CSV_STREAM, *STREAMS])
    options.add_argument(
        "--inbox", required=True, help="folder that the files arrive in"
    )
    options.add_argument(
        "--every", help="keep running, with a batch every, say, '1 minute'"
    )
    options.add_argument(
        "--accept-new-checkpoint",
        action="store_true",
        help="the inbox holds only unloaded files",
    )

    options = command(settle)
    options.add_argument(
        "--payouts",
        required=True,
        help="file or folder of payments made outside the ledger",
    )
    options.add_argument("--changes", help="file or folder of changes to merge first")
    options.add_argument(
        "--warn-only", action="store_true", help="pay although checks fail"
    )
    _add_rules_option(options)
    _add_format_option(options)

    command(deliver).add_argument("--to", required=True, help="delivery folder")

    options = command(publish)
    _add_source_options(options)
    for options in (options, command(register)):
        options.add_argument(
            "--prefix", default="", help="put before the database names, such as test_"
        )

    options = command(query)
    options.add_argument("name", choices=discover_queries(), metavar="NAME")
    options.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    options.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
    )
    _add_preview_option(options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30}{function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("earnmark").setLevel(logging.INFO)
    try:
        summary = args.action(Lake(build_session(), args.lake, args.lake_format), args)
    except (EarnmarkError, PySparkException, ValueError) as error:
        print(f"earnmark {args.command}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(summary, indent=2, default=str))
    return 0 if summary.get("success", True) else 1
