"""Publish results to downstream consumers as exports at fixed paths and as catalog tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark import files
from earnmark.errors import EarnmarkError
from earnmark.functions.money import SALES_TOTAL, sum_or_zero
from earnmark.lake.layout import EXPORT_OPTIONS, Lake, replace_tables
from earnmark.lake.tables import Table
from earnmark.operators.changes import apply_changes
from earnmark.operators.enrich import enrich_sales, with_ingestion_time
from earnmark.operators.frames import records_to_df
from earnmark.operators.sizing import bounded_task_size
from earnmark.operators.totals import compute_gold_totals, select_gold_business_columns
from earnmark.plans.catalog import profile_categories
from earnmark.plans.federation import top_reps
from earnmark.plans.ingest import land_bronze
from earnmark.plans.report import (
    sort_by_sales_desc,
    format_commissions,
    summarize_regions,
)
from earnmark.plans.transform import run_transform
from earnmark.scratch import materialize, create_scratch_folder, scratch_scope
from earnmark.session import run_concurrently
from earnmark.sources.datasets import (
    SalesSources,
    read_input,
    read_sales_tables,
    get_sales_sources,
)

EXPORT_FORMATS = {
    "commissions_json": "json",
    "commissions_table": "csv",
    "region_table": "csv",
    "categories_json": "json",
    "top_reps_json": "json",
}

# Formats that round-trip every value exactly. CSV, for example, trims strings.
_LOSSLESS_FORMATS = {"parquet", "orc"}

_DELIVERY_SCHEMA = (
    "run int, export string, location string, records bigint, total_sales double"
)
_PUBLICATION_SCHEMA = """format string, table_name string, rows_by_name bigint, rows_by_path bigint,
    total_amount double, total_commission double"""


@scratch_scope()
def deliver_exports(
    transactions: DataFrame, reps: DataFrame, products: DataFrame, folder: str
) -> dict[str, int]:
    """Overwrite each export at `<folder>/<name>` and return the record count per export.

    Reading the files in filename order preserves the sort order. An export is replaced only after
    it is fully written, so a failed write leaves the previous version in place.
    """
    commissions = materialize(
        format_commissions(compute_gold_totals(transactions, reps, products))
    )
    export_frames = {
        "commissions_json": sort_by_sales_desc(commissions),
        "commissions_table": sort_by_sales_desc(commissions),
        "region_table": sort_by_sales_desc(summarize_regions(commissions)),
        "categories_json": profile_categories(products),
        "top_reps_json": top_reps(enrich_sales(transactions, reps, products), reps),
    }
    exports = (
        Table(
            transactions.sparkSession,
            folder,
            name,
            file_format,
            EXPORT_OPTIONS[file_format],
        )
        for name, file_format in EXPORT_FORMATS.items()
    )
    return replace_tables(*((export, export_frames[export.name]) for export in exports))


def inspect_export(spark: SparkSession, folder: str, name: str) -> dict:
    """Read an export using only its path and format, and return its record count and total sales."""
    location = files.join(folder, name)
    if EXPORT_FORMATS[name] == "json":
        frame = spark.read.json(location, f"total_sales {SALES_TOTAL}")
    else:
        frame = spark.read.options(**EXPORT_OPTIONS["csv"]).csv(location)
    count, total_sales = frame.agg(
        F.count("*"), sum_or_zero(F.col("total_sales").cast(SALES_TOTAL))
    ).first()
    return {
        "export": name,
        "location": location,
        "records": count,
        "total_sales": float(total_sales),
    }


def register_tables(lake: Lake, prefix: str = "") -> dict[str, Table]:
    """Register Bronze, Silver and Gold in the session catalog, e.g. as `<prefix>gold.commissions`.

    The tables are external, so re-registering them never modifies data. Raises `EarnmarkError` if
    a name already belongs to a managed table or a view.
    """
    spark = lake.spark
    tables = {
        prefix + table.name.replace("/", "."): table
        for table in (*lake.bronze, lake.silver, lake.gold)
    }
    for name, table in tables.items():
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise EarnmarkError(f"{name} is not an external table and is left as it is")
        location = files.qualify_path(spark, table.location)
        database_location = location.rpartition("/")[0].replace("'", r"\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name.partition('.')[0]}` LOCATION '{database_location}'"
        )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        frame = table.read()
        file_format = table.manifest().file_format
        projected = (
            frame.select(*select_gold_business_columns(frame).columns)
            if table is lake.gold
            else frame
        )
        # Buckets change as the table grows, so discover them at read time instead of registering them.
        spark.catalog.createTable(
            name, location, file_format, projected.schema, recursiveFileLookup="true"
        )
    return tables


def publish_lake(
    sources: SalesSources, lake: Lake, prefix: str = "", same_sources: bool = False
) -> dict[str, Table]:
    """Rebuild Bronze, Silver and Gold in the lake's format, without quality checks, and register them.

    Set `same_sources` if the lake was just published from identical source data. If the old and new
    formats are each Parquet or ORC, Silver and Gold are then converted instead of recomputed.
    """
    counts_by_table = land_bronze(sources, lake)
    if (
        same_sources
        and {lake.silver.manifest().file_format, lake.file_format} <= _LOSSLESS_FORMATS
    ):
        _convert_silver_and_gold(lake)
    else:
        run_transform(
            lake.bronze,
            lake,
            input_rows=[counts_by_table[table.name] for table in lake.bronze],
        )
    return register_tables(lake, prefix)


def _convert_silver_and_gold(lake: Lake) -> None:
    silver = with_ingestion_time(lake.silver.read())
    with bounded_task_size(silver):
        replace_tables((lake.silver, silver), (lake.gold, lake.gold.read()))


def inspect_table(
    spark: SparkSession, name: str, location: str, file_format: str
) -> dict:
    """Return a table's row count and totals via the catalog, and its row count via `spark.read` on its path."""
    frame = spark.table(name)
    sum_exprs = (
        sum_or_zero(
            next(
                (
                    F.col(column)
                    for column in candidate_columns
                    if column in frame.columns
                ),
                F.lit(0),
            )
        )
        for candidate_columns in (
            ("amount", "total_sales"),
            ("commission_amt", "total_commission"),
        )
    )
    count, amount, commission = frame.agg(F.count("*"), *sum_exprs).first()
    return {
        "format": file_format,
        "table_name": name,
        "rows_by_name": count,
        "rows_by_path": spark.read.load(location, file_format).count(),
        "total_amount": float(amount),
        "total_commission": float(commission),
    }


def export_delivery(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all exports before and after applying the change feed, and return read-back metrics per run."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    changes, folder = read_input(
        spark, data_dir, "txn_changes"
    ), folder or create_scratch_folder(spark, "delivery")
    records = []
    for run, snapshot in enumerate(
        (transactions, apply_changes(transactions, changes)), start=1
    ):
        export_counts = deliver_exports(snapshot, reps, products, folder)
        summaries = run_concurrently(
            spark,
            *(partial(inspect_export, spark, folder, name) for name in export_counts),
        )
        records += [{"run": run, **summary} for summary in summaries]
    return records_to_df(spark, records, _DELIVERY_SCHEMA)


def lake_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    formats: Sequence[str] = ("parquet", "orc"),
    prefix: str = "",
) -> DataFrame:
    """Publish the lake in each format and return table metrics read by name and path from a new session."""
    root, records = Lake(spark, lake_dir).root, []
    for index, file_format in enumerate(formats):
        lake = Lake(spark, root, file_format)
        tables = publish_lake(
            get_sales_sources(spark, data_dir), lake, prefix, same_sources=index > 0
        )
        summarize = partial(inspect_table, spark.newSession(), file_format=file_format)
        summaries = run_concurrently(
            spark,
            *(
                partial(summarize, name, table.location)
                for name, table in tables.items()
            ),
        )
        records += [
            summary | {"table_name": summary["table_name"].removeprefix(prefix)}
            for summary in summaries
        ]
    return records_to_df(spark, records, _PUBLICATION_SCHEMA)
