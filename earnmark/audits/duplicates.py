"""Detect duplicate sales that would earn commission more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles
from earnmark.operators.checks import find_duplicate_values
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import lookup, sparse_lookup
from earnmark.operators.ordered import previous_row, with_prefix_aggregates
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_input, read_sales_tables


def explain_duplicates(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each transaction id that is duplicated in Silver, with its root cause.

    The cause is 'conflicting' if source rows with that id differ, 'repeated' if they are exact
    duplicates, and otherwise 'master_key': a duplicate rep or product key caused join fan-out.
    """
    sales = filter_closed_sales(transactions).filter(F.col("txn_id").isNotNull())
    sales_with_counts = sales
    for key, master in (("rep_id", reps), ("product_id", products)):
        duplicate_keys = find_duplicate_values(master, key).withColumnRenamed(
            "count", f"{key}_copies"
        )
        sales_with_counts = lookup(
            sales_with_counts, duplicate_keys, [key], skew_from=sales
        )
    fan_out = F.coalesce("rep_id_copies", F.lit(1)) * F.coalesce(
        "product_id_copies", F.lit(1)
    )
    duplicates = materialize(
        sales_with_counts.groupBy("txn_id")
        .agg(
            F.sum(fan_out).alias("silver_rows"),
            F.count("*").alias("source_rows"),
            F.sum(F.col("amount") * fan_out).alias("silver_amount"),
        )
        .filter(F.col("silver_rows") > 1)
    )
    version_counts = (
        sparse_lookup(sales, duplicates.select("txn_id"), ["txn_id"], "left_semi")
        .distinct()
        .groupBy("txn_id")
        .agg(F.count("*").alias("source_versions"))
    )
    cause = (
        F.when(F.col("source_versions") > 1, "conflicting")
        .when(F.col("source_rows") > 1, "repeated")
        .otherwise("master_key")
    )
    return duplicates.join(version_counts, "txn_id").select(
        "txn_id",
        "silver_rows",
        "source_rows",
        "source_versions",
        cause.alias("cause"),
        "silver_amount",
    )


def find_double_bookings(transactions: DataFrame, within_days: int = 3) -> DataFrame:
    """Find bookings that repeat a recent booking's rep, product and amount under a different id.

    Most sales are unique, so counting 8-byte hashes narrows the candidates before sorting. Each
    booking is compared only with its immediate predecessor, so n matching bookings produce at most
    n - 1 rows instead of a quadratic number of pairs.
    """
    match_keys = ["rep_id", "product_id", "amount"]
    sales = (
        filter_closed_sales(transactions)
        .dropna()
        .withColumn("deal_hash", F.xxhash64(*match_keys))
    )
    duplicate_hashes = materialize(
        find_duplicate_values(sales, "deal_hash").drop("count")
    )
    bookings = (
        sparse_lookup(sales, duplicate_hashes, ["deal_hash"], "left_semi")
        .groupBy("txn_id", *match_keys)
        .agg(F.min("date").alias("date"))
    )
    bookings_with_previous = with_prefix_aggregates(
        bookings,
        match_keys,
        ["date", "txn_id"],
        previous=previous_row("txn_id", "date"),
    )
    return bookings_with_previous.select(
        *bookings.columns,
        F.col("previous.txn_id").alias("previous_txn_id"),
        F.datediff("date", "previous.date").alias("days_apart"),
    ).filter(F.col("days_apart") <= within_days)


def duplicate_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose a failed uniqueness check by listing Silver's duplicate transaction ids and causes."""
    return as_doubles(explain_duplicates(*read_sales_tables(spark, data_dir)))


def double_booked_sales(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Report deals that appear to be double-booked under different ids."""
    transactions = read_input(spark, data_dir, "sales_transactions")
    return as_doubles(find_double_bookings(transactions, within_days))
