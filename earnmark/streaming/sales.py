"""Streaming jobs on booked transactions. None uses a watermark, as late sales still earn commission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnmark.analytics.attainment import get_distinct_quotas
from earnmark.functions.money import WHOLE_NUMBER, as_doubles
from earnmark.history.gold import add_to_gold
from earnmark.lake.layout import Lake
from earnmark.lake.tables import Batch
from earnmark.operators.enrich import filter_closed_sales, prepare_silver_for_write
from earnmark.operators.totals import select_gold_business_columns
from earnmark.sources.datasets import read_inputs, read_sales_tables
from earnmark.streaming.runner import UNTIL_DRAINED, Schedule, replay, start_stream

QUOTA_ALERTS_TABLE = "ops/quota_alerts"
ALERT_PERCENTS = (50, 100, 150)


def append_silver(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Enrich each micro-batch with the same logic as the batch job and append it to Silver."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.silver.append(prepare_silver_for_write(batch_df, reps, products), batch)

    return start_stream(transactions, "silver", write_batch, lake, schedule)


def maintain_gold(
    transactions: DataFrame,
    reps: DataFrame,
    products: DataFrame,
    lake: Lake,
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Add each micro-batch's sales to the per-rep totals in Gold.

    The running totals are stored in Gold itself, so the stream can continue from a table built by
    a batch job and does not need to duplicate them in streaming state.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        add_to_gold(filter_closed_sales(batch_df), reps, products, lake, batch)

    return start_stream(transactions, "gold", write_batch, lake, schedule)


def alert_on_quota(
    transactions: DataFrame,
    reps: DataFrame,
    lake: Lake,
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Log one alert per quota threshold, in the batch where a rep's bookings first reach it.

    Refunds are ignored, so a total never falls back below a threshold that it has passed.
    """
    alerts_table = lake.table(QUOTA_ALERTS_TABLE)
    alert_key = ["rep_id", "quota", "threshold_pct"]
    bookings_by_rep = (
        filter_closed_sales(transactions)
        .filter((F.col("amount") > 0) & F.col("rep_id").isNotNull())
        .groupBy("rep_id")
        .agg(F.sum("amount").alias("booked_at_alert"))
    )
    scaled_threshold = F.col("quota").cast(WHOLE_NUMBER) * F.col("threshold_pct")

    def write_batch(totals: DataFrame, batch: Batch) -> None:
        new_alerts = (
            get_distinct_quotas(reps)
            .join(totals, "rep_id")
            .withColumn("threshold_pct", F.explode(F.lit(list(ALERT_PERCENTS))))
            .filter(F.col("booked_at_alert") * 100 >= scaled_threshold)
        )
        if alerts_table.exists():
            new_alerts = new_alerts.join(alerts_table.read(), alert_key, "left_anti")
        alerts_table.append(new_alerts.select(*alert_key, "booked_at_alert"), batch)

    return start_stream(
        bookings_by_rep, "quota_alerts", write_batch, lake, schedule, stateful=True
    )


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transactions through the Silver stream and return the rows that it wrote."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    lake = Lake(spark)
    replay(
        transactions, "date", lambda stream: append_silver(stream, reps, products, lake)
    )
    sale_columns = ("txn_id", "rep_id", "product_id", "amount", "date")
    commission_columns = (
        "region",
        "tier",
        "category",
        "margin_pct",
        "commission_rate",
        "commission_amt",
    )
    return as_doubles(lake.silver.read().select(*sale_columns, *commission_columns))


def stream_gold_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transactions through the Gold stream and return the final Gold table."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    lake = Lake(spark)
    replay(
        transactions, "date", lambda stream: maintain_gold(stream, reps, products, lake)
    )
    return select_gold_business_columns(lake.gold.read())


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transactions through the quota alert stream and return the alert log."""
    transactions, reps = read_inputs(
        spark, data_dir, "sales_transactions", "sales_reps"
    )
    lake = Lake(spark)
    replay(transactions, "date", lambda stream: alert_on_quota(stream, reps, lake))
    return as_doubles(lake.table(QUOTA_ALERTS_TABLE).read())
