"""Forecast daily closed sales per region."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.money import or_zero, sum_or_zero
from earnmark.functions.periods import in_month_close
from earnmark.lake.layout import Lake
from earnmark.models.scorecard import record_score
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import join_master_tables
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_inputs

FORECASTS = "gold/region_forecast"
LEVEL_DAYS = 182
DAY_TYPES = 14
SPIKE_LIMIT = 2


def aggregate_daily_region_sales(transactions: DataFrame, reps: DataFrame) -> DataFrame:
    """Sum closed `sales` by region and date. A sale counts once in each of its rep's regions."""
    regions = reps.select("rep_id", "region").dropna().distinct()
    return (
        join_master_tables(filter_closed_sales(transactions), "inner", rep_id=regions)
        .groupBy("region", "date")
        .agg(sum_or_zero("amount").cast("double").alias("sales"))
    )


def _day_type() -> Column:
    """Encode the date as its weekday (0 to 6), plus 7 during month-end close."""
    return F.weekday("date") + 7 * in_month_close("date").cast("int")


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")


def _with_spikes_damped(history: DataFrame, spike_limit: float) -> DataFrame:
    """Add `damped`: sales with outliers clipped, so a huge deal or duplicated batch cannot bias the forecast."""
    p95_sales = F.percentile_approx(F.abs("sales"), 0.95).over(
        Window.partitionBy("region")
    )
    clipped_sales = F.signum("sales") * F.least(F.abs("sales"), p95_sales * spike_limit)
    return history.withColumn("damped", clipped_sales)


def forecast_regions(
    daily_sales: DataFrame,
    first_day: date,
    last_day: date,
    horizon: int,
    level_days: int = LEVEL_DAYS,
    spike_limit: float = SPIKE_LIMIT,
) -> DataFrame:
    """Forecast the next `horizon` days from the history between `first_day` and `last_day`.

    Weekday and month-end seasonality is pooled across all regions over the full history, so it is
    stable even for small regions. Each region's level is estimated from its last `level_days`, and
    its daily sales are clipped at `spike_limit` times their 95th percentile.
    `mean_sales` is the region's historical daily mean, used as the naive baseline.
    """
    history = _with_spikes_damped(
        daily_sales.filter(F.col("date").between(first_day, last_day)), spike_limit
    )
    is_recent = F.col("date") > last_day - timedelta(days=level_days)
    day_type_stats = (
        daily_sales.sparkSession.range(1)
        .select(_explode_date_range(first_day, last_day))
        .join(
            history.groupBy("date").agg(F.sum("damped").alias("sales")), "date", "left"
        )
        .groupBy(_day_type().alias("day_type"))
        .agg(
            F.greatest(F.avg(or_zero("sales")), F.lit(0.0)).alias("usual"),
            F.count_if(is_recent).alias("recent_days"),
        )
        .collect()
    )
    day_type_means = Counter({row.day_type: row.usual for row in day_type_stats})
    expected_recent_sales = (
        sum(row.usual * row.recent_days for row in day_type_stats) or 1.0
    )
    seasonal_factors = F.lit(
        [
            day_type_means[day_type] / expected_recent_sales
            for day_type in range(DAY_TYPES)
        ]
    )

    levels = history.groupBy("region").agg(
        F.greatest(F.sum(F.when(is_recent, F.col("damped"))), F.lit(0.0)).alias(
            "recent_sales"
        ),
        (F.sum("sales") / ((last_day - first_day).days + 1)).alias("mean_sales"),
    )
    forecast_dates = _explode_date_range(
        last_day + timedelta(days=1), last_day + timedelta(days=horizon)
    )
    forecast = F.col("recent_sales") * F.get(seasonal_factors, _day_type())
    return levels.select("*", forecast_dates).select(
        "region", "date", forecast.alias("forecast_sales"), "mean_sales"
    )


def backtest_forecast(
    transactions: DataFrame,
    reps: DataFrame,
    lake: Lake,
    first_day: date,
    last_day: date,
    horizon: int,
    **params
) -> DataFrame:
    """Store the forecast with actual sales, and record the forecast and baseline errors."""
    daily_sales = materialize(aggregate_daily_region_sales(transactions, reps))
    forecast_table = lake.table(FORECASTS)
    forecast_table.replace(
        forecast_regions(daily_sales, first_day, last_day, horizon, **params)
        .join(daily_sales, ["region", "date"], "left")
        .select(
            "region",
            "date",
            or_zero("sales").alias("actual_sales"),
            "forecast_sales",
            "mean_sales",
        )
    )
    errors = (
        F.abs(F.col("actual_sales") - F.col(pred_col))
        for pred_col in ("forecast_sales", "mean_sales")
    )
    metrics = forecast_table.read().agg(*map(F.sum, errors), F.count("*")).first()
    record_score(lake, "region_forecast", "summed absolute error", *metrics)
    return forecast_table.read().drop("mean_sales")


def region_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_day: str = "2023-01-01",
    last_day: str = "2024-12-03",
    horizon: int = 28,
    level_days: int = LEVEL_DAYS,
    spike_limit: float = SPIKE_LIMIT,
) -> DataFrame:
    """Return forecast and actual daily closed sales per region, four weeks ahead by default."""
    tables = read_inputs(spark, data_dir, "sales_transactions", "sales_reps")
    history_range = date.fromisoformat(first_day), date.fromisoformat(last_day)
    params = {"level_days": level_days, "spike_limit": spike_limit}
    return backtest_forecast(
        *tables, Lake(spark, lake_dir), *history_range, horizon, **params
    )
