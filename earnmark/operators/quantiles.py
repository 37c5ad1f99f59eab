"""Exact order statistics without sorting or collecting an entire group."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnmark.operators.joins import lookup
from earnmark.operators.ordered import with_prefix_aggregates, sum_before
from earnmark.scratch import materialize

# Buckets per factor of e. Even the full range of a 38-digit decimal needs fewer than 200,000.
BUCKET_DENSITY = 1024

Position = Callable[[Column], Column]


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function mapping a group size n to the position ceil(n * numerator / denominator)."""
    return lambda size: F.ceil(size * numerator / denominator)


def compute_order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each group's `size` and its value at each named one-based position in ascending order.

    Spark's exact `percentile` holds a group's values in one task's memory. Instead, a first pass
    builds a logarithmic histogram to find the bucket containing each position, and a second pass
    sorts only the values in those buckets. `df` is scanned twice, so materialize it if it is
    expensive to compute. Null values are skipped; null `group_by` keys form their own group.
    """
    value = F.col(column).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKET_DENSITY)
    bucketed = df.filter(value.isNotNull()).select(
        *group_by, column, bucket.alias("bucket")
    )

    def contains_position(
        position: Position, preceding_count: Column, count: Column
    ) -> Column:
        return position(F.col("size")).between(
            preceding_count + 1, preceding_count + count
        )

    window = Window.partitionBy(*group_by)
    histogram = (
        bucketed.groupBy(*group_by, "bucket")
        .count()
        .withColumn(
            "below", F.sum("count").over(window.orderBy("bucket")) - F.col("count")
        )
        .withColumn("size", F.sum("count").over(window))
    )
    bucket_filters = [
        contains_position(position, F.col("below"), F.col("count"))
        for position in positions.values()
    ]
    target_buckets = materialize(
        histogram.filter(reduce(operator.or_, bucket_filters)).drop("count")
    )

    candidates = (
        lookup(
            bucketed, target_buckets, [*group_by, "bucket"], "inner", nulls_match=True
        )
        .groupBy(*target_buckets.columns, column)
        .count()
    )
    ranked = with_prefix_aggregates(
        candidates, [*group_by, "bucket"], [column], lower=sum_before(F.col("count"))
    )
    preceding_count = F.col("below") + F.col("lower")
    agg_exprs = [
        F.max(
            F.when(
                contains_position(position, preceding_count, F.col("count")),
                F.col(column),
            )
        ).alias(name)
        for name, position in positions.items()
    ]
    return ranked.groupBy(*group_by, "size").agg(*agg_exprs)


def compute_interpolated_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return exact, linearly interpolated percentiles for each group as `p<percent>` columns."""

    def fractional_index(size: Column, percent: int) -> Column:
        return (size - 1) * percent / 100

    def rounded_position(
        percent: int, round_fn: Callable[[Column], Column]
    ) -> Position:
        return lambda size: round_fn(fractional_index(size, percent)) + 1

    def interpolate(percent: int) -> Column:
        lower = F.col(f"lower_{percent}")
        upper = F.col(f"upper_{percent}")
        return lower + (upper - lower) * (fractional_index(F.col("size"), percent) % 1)

    positions = {
        f"{bound}_{percent}": rounded_position(percent, round_fn)
        for percent in percents
        for bound, round_fn in (("lower", F.floor), ("upper", F.ceil))
    }
    bounds = compute_order_statistics(df, group_by, column, positions)
    return bounds.select(
        *group_by, *(interpolate(percent).alias(f"p{percent}") for percent in percents)
    )
