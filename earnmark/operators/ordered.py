"""Running totals, row numbers and lagged values over groups of any size.

A window function processes each group in a single task, or the whole table if it is unpartitioned.
`with_prefix_aggregates` instead range-partitions the rows evenly, applies the window within each
partition and merges in the group's aggregate from the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnmark.functions.money import or_zero
from earnmark.operators.joins import join_on
from earnmark.scratch import materialize_with_metrics

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"
_ORIGIN = "_origin"


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate over the rows preceding the current row in its group.

    `aggregate` must also be able to merge its own partial results. `finish` combines the result
    for the current partition with the result for the preceding partitions; either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    finish: Callable[[Column, Column], Column]


def sum_before(value: Column) -> PrefixAggregate:
    """Sum `value` over the preceding rows, giving 0 for the first row."""
    return PrefixAggregate(
        value, F.sum, lambda local, prefix: or_zero(local) + or_zero(prefix)
    )


def rows_before() -> PrefixAggregate:
    """Count the preceding rows, giving a zero-based row number."""
    return sum_before(F.lit(1))


def min_before(value: Column) -> PrefixAggregate:
    """Find the minimum non-null `value` in the preceding rows."""
    return PrefixAggregate(value, F.min, F.least)


def previous_row(*columns: str) -> PrefixAggregate:
    """Get the previous row's `columns` as a struct, or null for the first row."""
    indexed_row = F.struct(_POSITION, F.struct(*columns).alias("row"))
    return PrefixAggregate(
        indexed_row, F.max, lambda local, prefix: F.coalesce(local, prefix)["row"]
    )


def with_prefix_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: PrefixAggregate,
) -> DataFrame:
    """Add one column per named aggregate, computed over the preceding rows in each `group_by` group.

    An empty `group_by` treats the whole DataFrame as one group. Null keys form their own group. Ties
    in `order_by` are broken in an arbitrary but fixed order, and tied rows may span partitions.
    """
    sort_keys = [*group_by, *order_by, _ORIGIN]
    sorted_df, metrics = materialize_with_metrics(
        df.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            *df.columns,
            F.xxhash64(F.lit(0), *group_by).alias(_GROUP),
            F.spark_partition_id().alias(_SLICE),
            F.monotonically_increasing_id().alias(_POSITION),
        ),
        last_slice=F.max(_SLICE),
    )
    keys = [_GROUP, *group_by, _SLICE]
    window = _preceding_rows_window(keys, _POSITION)
    num_partitions = (metrics["last_slice"] or 0) + 1
    # Hash partitioning would assign several ranges to some tasks and none to others.
    partitioned = (
        sorted_df.repartitionById(num_partitions, _SLICE)
        if num_partitions > 1
        else sorted_df
    )
    windowed = partitioned.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )
    prefix_columns = dict.fromkeys(aggregates, F.lit(None))
    if num_partitions > 1:
        # Safe to broadcast: at most two rows per partition, regardless of data size.
        prefixes = F.broadcast(_compute_slice_prefixes(sorted_df, group_by, aggregates))
        windowed = join_on(windowed, prefixes, keys, "left", nulls_match=True)
        prefix_columns = {name: F.col(f"_carried_{name}") for name in aggregates}
    result_columns = [
        agg.finish(
            F.col(name), prefix_columns[name].cast(windowed.schema[name].dataType)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return windowed.select(*df.columns, *result_columns)


def _preceding_rows_window(keys: Sequence[str], order_by: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_slice_prefixes(
    sorted_df: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, PrefixAggregate],
) -> DataFrame:
    """Aggregate each group over preceding partitions. Only a partition's first and last groups can extend beyond it."""
    first_and_last_groups = F.array(
        F.min_by(_GROUP, _POSITION), F.max_by(_GROUP, _POSITION)
    )
    boundary_groups = (
        sorted_df.groupBy(_SLICE)
        .agg(first_and_last_groups.alias("groups"))
        .select(_SLICE, F.explode("groups").alias(_GROUP))
    )
    partials = (
        sorted_df.join(F.broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")
        .groupBy(_GROUP, *group_by, _SLICE)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    window = _preceding_rows_window([_GROUP, *group_by], _SLICE)
    prefix_columns = [
        agg.aggregate(F.col(name)).over(window).alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    return partials.select(_GROUP, *group_by, _SLICE, *prefix_columns)
