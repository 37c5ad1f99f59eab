"""Change data capture (CDC) for deals. Inserts, updates and deletes may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.operators.enrich import CLOSED
from earnmark.operators.joins import sparse_lookup
from earnmark.schemas import TRANSACTIONS

DEAL_COLUMNS = tuple(TRANSACTIONS.names)
DEAL_FIELDS = DEAL_COLUMNS[1:]


def is_delete() -> Column:
    """Return whether a change deletes its deal. Any other change is a full-row upsert."""
    return F.col("op") == "delete"


def reverses_sale() -> Column:
    """Return whether a change deletes its deal or leaves it in any status other than closed."""
    return is_delete() | ~F.col("status").eqNullSafe(CLOSED)


def get_latest_per_key(
    frame: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window so that hot keys are reduced by map-side partial
    aggregation before the shuffle.
    """
    other_columns = [name for name in frame.columns if name not in (*keys, *order_by)]
    latest = frame.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*frame.columns)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each deal's latest state: the deal columns, `change_id` and `is_deleted`."""
    states = changes.select(*DEAL_COLUMNS, "change_id", is_delete().alias("is_deleted"))
    return get_latest_per_key(states, ["txn_id"], ["change_id"])


def apply_changes(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the transactions. A deal's latest change replaces or deletes all of its rows."""
    latest = get_latest_changes(changes)
    unchanged = sparse_lookup(
        transactions, changes.select("txn_id").distinct(), ["txn_id"], "left_anti"
    )
    return unchanged.unionByName(
        latest.filter(~F.col("is_deleted")).select(*DEAL_COLUMNS)
    )


def split_by_time(frame: DataFrame, column: str, batches: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive date or timestamp ranges with roughly equal row counts.

    Each row belongs to exactly one batch. Rows with a null `column` go in the first.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [index / batches for index in range(1, batches)]
    if not quantiles:
        return [frame]
    # Collect the boundaries as strings to avoid time zone conversion.
    boundaries = frame.agg(
        F.percentile_approx(column, quantiles, 100).cast("array<string>")
    ).first()[0]
    if not boundaries:
        return [frame]
    time_col = F.col(column)
    upper_bounds = [
        F.lit(boundary).cast(frame.schema[column].dataType) for boundary in boundaries
    ]
    middle_filters = [
        (time_col > start) & (time_col <= end)
        for start, end in zip(upper_bounds, upper_bounds[1:])
    ]
    batch_filters = [
        time_col.isNull() | (time_col <= upper_bounds[0]),
        *middle_filters,
        time_col > upper_bounds[-1],
    ]
    return [frame.filter(condition) for condition in batch_filters]
