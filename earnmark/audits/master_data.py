"""Audit rep and product master data for orphan keys, duplicate keys and duplicate entities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import as_doubles, or_zero
from earnmark.functions.text import normalize_text
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.operators.joins import lookup
from earnmark.operators.totals import GOLD_KEYS, REP_ATTRIBUTES, sum_sales_per_rep
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_inputs, read_sales_tables

DIMENSIONS = ("rep", "product")
KEY_COLUMNS = ["kind", "key_value"]


def _key_columns(kind: str) -> list[Column]:
    return [F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("key_value")]


def _sales_per_key(transactions: DataFrame) -> DataFrame:
    """Aggregate closed sales separately by rep id and by product id in a single scan."""
    keys = F.inline(F.array(*(F.struct(*_key_columns(kind)) for kind in DIMENSIONS)))
    return (
        filter_closed_sales(transactions)
        .select(keys, "amount", "date")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("sales"),
            F.sum("amount").alias("total_amount"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_orphan_keys(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Find foreign keys in closed sales, including nulls, with no match in the master tables.

    `suggested_id` is a master id that matches after trimming spaces and normalizing ASCII case.
    """
    master_keys = union_all(
        master.select(*_key_columns(kind))
        for kind, master in zip(DIMENSIONS, (reps, products))
    )
    normalized_keys = master_keys.groupBy(
        "kind", normalize_text("key_value").alias("spelling")
    ).agg(F.min("key_value").alias("suggested_id"))
    orphans = _sales_per_key(transactions).join(
        master_keys.distinct(), KEY_COLUMNS, "left_anti"
    )
    return (
        orphans.withColumn("spelling", normalize_text("key_value"))
        .join(normalized_keys, ["kind", "spelling"], "left")
        .select(*orphans.columns, "suggested_id")
    )


def _find_duplicate_keys(kind: str, master: DataFrame) -> DataFrame:
    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    attributes = [name for name in master.columns if name != f"{kind}_id"]
    differing_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in attributes)
    )
    return (
        master.groupBy(*master.columns)
        .count()
        .groupBy(*_key_columns(kind))
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("key_value").isNotNull() & (F.col("copies") > 1))
    )


def find_key_conflicts(
    transactions: DataFrame, reps: DataFrame, products: DataFrame
) -> DataFrame:
    """Find duplicate master keys, their conflicting columns and the sales overstated by join fan-out."""
    duplicate_keys = union_all(map(_find_duplicate_keys, DIMENSIONS, (reps, products)))
    return duplicate_keys.join(
        _sales_per_key(transactions), KEY_COLUMNS, "left"
    ).select(
        *duplicate_keys.columns,
        or_zero("sales").alias("sales"),
        (or_zero("total_amount") * (F.col("copies") - 1)).alias("overstated_amount"),
    )


def find_duplicate_reps(transactions: DataFrame, reps: DataFrame) -> DataFrame:
    """Find reps with identical attributes but different ids, with `own_sales` and `combined_sales`.

    Gold treats them as separate payees, whereas the cross-source ranking merges them into one rep.
    Returns one row per rep, with the group's size and `first_id`, rather than one per matching pair.
    """
    rep_sales = materialize(
        reps.select(*GOLD_KEYS)
        .distinct()
        .join(sum_sales_per_rep(transactions), "rep_id", "left")
        .select(*GOLD_KEYS, or_zero("total_sales").alias("own_sales"))
    )
    duplicate_groups = (
        rep_sales.groupBy(*REP_ATTRIBUTES)
        .agg(
            F.count("*").alias("ids"),
            F.min("rep_id").alias("first_id"),
            F.sum("own_sales").alias("combined_sales"),
        )
        .filter(F.col("ids") > 1)
    )
    return lookup(
        rep_sales,
        materialize(duplicate_groups),
        REP_ATTRIBUTES,
        "inner",
        nulls_match=True,
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rep and product ids referenced by closed sales but missing from the master tables."""
    return as_doubles(find_orphan_keys(*read_sales_tables(spark, data_dir)))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rep and product ids and the amount by which they overstate sales."""
    return as_doubles(find_key_conflicts(*read_sales_tables(spark, data_dir)))


def rep_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report possible duplicate reps with different ids, which the top-ten ranking merges."""
    tables = read_inputs(spark, data_dir, "sales_transactions", "sales_reps")
    return as_doubles(find_duplicate_reps(*tables))
