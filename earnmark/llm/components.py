"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.llm.steps import materialize_step_with_metrics
from earnmark.operators.joins import lookup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce materialized edges (`low` < `high`) to one edge from each node to its component's root.

    The root is the minimum node and never appears as `high`. No step adds edges or collects a node's
    neighbours in one task. The iteration count is roughly logarithmic in the length of the longest path.
    """
    while True:
        updated_df = (
            _large_star(_small_star(edges_df), edges_df)
            .groupBy("low", "high")
            .agg(F.max("moved").alias("moved"))
        )
        materialized_df, metrics = materialize_step_with_metrics(
            updated_df, moved=F.count_if("moved")
        )
        edges_df = materialized_df.select("low", "high")
        if not metrics["moved"]:
            return edges_df


def with_component(df: DataFrame, components_df: DataFrame, node_col: str) -> DataFrame:
    """Add the `component_id` of each row's node. An isolated node is its own component."""
    roots_df = components_df.select(
        F.col("high").alias(node_col), F.col("low").alias("component_id")
    )
    return lookup(df, roots_df, [node_col]).withColumn(
        "component_id", F.coalesce("component_id", node_col)
    )


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    moved = F.col("low") != F.col("least")
    return lookup(
        edges_df, _min_neighbours(edges_df, "high"), ["high"], "inner"
    ).select(
        F.col("least").alias("low"),
        F.when(moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        moved.alias("moved"),
    )


def _large_star(edges_df: DataFrame, previous_edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return lookup(
        edges_df, _min_neighbours(edges_df, "low"), ["low"], skew_from=previous_edges_df
    ).select(
        F.coalesce("least", "low").alias("low"),
        "high",
        (F.col("moved") | F.col("least").isNotNull()).alias("moved"),
    )
