"""Connected components for graphs of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.operators.hierarchy import traverse_hierarchy
from earnmark.operators.joins import lookup
from earnmark.scratch import materialize, materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with the smallest node in its component as `group`.

    Each edge must have `low` < `high`. Every iteration points each node at its minimum smaller
    neighbour, contracts the resulting trees to their roots and continues with the edges between
    trees. Any two iterations at least halve the number of nodes that still have edges.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("low", "high"), links=F.count("*")
    )
    nodes = edges.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    components = nodes.withColumn("group", F.col("node"))
    while metrics["links"]:
        roots = traverse_hierarchy(_build_parent_pointers(edges)).select(
            "rep_id", "end_id"
        )
        components = materialize(_map_to_roots(components, roots, "group"))
        cross_tree_edges = (
            _map_to_roots(edges, roots, "low", "high")
            .filter(F.col("low") != F.col("high"))
            .select(
                F.least("low", "high").alias("low"),
                F.greatest("low", "high").alias("high"),
            )
        )
        edges, metrics = materialize_with_metrics(
            cross_tree_edges.distinct(), links=F.count("*")
        )
    return components.select("node", "group")


def _build_parent_pointers(edges: DataFrame) -> DataFrame:
    """Map each node (`rep_id`) to its minimum smaller neighbour (`manager_id`), or null if it has none."""
    endpoints = edges.select(F.explode(F.array("low", "high")).alias("rep_id"), "low")
    return endpoints.groupBy("rep_id").agg(
        F.min(F.nullif("low", "rep_id")).alias("manager_id")
    )


def _map_to_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    mapped = df
    for column in columns:
        joined = lookup(mapped, roots.toDF(column, "root"), [column], skew_from=df)
        mapped = joined.withColumn(column, F.coalesce("root", column)).drop("root")
    return mapped
