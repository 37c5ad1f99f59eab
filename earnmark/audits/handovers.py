"""Audit deal reassignments between reps, including reciprocal ones that may indicate quota gaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.operators.changes import is_delete
from earnmark.operators.components import find_connected_components
from earnmark.operators.frames import union_all
from earnmark.operators.joins import lookup, sparse_lookup
from earnmark.operators.ordered import previous_row, with_prefix_aggregates
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_inputs


def find_reassignments(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per deal reassignment, with the previous rep (`giver`) and new rep (`taker`).

    Deletes and changes with a null rep do not affect ownership. If a deal was booked under multiple
    reps, the minimum `rep_id` is used as its initial owner.
    """
    assignments = (
        changes.filter(~is_delete()).select("txn_id", "change_id", "rep_id").dropna()
    )
    initial_owners = (
        sparse_lookup(
            transactions,
            assignments.select("txn_id").distinct(),
            ["txn_id"],
            "left_semi",
        )
        .groupBy("txn_id")
        .agg(F.min("rep_id").alias("rep_id"))
    )
    ownership_history = with_prefix_aggregates(
        materialize(union_all([initial_owners, assignments.distinct()])),
        ["txn_id"],
        [F.asc_nulls_first("change_id")],
        before=previous_row("rep_id"),
    )
    from_rep = F.col("before.rep_id")
    to_rep = F.col("rep_id")
    return ownership_history.filter(from_rep != to_rep).select(
        from_rep.alias("giver"), to_rep.alias("taker")
    )


def find_reassignment_networks(reassignments: DataFrame) -> DataFrame:
    """Return deal counts, partner counts and the `network` for each rep involved in a reassignment.

    A network is a connected component of the reassignment graph, identified by its minimum `rep_id`.
    It is the smallest set of reps whose statements can be restated without affecting other reps.
    `mutual_partners` counts the partners with reassignments in both directions.
    """
    bidirectional_edges = F.array(
        *(
            F.struct(
                F.col(rep).alias("rep_id"),
                F.col(partner).alias("partner"),
                F.lit(is_outgoing).alias("gave"),
            )
            for rep, partner, is_outgoing in (
                ("giver", "taker", True),
                ("taker", "giver", False),
            )
        )
    )
    outgoing_count = F.col("given")
    incoming_count = F.col("taken")
    edges = materialize(
        reassignments.select(F.inline(bidirectional_edges))
        .groupBy("rep_id", "partner")
        .agg(
            F.count_if("gave").alias("given"), F.count_if(~F.col("gave")).alias("taken")
        )
    )
    rep_stats = edges.groupBy("rep_id").agg(
        F.count("*").alias("partners"),
        F.count_if((outgoing_count > 0) & (incoming_count > 0)).alias(
            "mutual_partners"
        ),
        F.sum(outgoing_count).alias("deals_given"),
        F.sum(incoming_count).alias("deals_taken"),
    )
    undirected_edges = edges.filter(F.col("rep_id") < F.col("partner")).select(
        "rep_id", "partner"
    )
    members = find_connected_components(undirected_edges.toDF("low", "high")).toDF(
        "rep_id", "network"
    )
    network_sizes = members.groupBy("network").agg(F.count("*").alias("network_size"))
    return lookup(members, network_sizes, ["network"], "inner").join(
        rep_stats, "rep_id"
    )


def deal_handover_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of reps connected by deal reassignments, including reciprocal activity."""
    tables = read_inputs(spark, data_dir, "sales_transactions", "txn_changes")
    return find_reassignment_networks(find_reassignments(*tables))
