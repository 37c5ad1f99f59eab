"""Pointer-doubling traversal of reporting hierarchies of any depth, including those with cycles.

After k iterations, each rep has a pointer to its ancestor 2**k levels up and the sum over all reps
fewer than 2**k levels below it. A million-level chain therefore takes about twenty iterations. The
state has one row per rep; the full set of rep-ancestor pairs is never built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import or_zero
from earnmark.operators.joins import lookup
from earnmark.scratch import materialize_with_metrics


def traverse_hierarchy(hierarchy: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Follow `manager_id` upward from every `rep_id`, which must be unique and non-null.

    Returns one row per rep:

    - `outcome`: 'top', 'missing_manager', 'in_loop' or 'below_loop';
    - `end_id`: the last rep in the chain, or the smallest id in the cycle it reaches;
    - `depth`: the number of levels up to that last rep, or null if the chain reaches a cycle;
    - each column in `measures`, summed over the rep and all of its descendants.
    """
    active_path_count = F.count("ahead")
    state, metrics = materialize_with_metrics(
        _init_paths(hierarchy, measures), walkers=active_path_count
    )
    prev_reached_count = None
    while metrics["walkers"]:
        state, metrics = materialize_with_metrics(
            _double_paths(state, measures),
            walkers=active_path_count,
            reached=F.count_if("reached"),
            unsettled=F.count_if(F.col("reached") & F.col("found_smaller")),
        )
        # The set of reached reps shrinks monotonically until only cycle members remain.
        if metrics["reached"] == prev_reached_count and not metrics["unsettled"]:
            break
        prev_reached_count = metrics["reached"]
    outcomes = _resolve_outcomes(state, measures)
    return _assign_cycle_totals(outcomes, hierarchy, measures) if measures else outcomes


def _init_paths(hierarchy: DataFrame, measures: Sequence[str]) -> DataFrame:
    managers = hierarchy.select(
        F.col("rep_id").alias("manager_id"), F.col("rep_id").alias("ahead")
    )
    is_terminal = F.col("ahead").isNull()
    outcome = F.when(F.col("manager_id").isNull(), "top").otherwise("missing_manager")
    return lookup(hierarchy, managers, ["manager_id"]).select(
        "rep_id",
        "ahead",
        F.when(is_terminal, 0).otherwise(1).cast("long").alias("steps"),
        F.when(is_terminal, F.struct(outcome.alias("outcome"), "rep_id")).alias("end"),
        F.col("rep_id").alias("smallest"),
        F.col("ahead").alias("smallest_ahead"),
        F.lit(False).alias("reached"),
        *measures,
    )


def _double_paths(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Extend each rep's path with the path of the ancestor it currently points to."""
    ancestor_paths = state.select(
        F.col("rep_id").alias("ahead"),
        F.struct("ahead", "steps", "end", "smallest").alias("on"),
    )
    descendant_totals = (
        state.filter(F.col("ahead").isNotNull())
        .groupBy(F.col("ahead").alias("rep_id"))
        .agg(
            F.count("*").alias("walks"),
            *(F.sum(name).alias(f"{name}_below") for name in measures),
        )
    )
    totals = [
        (F.col(name) + or_zero(f"{name}_below"))
        .cast(state.schema[name].dataType)
        .alias(name)
        for name in measures
    ]
    return lookup(
        state.join(descendant_totals, "rep_id", "left"),
        ancestor_paths,
        ["ahead"],
        skew_from=state,
    ).select(
        "rep_id",
        F.col("on.ahead").alias("ahead"),
        (F.col("steps") + or_zero("on.steps")).alias("steps"),
        F.coalesce("end", "on.end").alias("end"),
        F.least("smallest", "on.smallest").alias("smallest"),
        F.col("on.smallest").alias("smallest_ahead"),
        (F.col("on.smallest") < F.col("smallest")).alias("found_smaller"),
        F.col("walks").isNotNull().alias("reached"),
        *totals,
    )


def _resolve_outcomes(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    cycle_outcome = F.when(F.col("reached"), "in_loop").otherwise("below_loop")
    return state.select(
        "rep_id",
        F.coalesce("end.outcome", cycle_outcome).alias("outcome"),
        F.coalesce("end.rep_id", "smallest_ahead").alias("end_id"),
        F.when(F.col("end").isNotNull(), F.col("steps")).cast("int").alias("depth"),
        *measures,
    )


def _assign_cycle_totals(
    outcomes: DataFrame, hierarchy: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Assign each cycle member the total for the cycle and its descendants, counting each rep once.

    The sums from pointer doubling overcount because they traverse the cycle multiple times.
    """
    cycle_totals = (
        outcomes.filter(F.col("depth").isNull())
        .select("rep_id", "end_id")
        .join(hierarchy, "rep_id")
        .groupBy("end_id")
        .agg(
            *(
                F.sum(name).cast(hierarchy.schema[name].dataType).alias(name)
                for name in measures
            )
        )
    )
    in_cycle = F.col("outcome") == "in_loop"
    cycle_members = lookup(
        outcomes.filter(in_cycle).drop(*measures), cycle_totals, ["end_id"]
    )
    return outcomes.filter(~in_cycle).unionByName(cycle_members)
