"""Mixing sources to target weights by weighted sampling without replacement.

A source's target is met with as many complete epochs as fit. For the rest, every document draws an
exponential key divided by its quality weight (Efraimidis and Spirakis, 2006), and the documents
are taken in key order until their running size reaches the budget. Only built-in functions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.steps import (
    TEXT_KEY,
    join_results_to_docs,
    materialize_step,
    text_key,
    unique_column_name,
)
from earnmark.operators.joins import lookup
from earnmark.operators.ordered import rows_before, with_prefix_aggregates, sum_before

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a frame that has one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weigh the sources by name; `None` names the documents without a source."""
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Deal out weights in turn to the sources in code point order, with the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        placed = with_prefix_aggregates(
            sources, [], [F.asc_nulls_last("source")], place=rows_before()
        )
        turn = (F.col("place") % len(cycle)).cast("int")
        return placed.withColumn(
            "weight", F.lit([float(weight) for weight in cycle])[turn]
        ).drop("place")

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """The sources share `volume` times the corpus's words; none is used over `max_epochs` times."""

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(
    docs: DataFrame, recipe: MixConfig, quality: DataFrame | None = None
) -> DataFrame:
    """Decide how often the mix takes each document, without moving any text.

    Returns per row `doc_id`, `source`, `size` in words, `source_size`, the source's `target`,
    `copies` and `taken` (size times copies). Documents stay whole, so a source misses its target by
    at most half of its largest document. The draw depends only on the seed and the row's content.

    `quality` gives `doc_id`s a `weight`; it is 1 where absent or null, and the greatest counts
    where repeated. Documents whose weight is not positive are drawn last. A null text has size 0, a
    null source is a source, and repeated rows are drawn one after the other.
    """
    sized = materialize_step(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            text_key("source"),
        )
    )
    targets = compute_source_targets(
        materialize_step(
            sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        ),
        recipe,
    )
    drawn = (
        _with_weight(sized, quality)
        .withColumn("draw", _exponential_key(recipe.seed))
        .drop("weight")
    )
    order = [F.asc_nulls_last("draw"), "doc_id", TEXT_KEY]
    queued = with_prefix_aggregates(
        drawn, ["source"], order, words_before=sum_before(F.col("size"))
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.col("target") - epochs * F.col("source_size")
    copies = epochs + (F.col("words_before") + F.col("size") / 2 < budget).cast("long")
    return lookup(queued, targets, ["source"], nulls_match=True).select(
        *sized.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken")
    )


def compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add to each `source` and `source_size` its `target` number of words.

    What a source cannot supply within `max_epochs` is shared among the others by weight, again and
    again until no target is above its ceiling. Each pass reads one row of sums.
    """
    weighted = materialize_step(recipe.weighting(sources))
    ceiling = F.col("source_size") * float(recipe.max_epochs)
    words_per_weight = 0.0
    while True:
        is_full = F.col("weight") * words_per_weight >= ceiling
        unplaced = F.sum("source_size") * float(recipe.volume) - F.sum(
            F.when(is_full, ceiling).otherwise(0)
        )
        raised = weighted.agg(
            F.try_divide(unplaced, F.sum(F.when(~is_full, F.col("weight"))))
        ).first()[0]
        if raised is None or raised <= words_per_weight:
            break
        words_per_weight = raised
    target = F.least(F.col("weight") * words_per_weight, ceiling)
    return weighted.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, recipe: MixConfig, quality: DataFrame | None = None
) -> DataFrame:
    """The mix itself: every row of `docs`, with all its columns, as often as `plan_mix` takes it."""
    copies = unique_column_name(docs, "copies")
    turn = unique_column_name(docs, "turn")
    plan = plan_mix(docs, recipe, quality).groupBy("doc_id", TEXT_KEY)
    counts = materialize_step(
        plan.agg(
            F.struct(F.sum("copies").alias("all"), F.count("*").alias("rows")).alias(
                copies
            )
        )
    )
    planned = join_results_to_docs(
        docs, counts.filter(F.col(copies)["all"] > 0), "source", how="inner"
    )
    total = F.col(copies)["all"]
    rows = F.col(copies)["rows"]

    # Repeated rows cannot be told apart in the plan, so they take turns at their joint copies.
    numbered = planned.filter(rows == 1).withColumn(turn, F.lit(0))
    if not counts.filter(rows > 1).isEmpty():
        repeated = planned.filter(rows > 1).select(
            "doc_id", text_key("source"), F.struct("*").alias("row")
        )
        turns = with_prefix_aggregates(
            materialize_step(repeated), ["doc_id", TEXT_KEY], [], turn=rows_before()
        )
        numbered = numbered.union(turns.select("row.*", "turn"))
    share = F.floor((total + rows - 1 - F.col(turn)) / rows).cast("int")
    return numbered.withColumn(turn, F.explode(F.array_repeat(F.lit(0), share))).drop(
        copies, turn
    )


def _with_weight(sized: DataFrame, quality: DataFrame | None) -> DataFrame:
    if quality is None:
        return sized.withColumn("weight", F.lit(1.0))
    doc_id = F.col("doc_id").try_cast(sized.schema["doc_id"].dataType).alias("doc_id")
    weights = quality.groupBy(doc_id).agg(
        F.max("weight").cast("double").alias("weight")
    )
    return lookup(sized, weights, ["doc_id"]).fillna({"weight": 1.0})


def _exponential_key(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", TEXT_KEY), 12)
    return F.when(
        F.col("weight") > 0, -F.log((bits + 0.5) / float(1 << 52)) / F.col("weight")
    )
