"""Detect data entry errors in the product catalog and calculate their commission impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import MARGIN, as_doubles, or_zero, sum_or_zero
from earnmark.functions.rates import STANDARD_PLAN, RatePlan
from earnmark.functions.text import normalize_text
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.joins import lookup, sparse_lookup
from earnmark.operators.totals import compute_rep_weights
from earnmark.schemas import CATEGORIES
from earnmark.scratch import materialize
from earnmark.sources.datasets import read_sales_tables

MAX_EDIT_DISTANCE = 2


def closest_match(text: Column, candidates: Sequence[str]) -> Column:
    """Return the closest candidate within `MAX_EDIT_DISTANCE`, or null if there is none.

    Matching ignores leading and trailing spaces and ASCII case.
    """
    scored_candidates = (
        F.struct(
            F.levenshtein(normalize_text(text), F.lit(word.upper())).alias("edits"),
            F.lit(word).alias("word"),
        )
        for word in candidates
    )
    best_match = F.array_min(F.array(*scored_candidates))
    return F.when(best_match["edits"] <= MAX_EDIT_DISTANCE, best_match["word"])


def suggest_repairs(products: DataFrame) -> DataFrame:
    """Suggest fixes for entries with a misspelled category or a margin entered as a percentage.

    A suggestion is null when no fix applies to that field. `copies` is the entry's row count.
    """
    category = F.col("category")
    margin = F.col("margin_pct")
    suggestions = {
        "suggested_category": F.when(
            ~category.isin(*CATEGORIES), closest_match(category, CATEGORIES)
        ),
        "suggested_margin": F.when(
            (margin > 1) & (margin <= 100), (margin / 100).cast("decimal(6,5)")
        ),
    }
    return (
        products.groupBy(
            "product_id", category, margin.cast(MARGIN).alias("margin_pct")
        )
        .agg(F.count("*").alias("copies"))
        .withColumns(suggestions)
        .dropna(how="all", subset=list(suggestions))
    )


def add_overpaid_commission(
    repairs: DataFrame,
    transactions: DataFrame,
    reps: DataFrame,
    plan: RatePlan = STANDARD_PLAN,
) -> DataFrame:
    """Add each entry's closed `sales` count and the commission `overpaid` due to an incorrect margin."""
    repairs = materialize(repairs)
    flagged_product_ids = repairs.select("product_id").distinct()
    sales = filter_closed_sales(transactions)
    affected_sales = sparse_lookup(
        sales, flagged_product_ids, ["product_id"], "left_semi"
    )
    full_margin_commission = F.col("amount") * F.coalesce(
        "rate_sum", F.lit(plan.base_rate)
    )
    product_totals = (
        lookup(
            affected_sales,
            compute_rep_weights(reps, [], plan),
            ["rep_id"],
            skew_from=sales,
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales"),
            sum_or_zero(full_margin_commission).cast("decimal(24,6)").alias("basis"),
        )
    )
    overpaid = F.col("basis") * (F.col("margin_pct") - F.col("suggested_margin"))
    return repairs.join(product_totals, "product_id", "left").select(
        *repairs.columns,
        or_zero("sales").alias("sales"),
        or_zero(overpaid.cast("double") * F.col("copies")).alias("overpaid"),
    )


def catalog_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for mistyped categories and margins, and report the overpaid commission."""
    transactions, reps, products = read_sales_tables(spark, data_dir)
    return as_doubles(
        add_overpaid_commission(suggest_repairs(products), transactions, reps)
    )
