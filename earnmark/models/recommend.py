"""Recommend products that a rep has not sold yet, based on what similar reps sell.

Reps are grouped into communities by label propagation on the bipartite rep-product graph. Unlike
clustering with a fixed number of clusters, it finds more communities as the business grows, and unlike
co-occurrence counts or factor models it never forms product pairs or scores every rep against
every product. All steps are linear in the number of distinct rep-product pairs.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.lake.layout import Lake
from earnmark.models.scorecard import TRAINING_END, record_score
from earnmark.operators.bipartite import packed_graph
from earnmark.operators.enrich import filter_closed_sales
from earnmark.operators.frames import union_all
from earnmark.operators.joins import lookup
from earnmark.operators.ordered import rows_before, with_prefix_aggregates
from earnmark.operators.sizing import bounded_task_size
from earnmark.scratch import materialize, scratch_scope
from earnmark.sources.datasets import read_inputs

log = logging.getLogger(__name__)

SUGGESTIONS = "gold/product_suggestions"
PAIR_KEYS = ["rep_id", "product_id"]
RANKS_PER_ROW = 4096
MAX_ITERATIONS = 10
CONVERGENCE_THRESHOLD = 0.15


def find_communities(pairs: DataFrame, max_passes: int, settled: float) -> DataFrame:
    """Return each rep's `community` and `partners`, the number of distinct products it has sold.

    Every product starts in its own community. Reps and products then alternately take their neighbours'
    top label by sales-weighted vote. Votes from high-volume nodes are down-weighted, or hubs such as the
    house account and the best-selling product would collapse everything into one community.

    Iteration stops once the fraction of reps changing community is at most `settled`, or with a warning
    after `max_passes`.
    """

    def select_labels(
        node: np.ndarray, n: np.ndarray, community: np.ndarray, sales: np.ndarray
    ) -> tuple:
        """Return each node's top-voted community, sales count and degree. Ties go to the largest label."""
        labels, label_idx = np.unique(community, return_inverse=True)
        candidates, candidate_idx = np.unique(
            node * len(labels) + label_idx, return_inverse=True
        )
        candidate_node, candidate_label = np.divmod(candidates, len(labels))
        degree = np.bincount(node)
        votes = np.zeros_like(candidates)
        max_votes = np.zeros_like(degree)
        best_label = np.zeros_like(degree)
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        np.add.at(votes, candidate_idx, (n / np.sqrt(sales) * 1e6).astype(np.int64))
        np.maximum.at(max_votes, candidate_node, votes)
        is_max = votes == max_votes[candidate_node]
        np.maximum.at(best_label, candidate_node[is_max], candidate_label[is_max])
        return labels[best_label], np.bincount(node, n), degree

    def propagate_labels(src_nodes: DataFrame, src_key: str, dst_key: str) -> DataFrame:
        messages = src_nodes.select(src_key, "community", "sales")
        return materialize(
            graph.gather(
                dst_key,
                messages,
                select_labels,
                "community long, sales long, partners long",
            )
        )

    products = pairs.groupBy("product_id").agg(F.sum("n").alias("sales"))
    with packed_graph(pairs, PAIR_KEYS, "n") as graph:
        reps = propagate_labels(
            products.withColumn("community", F.xxhash64("product_id")),
            "product_id",
            "rep_id",
        )
        for _ in range(max_passes):
            previous = reps.select("rep_id", F.col("community").alias("earlier")).hint(
                "merge"
            )
            reps = propagate_labels(
                propagate_labels(reps, "rep_id", "product_id"), "product_id", "rep_id"
            )
            change_rate = reps.join(previous, "rep_id").agg(
                F.avg((F.col("community") != F.col("earlier")).cast("int"))
            )
            if (change_rate.first()[0] or 0) <= settled:
                break
        else:
            log.warning("the communities had not settled after %d passes", max_passes)
    return reps.drop("sales")


def rank_products(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Assign products a zero-based `rank` within each community and globally (null community).

    The global `score` is below 1 and increases with the number of reps selling the product. The community
    score adds the number of members who sell it, so global popularity only breaks ties.
    """
    peer_counts = materialize(
        lookup(pairs, members, ["rep_id"], "inner")
        .groupBy("community", "product_id")
        .agg(F.count("*").alias("peers"))
    )
    rep_count = F.sum("peers")
    global_scores = peer_counts.groupBy("product_id").agg(
        (rep_count / (rep_count + 1)).alias("score")
    )
    community_scores = lookup(
        peer_counts, global_scores, ["product_id"], "inner"
    ).select(
        "community", "product_id", (F.col("peers") + F.col("score")).alias("score")
    )
    order = [F.desc("score"), "product_id"]
    return with_prefix_aggregates(
        union_all([community_scores, global_scores]),
        ["community"],
        order,
        rank=rows_before(),
    )


def generate_unsold_candidates(
    pairs: DataFrame, members: DataFrame, top: int
) -> DataFrame:
    """Return each rep's `top` unsold products from both its community ranking and the global ranking.

    A rep that has sold k products must have `top` unsold ones among a ranking's first k + `top`.
    Ranks are partitioned into blocks to avoid skew, spreading a rep with a large k over many tasks.
    """
    last_rank = F.col("partners") + top - 1
    block = F.explode(F.sequence(F.lit(0), last_rank, F.lit(RANKS_PER_ROW)))
    rank = F.explode(
        F.sequence("block", F.least(F.col("block") + RANKS_PER_ROW - 1, last_rank))
    )
    candidate_ranks = (
        members.withColumn("block", block)
        .repartition("rep_id", "block")
        .withColumn("rank", rank)
        .select(
            "rep_id",
            "rank",
            F.explode(F.array("community", F.lit(None))).alias("community"),
        )
    )
    ranking = materialize(rank_products(pairs, members))
    # Use a sort-merge join: Spark estimates the exploded ranks at the size of `members` and would broadcast them.
    candidates = lookup(
        candidate_ranks.hint("merge"),
        ranking,
        ["community", "rank"],
        "inner",
        nulls_match=True,
    )
    rank_window = Window.partitionBy("rep_id", "community").orderBy("rank")
    return (
        candidates.join(pairs.hint("merge"), PAIR_KEYS, "left_anti")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(*PAIR_KEYS, "community", "score")
    )


def select_top_candidates(candidates: DataFrame, top: int) -> DataFrame:
    """Deduplicate candidates by highest score and return each rep's `top` products, numbered from 1."""
    score_window = Window.partitionBy("rep_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.groupBy(*PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .select(
            "rep_id",
            F.row_number().over(score_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(F.col("position") <= top)
    )


@scratch_scope()
def recommend_products(
    transactions: DataFrame,
    products: DataFrame,
    lake: Lake,
    training_end: str,
    top: int = 5,
    max_passes: int = MAX_ITERATIONS,
    settled: float = CONVERGENCE_THRESHOLD,
) -> DataFrame:
    """Generate and store catalog product suggestions from the sales before `training_end`.

    A suggestion is a hit if the rep sells the product in the holdout period. The hit count is recorded
    against a popularity baseline that suggests the most widely sold products.
    """
    sales = filter_closed_sales(transactions).dropna(subset=["rep_id", "date"])
    sales = lookup(
        sales, products.select("product_id").distinct(), ["product_id"], "left_semi"
    )
    is_training = F.col("date") < training_end
    with bounded_task_size(transactions):
        pairs = materialize(
            sales.filter(is_training).groupBy(*PAIR_KEYS).agg(F.count("*").alias("n"))
        )
        candidates = materialize(
            generate_unsold_candidates(
                pairs, find_communities(pairs, max_passes, settled), top
            )
        )
    suggestions_table = lake.table(SUGGESTIONS)
    suggestion_count = suggestions_table.replace(select_top_candidates(candidates, top))

    baseline = select_top_candidates(candidates.filter(F.isnull("community")), top)
    predictions = union_all(
        [suggestions_table.read().withColumn("learned", F.lit(True)), baseline]
    )
    hits = predictions.hint("merge").join(
        sales.filter(~is_training).select(*PAIR_KEYS).distinct(), PAIR_KEYS
    )
    hit_counts = hits.agg(F.count("learned"), F.count_if(F.isnull("learned"))).first()
    record_score(
        lake, "product_suggestions", "hits", *map(float, hit_counts), suggestion_count
    )
    return suggestions_table.read()


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    training_end: str = TRAINING_END,
    max_passes: int = MAX_ITERATIONS,
    settled: float = CONVERGENCE_THRESHOLD,
) -> DataFrame:
    """Recommend five catalog products that each rep has not sold yet, based on what similar reps sell."""
    tables = read_inputs(spark, data_dir, "sales_transactions", "products")
    return recommend_products(
        *tables,
        Lake(spark, lake_dir),
        training_end,
        max_passes=max_passes,
        settled=settled
    )
