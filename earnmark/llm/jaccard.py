"""Exact Jaccard similarity join on word shingles using prefix filtering (Xiao et al., 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Documents are joined on those prefix shingles, candidates are pruned by length, positional and suffix
filters, and each remaining pair is verified once. Identical sets are deduplicated before the join.

Texts are split on ASCII whitespace with A-Z lowercased. A text shorter than the shingle width forms
a single shingle. A null or blank text has no shingles and, like a row with a null id, never matches.
Duplicate rows each get a result; different texts that share an id are connected through that id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.components import connected_components, with_component
from earnmark.llm.shingles import build_ranked_shingle_sets
from earnmark.llm.steps import (
    TEXT_KEY,
    join_results_to_docs,
    materialize_step,
    materialize_step_with_metrics,
    text_key,
    unique_column_name,
)
from earnmark.operators.joins import lookup

SUFFIX_PIVOTS = 32


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a self-join. Sets match if their Jaccard similarity is at least `percent`%.

    `members` has one row per document with its `doc_id`, `size` and `set_id`, the minimum id among
    documents with an identical set. `sets` holds the distinct sets that could have a match.
    """

    members: DataFrame
    sets: DataFrame
    percent: int

    @classmethod
    def of(cls, docs: DataFrame, width: int = 5, percent: int = 75) -> "JaccardJoin":
        """Build `width`-word shingle sets from the full `text` of each row; other columns are ignored."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must lie in 1..100"
            )
        ranked = materialize_step(build_ranked_shingle_sets(docs, width, percent))
        with_digest = ranked.filter(F.col("digest").isNotNull()).drop("shared")
        canonical_ids = with_digest.groupBy("digest").agg(
            F.min("doc_id").alias("set_id")
        )
        singletons = (
            ranked.filter(F.col("digest").isNull())
            .drop("shared")
            .withColumn("set_id", F.col("doc_id"))
        )
        members = materialize_step(
            singletons.unionByName(lookup(with_digest, canonical_ids, ["digest"])).drop(
                "digest"
            )
        )
        duplicates = members.filter(F.col("set_id") != F.col("doc_id")).select(
            "doc_id", TEXT_KEY
        )
        sets = ranked.filter(F.col("shared").isNotNull()).join(
            duplicates, ["doc_id", TEXT_KEY], "left_anti"
        )
        return cls(
            members,
            materialize_step(
                sets.select(F.col("doc_id").alias("set_id"), "size", "shared")
            ),
            percent,
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets, with ids `low` and `high` and their `similarity`.

        The pair count is quadratic in the size of a near-duplicate cluster. `groups` finds the
        clusters without enumerating every pair.
        """
        prefixes = self._prefixes().withColumn("component_id", F.col("set_id"))
        return self._verify(
            materialize_step(self._candidates(materialize_step(prefixes)))
        )

    def groups(self) -> DataFrame:
        """Return `members` with `component_id`, the minimum `doc_id` in each connected component.

        The first pass compares each set with only the best candidate for each prefix shingle, which
        connects a near-duplicate cluster in linear work. The full join then skips pairs that are
        already connected, since their edges cannot change any component.
        """
        prefixes = self._prefixes()
        scored_set = F.struct(
            (F.col("reach") / F.col("size")).alias("promise"), "set_id", "size", "reach"
        )
        best_sets = prefixes.groupBy("shingle").agg(
            F.max(scored_set).alias("other"), F.count("*").alias("holders")
        )
        shared_prefixes = materialize_step(
            lookup(
                prefixes,
                best_sets.filter("holders > 1").drop("holders"),
                ["shingle"],
                "inner",
            )
        )
        initial_pairs = materialize_step(self._filtered_pairs(shared_prefixes))
        components = connected_components(self._verify(initial_pairs))

        labelled_prefixes = materialize_step(
            with_component(shared_prefixes.drop("other"), components, "set_id")
        )
        remaining_pairs = self._candidates(labelled_prefixes).join(
            initial_pairs, ["low", "high"], "left_anti"
        )
        remaining_pairs, metrics = materialize_step_with_metrics(
            remaining_pairs, pairs=F.count("*")
        )
        if metrics["pairs"]:
            components = connected_components(
                components.union(self._verify(remaining_pairs).select("low", "high"))
            )
        return with_component(self.members, components, "set_id")

    def _prefixes(self) -> DataFrame:
        """Explode each set into one row per prefix `shingle`.

        `reach` is the size of the largest set that could still match if this were the first
        shingle the two sets have in common.
        """
        min_overlap = F.expr(f"(size * {self.percent} + 99) div 100")
        prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
        max_match_size = F.expr(
            f"cast(n_shared - place as long) * {100 + self.percent} div {self.percent} - size"
        )
        return self.sets.select(
            "set_id",
            "size",
            F.size("shared").alias("n_shared"),
            F.posexplode(prefix).alias("place", "shingle"),
        ).select("shingle", "set_id", "size", max_match_size.alias("reach"))

    def _candidates(self, prefixes: DataFrame) -> DataFrame:
        """Return pairs from different components that share a prefix shingle and pass the filters.

        The smaller set of a pair can use a shorter prefix. Sets are first pruned per shingle and
        component using min/max bounds, so most individual pairs are never generated.
        """
        other = F.struct("set_id", "size", "reach").alias("other")
        short_prefixes = prefixes.filter("reach >= size").select(
            "shingle", F.col("component_id").alias("crowd"), other
        )
        component_bounds = short_prefixes.groupBy("shingle", "crowd").agg(
            F.min("other.size").alias("least_size"),
            F.max("other.reach").alias("most_reach"),
        )
        probes = materialize_step(
            lookup(prefixes, component_bounds, ["shingle"], "inner")
            .filter(
                "crowd != component_id and least_size <= least(size, reach) and size <= most_reach"
            )
            .select("shingle", "crowd", "set_id", "size", "reach")
        )
        return self._filtered_pairs(
            lookup(short_prefixes, probes, ["shingle", "crowd"], "inner").filter(
                "other.size <= size"
            )
        )

    def _filtered_pairs(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct (set, `other`) id pairs that pass the length and positional filters."""
        length_filter = 100 * F.least(
            "size", "other.size"
        ) >= self.percent * F.greatest("size", "other.size")
        positional_filter = (F.col("other.size") <= F.col("reach")) & (
            F.col("size") <= F.col("other.reach")
        )
        ids: list[Column] = [F.col("set_id"), F.col("other.set_id")]
        filtered = candidates.filter(
            (ids[0] != ids[1]) & length_filter & positional_filter
        )
        return filtered.select(
            F.least(*ids).alias("low"), F.greatest(*ids).alias("high")
        ).distinct()

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs and materialize those that meet the similarity threshold."""
        percent, joined = self.percent, pairs
        for side in ("low", "high"):
            joined = lookup(
                joined,
                self.sets.toDF(side, f"{side}_size", f"{side}_set"),
                [side],
                "inner",
                skew_from=pairs,
            )

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total_sizes = (
                    batch["low_size"].to_numpy() + batch["high_size"].to_numpy()
                )
                min_overlaps = -(-total_sizes * percent // (100 + percent))
                set_pairs = zip(batch["low_set"], batch["high_set"], min_overlaps)
                overlaps = np.array(
                    [
                        intersection_size(
                            a.values.to_numpy(), b.values.to_numpy(), min_overlap
                        )
                        for a, b, min_overlap in set_pairs
                    ]
                )
                scored = batch.select(["low", "high"]).append_column(
                    "similarity", pa.array(overlaps / (total_sizes - overlaps))
                )
                yield scored.filter(overlaps >= min_overlaps)

        return materialize_step(
            joined.mapInArrow(
                verify_batches,
                pairs.select("low", "high", F.lit(0.0).alias("similarity")).schema,
            )
        )


def intersection_size(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if its upper bound is below `min_overlap`.

    This implements the suffix filter. Pivots from one suffix partition both suffixes, and the
    overlap of two corresponding partitions is at most the size of the smaller one.
    """
    if min(len(left), len(right)) < min_overlap:
        return 0
    prefix_end = min(left[-min_overlap], right[-min_overlap])
    left_split = left.searchsorted(prefix_end, "right")
    right_split = right.searchsorted(prefix_end, "right")
    prefix_overlap = len(
        np.intersect1d(left[:left_split], right[:right_split], assume_unique=True)
    )
    suffixes = left[left_split:], right[right_split:]
    pivots = suffixes[0][:: len(left) // SUFFIX_PIVOTS + 1]
    partition_sizes = [
        np.diff(suffix.searchsorted(pivots), append=len(suffix)) for suffix in suffixes
    ]
    if prefix_overlap + np.minimum(*partition_sizes).sum() < min_overlap:
        return 0
    return prefix_overlap + len(np.intersect1d(*suffixes, assume_unique=True))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns.

    Unmatched documents are kept. Rows with the same id and text are deduplicated.
    """
    groups = JaccardJoin.of(docs, width, percent).groups()
    canonical_keys = materialize_step(
        groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
            "doc_id", TEXT_KEY
        )
    )
    key_col = unique_column_name(docs, TEXT_KEY)
    canonical_docs = join_results_to_docs(docs, canonical_keys, how="left_semi")
    if canonical_keys.groupBy("doc_id", TEXT_KEY).count().filter("count > 1").isEmpty():
        return canonical_docs
    return (
        canonical_docs.withColumn(key_col, text_key())
        .dropDuplicates(["doc_id", key_col])
        .drop(key_col)
    )
