"""PII detection by bootstrapped contextual extraction (Agichtein and Gravano, 2000).

Fixed rules find seed entities. The words around every identifier form lexical patterns, and
patterns and identifiers form a bipartite graph. Scoring alternates: a pattern is scored by the identifiers
it matches, and an identifier by its best pattern. High-confidence patterns detect what the rules missed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from earnmark.llm.batches import add_batched_columns, as_strings
from earnmark.llm.pii_mentions import KINDS, find_mentions, hash_identifier
from earnmark.llm.steps import (
    TEXT_KEY,
    join_results_to_docs,
    materialize_step,
    materialize_step_with_metrics,
    text_key,
    unique_column_name,
)
from earnmark.operators.frames import records_to_df
from earnmark.operators.joins import lookup

_MENTIONS_TYPE = "array<struct<start long, end long, kind string, refuted boolean, instance long, patterns array<string>>>"

ID_PATTERNS = tuple(
    f"{id_type} {label} <code>"
    for id_type in (
        "passport",
        "staff",
        "employee",
        "personnel",
        "badge",
        "patient",
        "tax",
    )
    for label in ("number", "no", "id")
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its identifiers of that kind, divided by
    the sum of its distinct identifier count and the smoothing term `doubt`. `generations` caps the number
    of iterations, since each adds semantic drift. `seeds` maps additional known values, such as a few
    staff numbers, to their kinds. Alphanumeric identifiers have no recognisable format, so
    `id_patterns` are trusted from the start and their matches seed the kind `id`.
    """

    min_confidence: float = 0.6
    doubt: float = 3.0
    generations: int = 4
    seeds: Mapping[str, str] = field(default_factory=dict)
    id_patterns: tuple[str, ...] = ID_PATTERNS


@dataclass(frozen=True)
class PiiFindings:
    """Detection results: `spans` per row with its `doc_id`, and the trusted `patterns` with `kind` and `confidence`."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PiiFindings:
    """Find personal data in the full `text` of every row, scanning each text once.

    Spans have `start` and `end` (code points, end exclusive), `kind` and `by_rule`, and are sorted
    by start and kind. Null and empty texts have no spans. Rows with null or duplicate ids each get their
    own result, but duplicates do not raise a pattern's confidence. Other columns are ignored.
    """
    mention_type = to_arrow_type(DataType.fromDDL(_MENTIONS_TYPE))

    def extract_mentions(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array([find_mentions(text) for text in as_strings(texts)], mention_type)
        ]

    key_columns = ["doc_id", TEXT_KEY]
    scanned = materialize_step(
        add_batched_columns(
            docs.select("doc_id", text_key(), "text"),
            "text",
            extract_mentions,
            f"mentions {_MENTIONS_TYPE}",
            key_columns,
        )
    )
    # A matching ID pattern is a mention's only context; otherwise "staff number" would boost the generic "number" pattern.
    matched_id_patterns = F.filter(
        "patterns", lambda pattern: pattern.isin(list(config.id_patterns))
    )
    contexts = F.when(F.size(matched_id_patterns) > 0, matched_id_patterns).otherwise(
        F.col("patterns")
    )
    mention_patterns = scanned.select(*key_columns, F.inline("mentions")).withColumn(
        "pattern", F.explode(contexts)
    )
    patterns = _bootstrap_patterns(mention_patterns, config)

    unlabelled = mention_patterns.where(
        F.col("kind").isNull() & ~F.col("refuted")
    ).select(*key_columns, "start", "end", "pattern")
    pattern_spans = (
        lookup(unlabelled, patterns, ["pattern"], "inner")
        .groupBy(*key_columns, "start", "end")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .groupBy(*key_columns)
        .agg(
            F.collect_list(
                _span(F.col("start"), F.col("end"), F.col("best.kind"), False)
            ).alias("discovered")
        )
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: _span(mention["start"], mention["end"], mention["kind"], True),
    )
    joined = lookup(
        scanned.select(*key_columns, rule_spans.alias("ruled")),
        materialize_step(pattern_spans),
        key_columns,
        nulls_match=True,
    )
    sorted_spans = F.sort_array(F.concat("ruled", F.coalesce("discovered", F.array())))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("precedence"))
    return PiiFindings(joined.select(*key_columns, spans.alias("spans")), patterns)


def _span(start: Column, end: Column, kind: Column, by_rule: bool) -> Column:
    precedence = F.array_position(F.lit(list(KINDS)), kind)
    fields = {
        "start": start,
        "precedence": precedence,
        "end": end,
        "kind": kind,
        "by_rule": F.lit(by_rule),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _bootstrap_patterns(
    mention_patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Alternately score patterns and instances until no new instance is labelled or the generation limit is reached."""
    edges = materialize_step(
        mention_patterns.groupBy("pattern", "instance").agg(
            F.min("kind").alias("seed"), F.min("refuted").alias("refuted")
        )
    )
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    configured_seeds = (
        {"instance": hash_identifier(value), "kind": kind}
        for value, kind in config.seeds.items()
    )
    id_edges = edges.where(F.col("pattern").isin(list(config.id_patterns))).withColumn(
        "kind", F.lit("id")
    )
    seeds = (
        records_to_df(
            edges.sparkSession, configured_seeds, "instance long, kind string"
        )
        .union(edges.where(F.col("seed").isNotNull()).select("instance", "seed"))
        .union(id_edges.select("instance", "kind"))
        .withColumn("confidence", F.lit(1.0))
    )
    instance_labels, num_labelled = _select_best_labels(seeds)
    for generation in range(1, max(1, config.generations) + 1):
        votes = lookup(edges, instance_labels, ["instance"], "inner").groupBy(
            "pattern", "kind"
        )
        patterns = materialize_step(
            votes.agg(F.sum("confidence").alias("support"))
            .join(degrees, "pattern")
            .withColumn(
                "confidence",
                F.round(F.col("support") / (F.col("degree") + config.doubt), 9),
            )
            .where(F.col("confidence") >= config.min_confidence)
            .select("pattern", "kind", "confidence")
        )
        if generation == config.generations:
            break
        inferred_labels = lookup(
            edges.where(~F.col("refuted")), patterns, ["pattern"], "inner"
        ).select(*seeds.columns)
        prev_num_labelled = num_labelled
        instance_labels, num_labelled = _select_best_labels(
            seeds.union(inferred_labels)
        )
        if num_labelled == prev_num_labelled:
            break
    trusted_patterns = patterns.union(id_edges.select("pattern", "kind", F.lit(1.0)))
    return materialize_step(
        trusted_patterns.groupBy("pattern", "kind").agg(
            F.max("confidence").alias("confidence")
        )
    )


def _select_best_labels(candidate_labels: DataFrame) -> tuple[DataFrame, int]:
    best = candidate_labels.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    instance_labels, metrics = materialize_step_with_metrics(
        best.select("instance", "best.*"), instances=F.count("*")
    )
    return instance_labels, metrics["instances"]


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `docs` with each PII span in `text` replaced by a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans produce one placeholder. Texts without spans (including nulls) and other columns are unchanged.
    """

    @F.udf("string", useArrow=True)
    def redact(text: str | None, spans: list | None) -> str | None:
        if text is None:
            return None
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    spans_column = unique_column_name(docs, "spans")
    detected_spans = (
        find_personal_data(docs, config).spans.where(F.size("spans") > 0).distinct()
    )
    docs_with_spans = join_results_to_docs(
        docs, materialize_step(detected_spans.withColumnRenamed("spans", spans_column))
    )
    # Only texts that have spans are serialized to the Python UDF.
    redacted = redact(
        F.when(F.col(spans_column).isNotNull(), F.col("text")), F.col(spans_column)
    )
    return docs_with_spans.withColumn("text", F.coalesce(redacted, "text")).drop(
        spans_column
    )
