"""License detection by k-gram matching and diagonal voting, using only built-in Spark functions.

Each rolling word k-gram of a text is joined to its occurrences in the templates. A match votes for
its diagonal, the offset between its text and template positions. An exact copy of a template puts
all its votes on one diagonal. Insertions and deletions shift votes to nearby diagonals, so these
are merged into a band. A band's span is accepted based on how many words it matches in order.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from earnmark.llm.steps import materialize_step, materialize_step_with_metrics

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    names: Templates = LICENSE_NAMES,
    notices: Templates = LICENSE_NOTICES,
    gram_width: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find license names and notices in the full `text` of each row.

    Returns `doc_id`, `n_words` and `spans` (sorted by position) for each row. A span has `first_word`
    (zero-based), `end_word` (exclusive), `label`, `similarity` and `is_name`. Names must match word
    for word, and every occurrence is reported. Notices must reach `min_similarity`, computed as
    matched words divided by the greater of the template and span lengths. When notices overlap,
    the most similar one is kept.

    A-Z are lowercased, and words are split on non-alphanumeric ASCII characters. Null and empty
    texts have no words and no spans. Rows with null or duplicate ids are scanned independently, and
    other columns are ignored.
    """
    grams, metrics = materialize_step_with_metrics(
        _template_grams(docs.sparkSession, names, notices, gram_width),
        widths=F.collect_set("width"),
    )
    matches = materialize_step(
        _match_grams(docs, grams, sorted(metrics["widths"]) or [gram_width])
    )
    bands = _group_diagonal_bands(
        matches.filter(F.col("template").isNotNull()).repartition("row"), min_similarity
    )
    spans = _resolve_overlapping_spans(_align_bands(bands, min_similarity))
    span = F.struct("first_word", "end_word", "label", "similarity", "is_name")
    spans_by_row = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("spans")
    )
    doc_rows = (
        matches.filter("opens_text").select("row", "doc_id", "n_words").distinct()
    )
    return doc_rows.join(spans_by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _words(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), _CAPITALS, _CAPITALS.lower()
    )
    return F.array_remove(F.split(lowercased, SEPARATORS), "")


def _gram_hash(start_col: str, width: int) -> Column:
    return F.xxhash64(
        F.lit(width), *(F.get("words", F.col(start_col) + i) for i in range(width))
    )


def _template_grams(
    spark: SparkSession, names: Templates, notices: Templates, gram_width: int
) -> DataFrame:
    """Return all template k-grams; a template with fewer than k words yields one shorter gram."""
    records = [
        {"label": label, "text": text, "is_name": is_name}
        for templates, is_name in ((names, True), (notices, False))
        for label, text in templates
    ]
    parsed = F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<label string, text string, is_name boolean>>",
    )
    hashes = F.array(
        *(_gram_hash("offset", width) for width in range(1, gram_width + 1))
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(parsed).alias("number", "given"))
        .withColumn("words", _words("given.text"))
        .withColumn("width", F.least(F.size("words"), F.lit(gram_width)))
        .filter(F.col("width") > 0)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
        )
        .select(
            F.element_at(hashes, F.col("width")).alias("hash"),
            F.slice("words", F.col("offset") + 1, F.col("width")).alias("gram"),
            F.struct(
                "number",
                "given.label",
                "given.is_name",
                F.size("words").alias("length"),
            ).alias("template"),
            "offset",
            "width",
        )
    )


def _match_grams(docs: DataFrame, grams: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the k-gram matches between texts and templates, plus a row for the start of each text.

    The templates are passed to the scan as arguments, so the broadcast does not grow with the corpus.
    """
    doc_grams = (
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            _words("text").alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .withColumn(
            "rolling",
            F.explode(F.array(*(_gram_hash("place", width) for width in widths))),
        )
    )
    # Also compare the words to rule out hash collisions.
    words_match = F.slice("words", F.col("place") + 1, F.col("width")) == F.col("gram")
    return (
        doc_grams.join(
            F.broadcast(grams),
            (F.col("rolling") == F.col("hash")) & words_match,
            "left",
        )
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "opens_text": F.coalesce("place", F.lit(0)) == 0,
            }
        )
        .filter(F.col("opens_text") | F.col("template").isNotNull())
        .select(
            "row",
            "doc_id",
            "n_words",
            "opens_text",
            "template",
            "place",
            "offset",
            "width",
        )
    )


def _group_diagonal_bands(matches: DataFrame, min_similarity: float) -> DataFrame:
    """Group votes into bands of diagonals whose gaps are within a notice's edit tolerance."""
    votes = matches.groupBy(
        "row", "template", (F.col("place") - F.col("offset")).alias("diagonal")
    ).agg(F.collect_list(F.struct("offset", "place", "width")).alias("votes"))
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    length = F.col("template.length")
    shifted_length = (
        length + F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    )
    is_same_band = ~F.col("template.is_name") & (
        length / shifted_length >= min_similarity
    )
    return (
        votes.withColumn("opens_band", F.when(is_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(diagonal_window))
        .groupBy("row", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _align_bands(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Align each band's votes in template order without double-counting text or template words."""

    def extend_alignment(state: Column, vote: Column) -> Column:
        template_end = vote["offset"] + vote["width"]
        text_end = vote["place"] + vote["width"]
        newly_matched = F.least(
            vote["width"],
            template_end - state["template_end"],
            text_end - state["text_end"],
        )
        return F.when(
            newly_matched > 0,
            _alignment_state(state["matched"] + newly_matched, template_end, text_end),
        ).otherwise(state)

    aligned = bands.withColumn(
        "chain",
        F.aggregate(
            "votes", _alignment_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
        ),
    )
    start = F.col("votes")[0]["place"]
    end = F.col("chain.text_end")
    return aligned.select(
        "row",
        "template.*",
        start.cast("long").alias("first_word"),
        end.cast("long").alias("end_word"),
        (F.col("chain.matched") / F.greatest("template.length", end - start)).alias(
            "similarity"
        ),
    ).filter(
        F.col("similarity") >= F.when(F.col("is_name"), 1.0).otherwise(min_similarity)
    )


def _alignment_state(matched: Column, template_end: Column, text_end: Column) -> Column:
    return F.struct(
        matched.alias("matched"),
        template_end.alias("template_end"),
        text_end.alias("text_end"),
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all name spans and the best match in each group of overlapping notice spans.

    Related licenses differ by only a word or two, so one notice can match several templates.
    """
    position_window = Window.partitionBy("row", "is_name").orderBy(
        "first_word", "number"
    )
    prev_max_end = F.max("end_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("row", "is_name", "passage").orderBy(
        F.desc("similarity"), F.desc("length"), "number"
    )
    return (
        spans.withColumn(
            "opens_passage", F.when(F.col("first_word") < prev_max_end, 0).otherwise(1)
        )
        .withColumn("passage", F.sum("opens_passage").over(position_window))
        .withColumn("standing", F.rank().over(rank_window))
        .filter(F.col("is_name") | (F.col("standing") == 1))
    )
