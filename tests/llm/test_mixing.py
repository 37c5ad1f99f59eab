"""Test source mixing: target sizes, epochs and weighted sampling."""

from collections import Counter, defaultdict

import pytest

from earnmark.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from earnmark.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    documents,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, get_physical_plan, rows_of


def reference_redistributed_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        tokens_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if tokens_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: tokens_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_mix_is_deterministic_and_approximates_redistributed_targets(
    spark, spark_at_scale, folders, tmp_path
):
    rows = [tuple(row.values()) for row in read_rows(folders["small"], "documents")]
    sources = [None, "", "￿", "🙂", "Z"] * 2
    rows += [
        (1000 + n, text, None, sources[n], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[(n, n % 2, None) for n in range(100)]
    )
    plan = rows_of(source_mix(spark_at_scale, data_dir))
    assert plan == rows_of(source_mix(spark, data_dir))
    assert [row[:2] for row in plan] == sorted(
        (row[0], len((row[1] or "").encode().split())) for row in rows
    )

    rows_by_source = defaultdict(list)
    for _, size, source_size, target, sampled_tokens, source, copies in plan:
        rows_by_source[source].append(
            (size, source_size, target, sampled_tokens, copies)
        )
    targets = reference_redistributed_targets(
        {
            source: sum(row[0] for row in group)
            for source, group in rows_by_source.items()
        }
    )
    for source, group in rows_by_source.items():
        sizes, source_sizes, reported_targets, sampled_tokens, copies = zip(*group)
        assert set(source_sizes) == {sum(sizes)} and reported_targets[
            0
        ] == pytest.approx(targets[source])
        assert abs(sum(sampled_tokens) - targets[source]) <= max(sizes) / 2 + 1e-6
        assert max(copies) <= min(2, min(copies) + 1)


def test_sampling_follows_quality_weights(spark):
    quality_df = create_df(
        spark,
        [(n, [3.0, None, 0.0][n % 3]) for n in range(9000)],
        "doc_id long, weight double",
    )
    plan_df = plan_mix(
        documents(spark, ["word"] * 9000),
        MixConfig(named_weights({"web": 1}), volume=0.1),
        quality_df,
    )
    sample_counts = Counter(
        doc_id % 3 for (doc_id,) in rows_of(plan_df.filter("copies = 1"), "doc_id")
    )
    assert (
        sample_counts.total() == 900
        and sample_counts[2] == 0
        and 2.3 < sample_counts[0] / sample_counts[1] < 3.3
    )


def test_mix_replicates_rows_as_planned_with_duplicate_or_null_ids(spark):
    rows = [(1, "a b", None, "web", 3)] * 5 + [
        (None, "c d", None, "web", 3),
        (2, None, None, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, [*rows, (3, "e f g h", None, "spam", 7)], TABLE_SCHEMAS["documents"]
        )
    )
    config = MixConfig(named_weights({"web": 1, None: 1}), volume=1.125)
    mixed_df = mix_sources(docs_df, config)
    planned_ids = [
        (n,)
        for n, copies in rows_of(plan_mix(docs_df, config), "doc_id", "copies")
        for _ in range(copies)
    ]
    assert rows_of(mixed_df, "doc_id") == planned_ids and len(planned_ids) == 9
    assert mixed_df.columns == docs_df.columns and set(
        rows_of(mixed_df, "copies", "turn")
    ) == {("mine", "mine")}
    assert "Python" not in get_physical_plan(mixed_df)
