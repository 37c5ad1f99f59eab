"""Test virtual-slot sharding: shard balance, assignment stability and slot map persistence."""

import zlib
from collections import Counter, defaultdict

import pytest

from earnmark.errors import ConcurrentWriteError
from earnmark.llm import sharding
from earnmark.llm.queries import balanced_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import rows_of


def get_shard_sizes(assigned_df) -> list[int]:
    return [size for _, size in rows_of(assigned_df.groupBy("shard").sum("size"))]


def test_shards_are_balanced_contiguous_and_colocate_identical_texts(
    spark_at_scale, folders
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(folders["medium"], "documents")
    }
    result_df = balanced_shards(spark_at_scale, folders["medium"])
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert rows_of(result_df, "doc_id", "size", "text_crc32") == expected
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for shard, slot, doc_id in rows_of(result_df, "shard", "slot", "doc_id"):
        slots_by_shard[shard].append(slot)
        shards_by_text[texts[doc_id]].add(shard)
    assert list(slots_by_shard) == list(range(24)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values()) and max(
        get_shard_sizes(result_df)
    ) < 1.02 * min(get_shard_sizes(result_df))


def test_oversized_group_is_split_across_shards(spark):
    texts = ["copy"] * 2000 + [f"{n:04d}" for n in range(4000)]
    records_df = sharding.add_size_and_text_hash(documents(spark, texts).repartition(2))
    sizes = get_shard_sizes(
        sharding.assign_shards(records_df, sharding.build_slot_map(records_df, 10))
    )
    assert max(sizes) < 1.02 * min(sizes)


@pytest.mark.parametrize("shards", [7, 9])
def test_rebalancing_limits_data_movement_and_retains_previous_versions(
    spark, tmp_path, shards
):
    records_df = sharding.add_size_and_text_hash(
        documents(spark, [f"text {n}" for n in range(6000)]).repartition(2)
    )
    store = sharding.SlotMapStore(spark, str(tmp_path))
    store.save(sharding.build_slot_map(records_df, 8))
    store.save(sharding.rebalance(records_df, store.load(), shards))
    sizes = get_shard_sizes(sharding.assign_shards(records_df, store.load()))
    assert len(sizes) == shards and max(sizes) < 1.02 * min(sizes)
    assert sharding.find_moved_records(
        records_df, store.load(1), store.load(2)
    ).count() < 1.05 * 6000 / max(8, shards)
    with pytest.raises(ConcurrentWriteError):
        store.save(store.load())


def test_write_shards_preserves_edge_case_and_duplicate_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(
            spark, EDGE_CASE_TEXTS * 2, [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
        )
    )
    sharding.write_shards(
        docs_df,
        sharding.build_slot_map(sharding.add_size_and_text_hash(docs_df), 3),
        str(tmp_path / "out"),
    )
    assert Counter(
        rows_of(spark.read.parquet(str(tmp_path / "out")), "doc_id", "text", "row")
    ) == Counter(rows_of(docs_df, "doc_id", "text", "row"))
