"""Test byte-pair encoding and decoding against the tokenizers library."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earnmark.llm import bpe
from earnmark.llm.inputs import get_tokenizer_path
from earnmark.llm.queries import BPE_TOKENIZER, bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\xa0", "'s", "aaa", "<|endoftext|>", "Σ", "́", "The", "1"]
)


@pytest.fixture(scope="module", params=[BPE_TOKENIZER, "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.BytePairCodec, Tokenizer]:
    return bpe.BytePairCodec(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    codec, tokenizer = both
    ids = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, t) for t in texts
    ]


def test_edge_case_texts_round_trip_on_spark(spark, both):
    codec, tokenizer = both
    result_df = bpe.decode_ids(
        bpe.encode_texts(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), codec
        ),
        codec,
    )
    expected = [
        (*reference_round_trip(tokenizer, text), "mine") for text in EDGE_CASE_TEXTS
    ]
    assert [
        tuple(row) for row in result_df.select("ids", "decoded", "_source").collect()
    ] == expected


def test_cache_eviction_does_not_change_results(both, monkeypatch):
    codec, tokenizer = both
    monkeypatch.setattr(bpe, "MEMO_BYTES", 0)
    for text in ("one two three", "three four one"):
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference_round_trip(tokenizer, text)[0]
        ]


def test_null_and_unknown_ids_are_skipped(spark, both):
    codec, tokenizer = both
    ids_df = create_df(
        spark, [(None,), ([None, -5, 320, 10**6, 321],)], "ids array<int>"
    )
    assert rows_of(bpe.decode_ids(ids_df, codec), "decoded") == [
        ("",),
        (tokenizer.decode([320, 321]),),
    ]


def test_rejects_tokenizer_with_dropout(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(BPE_TOKENIZER)).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "t.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.BytePairCodec(str(tmp_path / "t.json"))


def test_corpus_digests_match_reference_tokenizer(spark, folders):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_TOKENIZER))
    expected = []
    for row in read_rows(folders["small"], "documents"):
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert rows_of(bpe_round_trip(spark, folders["small"])) == sorted(expected)
