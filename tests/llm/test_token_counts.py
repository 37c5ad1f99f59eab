"""Compare token counts with a reference Viterbi search and with SentencePiece on a unigram model."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from earnmark.llm.inputs import get_tokenizer_path
from earnmark.llm.queries import PIECE_MODEL, token_counts
from earnmark.llm.token_counts import UnigramModel, count_tokens, aggregate_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel(get_tokenizer_path(PIECE_MODEL))


def viterbi_count(model: UnigramModel, text: str | None) -> int:
    """Count the tokens in the best segmentation of the full text, without pre-tokenization or a trie."""
    text, best = model.normalize(text or ""), [(0.0, 0)]
    for end, char in enumerate(text, 1):
        candidates = [
            (best[start][0] + model.scores[text[start:end]], best[start][1] + 1)
            for start in range(max(0, end - 16), end)
            if text[start:end] in model.scores
        ]
        if char not in model.scores:
            candidates.append(
                (best[-1][0] + model.unknown_score, best[-1][1] + len(char.encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("the ing  é\n") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=6,
    )
)
def test_prefix_sharing_preserves_token_counts(model, texts):
    assert list(model.count(pa.array(texts))[1]) == [
        viterbi_count(model, text) for text in texts
    ]


def test_unigram_model_counts_match_sentencepiece(tmp_path):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(1)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcé", k=rng.randint(1, 4)))
        for _ in range(150)
    } | {"▁"}
    unknown_piece = encode_piece("<unk>", 0, 2)
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    encoded_pieces = [
        unknown_piece,
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    encoded_pieces += [
        encode_piece(text, -rng.uniform(2, 12), 1) for text in sorted(pieces)
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join([*encoded_pieces, byte_fallback]))

    texts = [
        "".join(rng.choices("aaabbbcé  ж", k=rng.randrange(80))) for _ in range(300)
    ]
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_file=str(path)).encode(texts)
    ]
    assert list(UnigramModel(str(path)).count(pa.array(texts))[1]) == expected


def test_counts_edge_case_and_duplicate_rows_and_preserves_other_columns(spark, model):
    texts = EDGE_CASE_TEXTS * 2
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts))), model
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        viterbi_count(model, text) for text in EDGE_CASE_TEXTS
    ] * 2
    assert set(rows_of(counts_df, "_source", "size")) == {("mine", "mine")}


def test_corpus_total_approximates_bpe_token_count(spark, folders):
    texts = [row["text"] for row in read_rows(folders["small"], "documents")]
    bpe_token_count = sum(
        map(
            len,
            SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL)).encode(
                texts
            ),
        )
    )
    totals = aggregate_token_counts(token_counts(spark, folders["small"])).first()
    assert totals.documents == len(texts) and totals.tokens == pytest.approx(
        bpe_token_count, rel=0.03
    )
