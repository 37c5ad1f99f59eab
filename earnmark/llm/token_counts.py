"""Token counting under a unigram model, using Viterbi decoding over a shared trie.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of a
block of texts are therefore stored in a trie, and each node's forward score and token count are
computed once. A text's count is the sum of the counts at its pre-tokens' terminal nodes.
"""

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from earnmark.llm.batches import (
    add_batched_columns,
    as_strings,
    code_points,
    dictionary_encode_chunks,
    lengths_to_offsets,
)

SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the least likely piece.
UNKNOWN_PENALTY = 10.0
_CHAR_BITS = 21
_CHAR_MASK = (1 << _CHAR_BITS) - 1
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class UnigramModel:
    """The pieces of a SentencePiece model file with their log probabilities.

    A BPE model file stores merge ranks instead of probabilities. Its pieces are assigned
    probabilities by Zipf's law, so the counts reflect the most likely segmentation under that
    vocabulary. They are within a few percent of the actual BPE token counts.
    """

    def __init__(self, path: str):
        self._processor = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        special_piece_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.byte_fallback = any(map(processor.is_byte, range(len(processor))))
        self.scores = _log_probabilities(
            {
                processor.id_to_piece(piece_id).replace(
                    SPACE_MARK, " "
                ): processor.get_score(piece_id)
                for piece_id in range(len(processor))
                if not any(check(piece_id) for check in special_piece_checks)
            }
        )
        if any(" " in piece.lstrip(" ") for piece in self.scores):
            raise ValueError(f"{path} has pieces that reach across words")
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self._index_pieces()

    def _index_pieces(self) -> None:
        """Build a transition table with one state per piece prefix. State 0 is the empty prefix."""
        prefixes = sorted(
            {piece[:end] for piece in self.scores for end in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = np.array(
            [
                prefix_to_state[prefix[:-1]] << _CHAR_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        order = np.argsort(transitions)
        self._moves, self._targets = transitions[order], order + 1
        char_pairs = {
            ord(prefix[-2]) << _CHAR_BITS | ord(prefix[-1])
            for prefix in prefixes
            if len(prefix) > 1
        }
        self._joined_pairs = pa.array(char_pairs, pa.int64())
        # The trailing sentinel is for dead state -1, from which no piece can be completed.
        self._state_scores = np.array(
            [*(self.scores.get(prefix, -np.inf) for prefix in prefixes), -np.inf]
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization rules and replace space markers with plain spaces."""
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the pre-token count and token count of each text."""
        normalized = pa.array(
            [self.normalize(text) for text in as_strings(texts)], pa.large_string()
        )
        pretokens, pretoken_ids, offsets = dictionary_encode_chunks(normalized)
        cumulative_counts = lengths_to_offsets(
            self.terminal_counts(as_strings(pretokens))[pretoken_ids]
        )
        return [np.diff(offsets), np.diff(cumulative_counts[offsets])]

    def terminal_counts(self, pretokens: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in the best segmentation of each non-empty pre-token.

        Segmentation restarts between two characters that are not adjacent in any piece. Splitting
        there keeps the trie shallow even for scripts that are written without spaces.
        """
        chars, lengths = code_points(pretokens)
        offsets = lengths_to_offsets(lengths)
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = pc.invert(
            pc.is_in(
                chars[:-1].astype(np.int64) << _CHAR_BITS | chars[1:],
                self._joined_pairs,
            )
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return np.diff(
            lengths_to_offsets(self._walk_trie(chars, boundaries))[
                np.searchsorted(boundaries, offsets)
            ]
        )

    def _walk_trie(self, chars: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the token count at the terminal node of each character span.

        The trie is built one level at a time. Each node has one column per partially matched piece,
        holding its match state (`states`) and the score and token count at its start position.
        """
        lengths = np.diff(boundaries)
        span_counts = np.zeros_like(lengths)
        active_spans = np.arange(len(lengths))
        node = np.zeros(len(active_spans), np.int64)
        states = np.zeros((1, 1), np.int64)
        scores = np.zeros((1, 1))
        counts = np.zeros((1, 1), np.int64)
        for depth in range(lengths.max(initial=0)):
            edges, node = np.unique(
                node << _CHAR_BITS | chars[boundaries[active_spans] + depth],
                return_inverse=True,
            )
            parent = edges >> _CHAR_BITS
            char = edges & _CHAR_MASK
            states = self._advance(states[parent], char)
            scores = scores[parent]
            counts = counts[parent]
            best_score, best_count = self._best_ending(states, scores, counts, char)
            is_live = (states >= 0).any(axis=0)
            states = np.column_stack([states[:, is_live], np.zeros_like(parent)])
            scores = np.column_stack([scores[:, is_live], best_score])
            counts = np.column_stack([counts[:, is_live], best_count])
            is_finished = lengths[active_spans] == depth + 1
            span_counts[active_spans[is_finished]] = best_count[node[is_finished]]
            active_spans = active_spans[~is_finished]
            node = node[~is_finished]
        return span_counts

    def _advance(self, states: np.ndarray, char: np.ndarray) -> np.ndarray:
        is_live = states >= 0
        transition_keys = (states << _CHAR_BITS | char[:, None])[is_live]
        indices = np.searchsorted(self._moves, transition_keys).clip(
            max=len(self._moves) - 1
        )
        states[is_live] = np.where(
            self._moves[indices] == transition_keys, self._targets[indices], -1
        )
        return states

    def _best_ending(
        self,
        states: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
        char: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's forward score and token count, breaking ties by the longest final piece."""
        piece_scores = self._state_scores[states]
        is_unknown = np.isinf(piece_scores[:, -1])
        piece_scores[is_unknown, -1] = self.unknown_score
        total_scores = scores + piece_scores
        token_counts = counts + 1
        if self.byte_fallback:
            token_counts[is_unknown, -1] += np.searchsorted(
                _UTF8_LENGTH_BOUNDARIES, char[is_unknown], "right"
            )
        best_indices = np.arange(len(total_scores)), total_scores.argmax(axis=1)
        return total_scores[best_indices], token_counts[best_indices]


def _log_probabilities(scores: Mapping[str, float]) -> dict[str, float]:
    if not all(score.is_integer() for score in scores.values()):
        return dict(scores)
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(
    docs: DataFrame, model: UnigramModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `n_pretokens` and `n_tokens` for the full `text` of every row, without a shuffle.

    Null and empty texts count as 0. An out-of-vocabulary character counts as one token per UTF-8
    byte if the model has byte fallback, and otherwise as one token. Duplicate rows are counted
    separately, and existing output columns are overwritten. `keep` limits the pass-through columns.
    """
    return add_batched_columns(
        docs, "text", model.count, "n_pretokens long, n_tokens long", keep
    )


def aggregate_token_counts(token_counts: DataFrame, *group_columns: str) -> DataFrame:
    """Return the document count and total and maximum token counts per group, including null groups."""
    return token_counts.groupBy(*group_columns).agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
