"""A toxicity classifier over sliding windows of words.

The recurrent network's input for each word is its word embedding concatenated with the mean
embedding of its character n-grams, so unseen spellings resemble known ones. A text's score is the
maximum over its windows. Labels are document-level, so each epoch trains on the windows that
currently score highest.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earnmark.llm import recurrent
from earnmark.llm.batches import (
    BLOCK_SIZE,
    as_strings,
    bounded_slices,
    code_points,
    dictionary_encode_words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix_hashes,
)
from earnmark.llm.shingles import shingle_set

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_PUNCTUATION = "“”„‘’«»…–—¡¿"
_NGRAM_LENGTHS = (3, 5)
_WINDOWS_PER_BATCH = 512
_WORDS_PER_BATCH = 8192


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window: int = 32
    stride: int = 24
    embedding: int = 8
    hidden: int = 8
    gram_bits: int = 15
    vocabulary: int = 8192
    epochs: int = 6
    steps_per_epoch: int = 60
    batch: int = 128
    rate: float = 0.02
    seed: int = 0


class WindowedTexts:
    """A batch of texts as sliding windows of dictionary-encoded words. Word id -1 pads short windows."""

    def __init__(self, texts: pa.Array, settings: NetworkSettings):
        word_to_id: dict[str, int] = {}
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        blocks = [texts[rows] for rows in bounded_slices(sizes, BLOCK_SIZE)] or [texts]
        self.sequence, lengths = map(
            np.concatenate, zip(*(_encode_words(block, word_to_id) for block in blocks))
        )
        self.words = list(word_to_id)
        self.offsets = lengths_to_offsets(lengths)
        word_batches = (
            self.words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(word_to_id) + 1, _WORDS_PER_BATCH)
        )
        self.grams, ngram_counts = map(
            np.concatenate,
            zip(
                *(
                    _hash_char_ngrams(batch, settings.gram_bits)
                    for batch in word_batches
                )
            ),
        )
        self.gram_offsets = lengths_to_offsets(ngram_counts)

        last_start = np.maximum(lengths - settings.window, 0)
        self.window_counts = np.where(
            lengths > 0, -(-last_start // settings.stride) + 1, 0
        )
        self.owners = parent_indices(self.window_counts)
        starts = (
            concat_ranges(np.zeros_like(lengths), self.window_counts) * settings.stride
        )
        self._starts = self.offsets[self.owners] + np.minimum(
            starts, last_start[self.owners]
        )
        self._steps = np.arange(settings.window)[:, None]

    def text(self, text_index: int) -> np.ndarray:
        """Return the word ids of one text."""
        return self.sequence[self.offsets[text_index] : self.offsets[text_index + 1]]

    def windows(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the word ids of the selected windows, with shape (steps, windows)."""
        positions = self._starts[window_indices] + self._steps
        return np.where(
            positions < self.offsets[self.owners[window_indices] + 1],
            self.sequence.take(positions, mode="clip"),
            -1,
        )

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated character n-gram hashes of the given words and the count per word."""
        ngram_counts = self.gram_offsets[word_ids + 1] - self.gram_offsets[word_ids]
        return (
            self.grams[concat_ranges(self.gram_offsets[word_ids], ngram_counts)],
            ngram_counts,
        )


def _encode_words(
    texts: pa.Array, word_to_id: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' word ids and each text's word count, adding new words to `word_to_id` in place."""
    raw_words, raw_word_ids, offsets = dictionary_encode_words(texts, _SEPARATORS)
    normalized_ids = [
        word_to_id.setdefault(word.lower().strip(_UNICODE_PUNCTUATION), len(word_to_id))
        for word in as_strings(raw_words)
    ]
    return np.array(normalized_ids, np.int32)[raw_word_ids], np.diff(offsets)


def _hash_char_ngrams(
    words: Sequence[str], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the n-grams at each word's start marker and characters, and the count per word."""
    padding = " " * (max(_NGRAM_LENGTHS) - 1)
    chars, lengths = code_points([f"^{word}{padding}" for word in words])
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - len(padding))
    hashes = np.zeros(len(starts), np.uint64)
    ngrams = []
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        hashes = mix_hashes(hashes + chars[length - 1 :][starts].astype(np.uint64))
        if length in _NGRAM_LENGTHS:
            ngrams.append((hashes >> np.uint64(64 - hash_bits)).astype(np.int32))
    return np.column_stack(ngrams).ravel(), (lengths - len(padding)) * len(ngrams)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Out-of-vocabulary words share embedding 0 and differ only in their n-grams."""

    settings: NetworkSettings
    vocabulary: Mapping[str, int]
    weights: recurrent.Weights

    def to_json(self) -> str:
        """Serialize the model to a few megabytes of JSON, so it can be trained once and reused on any corpus."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model from the output of `to_json`."""
        payload = json.loads(text)
        weights = {
            name: np.array(values, np.float32)
            for name, values in payload["weights"].items()
        }
        return cls(
            NetworkSettings(**payload["settings"]), payload["vocabulary"], weights
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum probability over the windows of each text, or 0 for a text without words."""
        windowed = WindowedTexts(texts, self.settings)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            windowed.owners,
            recurrent.sigmoid(self.window_logits(windowed).astype(np.float64)),
        )
        return scores

    def window_logits(self, windowed: WindowedTexts) -> np.ndarray:
        """Compute the logit of every window."""
        features = np.zeros(
            (len(windowed.words) + 1, 2 * self.settings.embedding), np.float32
        )
        for word_ids in np.array_split(
            np.arange(len(windowed.words)), len(windowed.words) // _WORDS_PER_BATCH + 1
        ):
            features[word_ids] = self._features(
                self._entries(windowed, word_ids), *windowed.grams_of(word_ids)
            )
        logits = np.empty(len(windowed.owners), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            windows = windowed.windows(batch_slice)
            logits[batch_slice], _ = recurrent.forward(
                self.weights, features.take(windows, axis=0), windows >= 0
            )
        return logits

    def gradients(
        self, windowed: WindowedTexts, window_indices: np.ndarray, labels: np.ndarray
    ) -> recurrent.Weights:
        """Compute the gradients of the mean cross-entropy loss over the selected windows."""
        windows = windowed.windows(window_indices)
        mask = windows >= 0
        word_ids, inverse_indices = np.unique(windows[mask], return_inverse=True)
        vocab_ids, (ngrams, ngram_counts) = self._entries(
            windowed, word_ids
        ), windowed.grams_of(word_ids)
        inputs = np.zeros(
            (*windows.shape, 2 * self.settings.embedding), self.weights["words"].dtype
        )
        inputs[mask] = self._features(vocab_ids, ngrams, ngram_counts)[inverse_indices]
        logits, backward = recurrent.forward(self.weights, inputs, mask, learning=True)
        network_grads, input_grads = backward(
            (recurrent.sigmoid(logits) - labels) / len(labels)
        )
        word_grads, subword_grads = np.hsplit(
            _sum_rows_by_index(inverse_indices, input_grads[mask], len(word_ids)), 2
        )
        ngram_grads = np.repeat(
            subword_grads / ngram_counts[:, None].astype(np.float32),
            ngram_counts,
            axis=0,
        )
        return network_grads | {
            "words": _sum_rows_by_index(
                vocab_ids, word_grads, len(self.weights["words"])
            ),
            "grams": _sum_rows_by_index(
                ngrams, ngram_grads, len(self.weights["grams"])
            ),
        }

    def _entries(self, windowed: WindowedTexts, word_ids: np.ndarray) -> np.ndarray:
        return np.array(
            [
                self.vocabulary.get(windowed.words[word_id], 0)
                for word_id in word_ids.tolist()
            ],
            np.int64,
        )

    def _features(
        self, vocab_ids: np.ndarray, ngrams: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        ngram_sums = np.add.reduceat(
            self.weights["grams"].take(ngrams, axis=0),
            lengths_to_offsets(ngram_counts)[:-1],
        )
        return np.hstack(
            [self.weights["words"][vocab_ids], ngram_sums / ngram_counts[:, None]]
        )


def _sum_rows_by_index(
    indices: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(indices, column, num_groups) for column in rows.T]
    ).astype(rows.dtype)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
    odds_ratio: float = 1.0,
) -> ToxicityModel:
    """Train on full texts with boolean labels. With no training examples, every text scores near 0.

    `odds_ratio` is the odds of a toxic text in the corpus divided by the odds among `texts`.
    """
    rng = np.random.default_rng(settings.seed)
    windowed = WindowedTexts(texts, settings)
    train_indices = _deduplicate_texts(windowed)
    vocabulary, toxicity_priors = _build_vocabulary(
        windowed, labels, train_indices, settings.vocabulary
    )
    weights = recurrent.init_weights(2 * settings.embedding, settings.hidden, rng) | {
        "words": np.zeros((len(vocabulary) + 1, settings.embedding), np.float32),
        "grams": np.zeros((1 << settings.gram_bits, settings.embedding), np.float32),
    }
    weights["words"][1:, 0] = toxicity_priors
    weights["bias"] -= 3
    model = ToxicityModel(settings, vocabulary, weights)
    optimizer = recurrent.Adam(weights)

    first_windows = lengths_to_offsets(windowed.window_counts)[train_indices]
    for epoch in range(settings.epochs if len(train_indices) else 0):
        logits = (
            model.window_logits(windowed) if epoch else rng.random(len(windowed.owners))
        )
        top_windows = np.lexsort((-logits, windowed.owners))[first_windows]
        for _ in range(settings.steps_per_epoch):
            batch_indices = rng.integers(len(train_indices), size=settings.batch)
            batch_labels = labels[train_indices[batch_indices]]
            # Every window of a non-toxic text is a valid negative, so sample a random one half of the time.
            random_windows = first_windows[batch_indices] + rng.integers(
                windowed.window_counts[train_indices[batch_indices]]
            )
            window_indices = np.where(
                batch_labels | (rng.random(settings.batch) < 0.5),
                top_windows[batch_indices],
                random_windows,
            )
            optimizer.step(
                model.gradients(windowed, window_indices, batch_labels),
                settings.rate * (1 - epoch / settings.epochs),
            )
    weights["bias"] += np.log(odds_ratio)
    return model


def _deduplicate_texts(windowed: WindowedTexts) -> np.ndarray:
    """Return the indices of texts with words, excluding most duplicates and near-duplicates.

    Duplicates would otherwise count as independent evidence. A text is dropped if it shares any
    MinHash band, computed over word shingles, with an earlier text.
    """
    seen_bands, unique_indices = set(), []
    for text_index in np.flatnonzero(windowed.window_counts):
        hashes = shingle_set(
            windowed.text(text_index).astype(np.uint64) + np.uint64(1), width=8
        )
        minhashes = []
        for _ in range(8):
            hashes = mix_hashes(hashes)
            minhashes.append(hashes.min())
        bands = set(zip(minhashes[::2], minhashes[1::2]))
        if seen_bands.isdisjoint(bands):
            unique_indices.append(text_index)
        seen_bands |= bands
    return np.array(unique_indices, np.int64)


def _build_vocabulary(
    windowed: WindowedTexts,
    labels: np.ndarray,
    train_indices: np.ndarray,
    max_size: int,
) -> tuple[dict[str, int], np.ndarray]:
    """Select the words that get their own embedding and compute a toxicity prior for each.

    The prior is the lower confidence bound on the toxic rate among texts containing the word, minus
    the overall toxic rate. It is used to initialize the word's embedding.
    """
    doc_freqs = np.zeros(len(windowed.words))
    toxic_freqs = np.zeros(len(windowed.words))
    train_labels = labels[train_indices]
    for text_index, label in zip(train_indices, train_labels):
        # Fancy indexing increments a repeated index only once, so each word counts once per text.
        doc_freqs[windowed.text(text_index)] += 1
        toxic_freqs[windowed.text(text_index)] += label
    margin = 2 * np.sqrt(
        toxic_freqs * (doc_freqs - toxic_freqs) / np.maximum(doc_freqs, 1) + 1
    )
    toxicity_priors = np.maximum(
        (toxic_freqs + 2 - margin) / (doc_freqs + 4)
        - train_labels.sum() / max(len(train_labels), 1),
        0,
    )
    selected_ids = np.lexsort((-doc_freqs, -toxicity_priors))[:max_size]
    selected_ids = selected_ids[
        (toxicity_priors[selected_ids] > 0) | (doc_freqs[selected_ids] >= 20)
    ]
    return {
        windowed.words[word_id]: vocab_id
        for vocab_id, word_id in enumerate(selected_ids, 1)
    }, 4 * toxicity_priors[selected_ids]
