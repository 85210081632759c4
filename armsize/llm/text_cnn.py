"""A convolutional text classifier in NumPy (Kim, EMNLP 2014) over hashed word embeddings.

A word's vector is the sum of four embedding table rows: two indexed by hashes of the word and two
by hashes of its prefix. This needs no vocabulary, keeps words distinct after a single collision,
and generalizes to unseen forms of a known stem. Filters of several widths are convolved over the
full text, followed by max pooling, a ReLU and a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from armsize.llm.arrays import lengths_to_offsets, pad_segments
from armsize.llm.words import (
    from_bytes,
    hash_strings,
    get_bytes_and_offsets,
    split_on_whitespace,
    split_batch_by_bytes,
)

_STEM_LETTERS = 4
_ROWS_PER_WORD = 4
_COMMON_TEXTS = 20
_WINDOWS_PER_BATCH = 8192
# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…"
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(0x100)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network architecture and stochastic gradient descent."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 1200
    texts_per_class: int = 12
    learning_rate: float = 0.2
    seed: int = 0


class HashedTexts(NamedTuple):
    """Maps word ``j`` of text ``i`` to the embedding rows ``rows[codes[offsets[i] + j]]``."""

    rows: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> HashedTexts:
        data, offsets = get_bytes_and_offsets(texts)
        cleaned = from_bytes(
            data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets, pa.large_string()
        )
        words = split_on_whitespace(cleaned)
        normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION))
        stems = pc.utf8_slice_codeunits(
            normalized, 0, _STEM_LETTERS
        ).dictionary_encode()
        stem_hashes = hash_strings(stems.dictionary, seed=1)[stems.indices.to_numpy()]
        hashes32 = np.column_stack([hash_strings(normalized), stem_hashes]).view(
            np.uint32
        )
        return cls((hashes32 % n_buckets).astype(np.int32), words.codes, words.offsets)

    def text(self, i: int) -> np.ndarray:
        return self.rows[self.codes[self.offsets[i] : self.offsets[i + 1]]]


class TextCnn(NamedTuple):
    """Model weights. Each filter is stored as one row, zero-padded to the maximum filter width."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        pooled, _ = self._pool(HashedTexts.of(texts, len(self.table)))
        return self._probability(pooled)

    def gradients(
        self, texts: HashedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, TextCnn]:
        """Return embedding row indices and the gradient of the mean log loss.

        The gradient's ``table`` is sparse: it has one entry per returned index.
        """
        pooled, max_windows = self._pool(texts)
        logit_grad = ((self._probability(pooled) - labels) / len(labels)).astype(
            np.float32
        )
        conv_grad = logit_grad[:, None] * self.output * (pooled > 0)
        # Max pooling passes the gradient to one window per text and filter.
        is_word = max_windows > 0
        rows = texts.rows[max_windows[max_windows > 0] - 1]
        inputs = np.zeros((*max_windows.shape, self.table.shape[1]), np.float32)
        inputs[is_word] = self.table[rows].sum(axis=1)
        input_grad = (conv_grad[:, :, None] * self.filters).reshape(inputs.shape)
        return rows.ravel(), TextCnn(
            table=np.repeat(input_grad[is_word], _ROWS_PER_WORD, axis=0),
            filters=np.einsum("tf,tfwd->fwd", conv_grad, inputs).reshape(
                self.filters.shape
            ),
            filter_bias=conv_grad.sum(axis=0),
            output=logit_grad @ pooled,
            output_bias=logit_grad.sum(keepdims=True),
        )

    def _pool(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activation and its window's word codes for each text and filter.

        Word codes are 1-based; 0 is padding.
        """
        width = self.filters.shape[1] // self.table.shape[1]
        embeddings = np.zeros((len(texts.rows) + 1, self.table.shape[1]), np.float32)
        embeddings[1:] = sum(self.table.take(rows, 0) for rows in texts.rows.T)
        codes, starts = pad_segments(texts.codes + 1, texts.offsets, width)
        windows = sliding_window_view(codes, width)
        stops = starts + np.maximum(np.diff(texts.offsets), 1)
        max_values = np.full((len(starts), len(self.filters)), -np.inf, np.float32)
        max_indices = np.zeros(max_values.shape, np.int64)
        filter_indices = np.arange(len(self.filters))
        for text_idx, (start, stop) in enumerate(
            zip(starts.tolist(), stops.tolist(), strict=True)
        ):
            for batch_start in range(start, stop, _WINDOWS_PER_BATCH):
                batch = windows[
                    batch_start : min(batch_start + _WINDOWS_PER_BATCH, stop)
                ]
                responses = (
                    self.filters @ embeddings.take(batch, 0).reshape(len(batch), -1).T
                )
                batch_argmax = responses.argmax(axis=1)
                batch_max = responses[filter_indices, batch_argmax]
                np.copyto(
                    max_indices[text_idx],
                    batch_start + batch_argmax,
                    where=batch_max > max_values[text_idx],
                )
                np.maximum(max_values[text_idx], batch_max, out=max_values[text_idx])
        return np.maximum(max_values + self.filter_bias, 0), windows[max_indices]

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled.astype(np.float64) @ self.output + self.output_bias
        return np.exp(-np.logaddexp(0, -logits))


def train(examples: pa.Table, config: TrainingConfig = TrainingConfig()) -> TextCnn:
    """Train a model on a table of ``text`` and 0/1 ``label``, using class-balanced batches.

    If a class has no examples, the model always predicts nearly 1 (only class 1 was seen) or
    nearly 0 (otherwise).
    """
    rng = np.random.default_rng(config.seed)
    network, filter_mask = _init_network(config, rng)
    labels = examples["label"].to_numpy()
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output[:], network.output_bias[:] = 0, (
            10 if len(class_indices[1]) else -10
        )
        return network

    chunks = (
        chunk
        for batch in examples.to_batches()
        for chunk in split_batch_by_bytes(batch, "text")
    )
    hashed_chunks = [HashedTexts.of(chunk["text"], config.buckets) for chunk in chunks]
    text_refs = [
        (chunk, i) for chunk in hashed_chunks for i in range(len(chunk.offsets) - 1)
    ]
    doc_counts = np.zeros((2, config.buckets), np.int32)
    for (chunk, i), label in zip(text_refs, labels, strict=True):
        doc_counts[label, chunk.text(i).ravel()] += 1
    # Initialize frequent words randomly so filters can distinguish phrases. Rare ones stay zero.
    is_frequent = doc_counts.sum(axis=0) >= _COMMON_TEXTS
    network.table[is_frequent] = rng.normal(
        0, 0.1, (is_frequent.sum(), config.dimensions)
    )
    network.table[:, 0] = _positive_class_evidence(*doc_counts, labels.mean())

    for step in range(config.steps):
        batch = np.concatenate(
            [rng.choice(indices, config.texts_per_class) for indices in class_indices]
        )
        texts = [
            chunk.text(i)
            for chunk, i in (text_refs[example_idx] for example_idx in batch)
        ]
        offsets = lengths_to_offsets([len(text) for text in texts])
        hashed_batch = HashedTexts(
            np.concatenate(texts), np.arange(offsets[-1]), offsets
        )
        rows, grads = network.gradients(hashed_batch, labels[batch])
        learning_rate = config.learning_rate * (1 - step / config.steps)
        np.subtract.at(network.table, rows, learning_rate * grads.table)
        for weights, grad in zip(network[1:], grads[1:], strict=True):
            weights -= learning_rate * grad
        network.filters[~filter_mask] = 0
    return network


def _init_network(
    config: TrainingConfig, rng: np.random.Generator
) -> tuple[TextCnn, np.ndarray]:
    """Return a network that responds to embedding dimension 0, and its active filter weight mask."""
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = np.arange(widths.max()).repeat(config.dimensions) < widths[:, None]
    filters = rng.normal(0, 0.1, filter_mask.shape)
    filters[:, :: config.dimensions] += 1 / np.sqrt(widths[:, None])
    weights = (
        np.zeros((config.buckets, config.dimensions), np.float32),
        filters * filter_mask,
        np.zeros(len(widths)),
        np.full(len(widths), 1 / len(widths)),
        np.array([-1.0]),
    )
    return TextCnn(*(np.asarray(param, np.float32) for param in weights)), filter_mask


def _positive_class_evidence(
    neg_counts: np.ndarray, pos_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each hash bucket by how far its positive rate's Wilson lower bound exceeds the base rate.

    Max pooling only trains on the window with the highest activation. Initializing from this score
    makes that window a predictive word rather than an arbitrary rare word in a long text.
    """
    z = 3.0
    totals = np.maximum(neg_counts + pos_counts, 1)
    margin = z * np.sqrt(pos_counts * (neg_counts / totals) + z**2 / 4)
    lower_bound = (pos_counts + z**2 / 2 - margin) / (totals + z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
