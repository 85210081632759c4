"""Split Arrow text columns into words on executors, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from armsize.llm.arrays import iter_chunk_bounds, lengths_to_offsets

# Approximate bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 20
# CachedWordEncoder scans its entire cache for each slice, so it uses larger slices.
ENCODER_SLICE_BYTES = 4 << 20
# The encoder's cache is cleared when it exceeds this size.
_CACHE_BYTES = 48 << 20
# Matches a word that no word-based tokenizer splits.
PLAIN_WORD = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"
_KNOWN = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})

type Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build a large string or large binary array. The inverse of ``get_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: int | str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``slice_bytes`` of text."""
    sizes = pc.binary_length(batch.column(column)).to_numpy()
    for start, stop in iter_chunk_bounds(lengths_to_offsets(sizes), slice_bytes):
        yield batch.slice(start, stop - start)


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on Unicode whitespace, dropping empty tokens."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return TokenizedTexts.of(
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def split_at_word_boundaries(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly at boundaries that a word-based tokenizer never merges across.

    Boundaries fall before a space or line feed that follows a visible one- or two-byte character,
    and before a punctuation mark from ``!`` to ``.`` that follows a lowercase Latin-1 letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
    current_byte = data[candidates]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_lowercase = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    after_lowercase |= (lead_byte == 0xC3) & (prev_byte >= 0x9F) & (prev_byte != 0xB7)
    is_whitespace = (current_byte == ord(" ")) | (current_byte == ord("\n"))
    is_punctuation = current_byte >= ord("!")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (is_whitespace & after_visible) | (
        is_punctuation & after_lowercase
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        from_bytes(data, boundaries, pa.large_string()),
        np.searchsorted(boundaries, offsets),
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    digest = xxhash.xxh3_64_intdigest
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([digest(value, seed) for value in values], np.uint64)


class CachedWordEncoder:
    """Encodes texts word by word, passing only uncached words to ``encode_words``.

    Both the encoder and ``encode_words`` take strings and return concatenated ids with offsets.
    """

    def __init__(self, encode_words: Encode) -> None:
        self._encode_words = encode_words
        self._known = _KNOWN.empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_at_word_boundaries(texts)
        if self._known.nbytes > _CACHE_BYTES:
            self._known = _KNOWN.empty_table()
        # This argument order builds the hash table on the slice's few words and streams the cache.
        codes = pc.index_in(self._known["word"], value_set=words.distinct)
        cached_codes = codes.drop_null().to_numpy()
        new_codes = np.delete(np.arange(len(words.distinct)), cached_codes)
        new_words = words.distinct.take(new_codes)
        ids, offsets = self._encode_words(new_words)
        new_ids = from_bytes(ids, offsets * ids.itemsize, pa.large_binary())
        id_lookup = pa.concat_arrays(
            [*self._known["ids"].filter(codes.is_valid()).chunks, new_ids]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], schema=_KNOWN)]
        )

        code_to_index = np.empty(len(id_lookup), np.int64)
        code_to_index[np.append(cached_codes, new_codes)] = np.arange(len(id_lookup))
        data, offsets = get_bytes_and_offsets(
            id_lookup.take(code_to_index[words.codes])
        )
        return data.view(ids.dtype), offsets[words.offsets] // ids.itemsize
