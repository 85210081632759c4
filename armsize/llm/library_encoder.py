"""Encode Arrow text columns with the ``tokenizers`` library within a Spark task."""

from __future__ import annotations

import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from armsize.llm.arrays import lengths_to_offsets, concat_ranges
from armsize.llm.words import PLAIN_WORD, Encode, CachedWordEncoder

_STRINGS_PER_CALL = 100
_PROBE_TEXT = "It's one, two.  Three\n\nfour-fold 56, été! (seven)... end.\n"


def build_library_encoder(tokenizer_json: str, by_word: bool) -> Encode:
    """Build an encoder from ``tokenizer_json``, with special tokens and truncation disabled.

    Token IDs are uint16, or uint32 if the vocabulary requires it.
    """
    encoder = _LibraryEncoder(tokenizer_json)
    return CachedWordEncoder(encoder.encode_words) if by_word else encoder.encode


def validate_word_based_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if per-word and full-text encoding differ on a sample text."""
    encoder = _LibraryEncoder(tokenizer_json)
    probe = pa.array([_PROBE_TEXT])
    if not np.array_equal(
        encoder.encode(probe)[0], CachedWordEncoder(encoder.encode_words)(probe)[0]
    ):
        raise ValueError("this tokenizer looks across words; leave by_word unset")


class _LibraryEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        word_end_ids = [
            i for token, i in vocabulary.items() if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[word_end_ids] = True
        self._dtype = "<u2" if len(self._ends_word) <= 1 << 16 else "<u4"

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode(strings.to_numpy(zero_copy_only=False).tolist())

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words like ``encode``, but twice as fast if the vocabulary has end-of-word markers.

        In that case, plain words are concatenated for encoding and the output is split on the markers.
        """
        is_plain = pc.match_substring_regex(words, f"^{PLAIN_WORD}$").to_numpy(
            zero_copy_only=False
        )
        is_plain &= self._ends_word.any()
        batches = batched(
            words.filter(is_plain).to_numpy(zero_copy_only=False), _STRINGS_PER_CALL
        )
        plain_ids, _ = self._encode(
            [" ".join(map(str.lstrip, batch)) for batch in batches]
        )
        word_ends = np.flatnonzero(self._ends_word[plain_ids]) + 1
        if len(word_ends) != is_plain.sum():
            return self.encode(words)
        other_ids, other_offsets = self.encode(words.filter(~is_plain))
        bounds = np.concatenate([[0], word_ends, len(plain_ids) + other_offsets[1:]])
        inverse_idx = np.argsort(np.argsort(~is_plain, kind="stable"))
        lengths = np.diff(bounds)[inverse_idx]
        return np.append(plain_ids, other_ids)[
            concat_ranges(bounds[inverse_idx], lengths)
        ], lengths_to_offsets(lengths)

    def _encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.empty(0, self._dtype)]
        lengths = []
        for batch in batched(strings, _STRINGS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            id_arrays.append(np.fromiter(chain.from_iterable(id_lists), self._dtype))
            lengths += map(len, id_lists)
        return np.concatenate(id_arrays), lengths_to_offsets(lengths)
