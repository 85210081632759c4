"""Words of any script and the hashes of their letter n-grams, for slices of texts inside tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from armsize.llm.arrays import (
    lengths_to_offsets,
    pad_segments,
    concat_ranges,
    splitmix64_mix,
)
from armsize.llm.words import get_bytes_and_offsets, split_on_whitespace

_OTHER, _MARK, _LETTER, _UNSPACED_LETTER = range(4)
# Scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x40000),
)


class Vocabulary(NamedTuple):
    """Word ``w`` is ``letters[bounds[w]:bounds[w + 1]]``, and ends in a 0 that stands for a space.

    Text ``i`` has the words ``codes[offsets[i]:offsets[i + 1]]``.
    """

    letters: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def ngrams(self, longest: int, buckets: int) -> Iterator[np.ndarray]:
        """Per length, the bucket of the n-gram that ends at each letter. None spans two words."""
        hashes = np.zeros(len(self.letters), np.uint64)
        for length in range(longest):
            before = np.roll(hashes, 1)
            before[self.bounds[:-1]] = length << 32
            hashes = splitmix64_mix(before + self.letters)
            yield (hashes % np.uint64(buckets)).astype(np.int64)


class Alphabet(NamedTuple):
    """For every code point, its kind and its lower case."""

    kinds: np.ndarray
    lower: np.ndarray

    @classmethod
    def of_unicode(cls) -> Alphabet:
        characters = map(chr, range(sys.maxunicode + 1))
        categories = np.array(list(map(unicodedata.category, characters)), "U1")
        kinds = np.select(
            [categories == "L", categories == "M"], [_LETTER, _MARK], _OTHER
        )
        for first, stop in _UNSPACED_SCRIPTS:
            kinds[first:stop][kinds[first:stop] == _LETTER] = _UNSPACED_LETTER
        lower = np.arange(len(kinds), dtype=np.uint32)
        cased = np.flatnonzero(kinds == _LETTER)
        lower[cased] = [ord(chr(code).lower()[0]) for code in cased.tolist()]
        return cls(kinds.astype(np.uint8), lower)

    def split(self, texts: pa.Array) -> Vocabulary:
        """A word is a run of letters with their marks, or one letter of a script without spaces.

        Only the distinct tokens between spaces are looked into.
        """
        tokens = split_on_whitespace(texts)
        wide = (
            get_bytes_and_offsets(tokens.distinct)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le")
        )
        lengths = pc.utf8_length(tokens.distinct).to_numpy()
        points, token_starts = pad_segments(
            np.frombuffer(wide, "<u4"), lengths_to_offsets(lengths), 1
        )
        kinds = self.kinds[points]
        bearers = kinds[
            np.maximum.accumulate(np.where(kinds == _MARK, 0, np.arange(len(kinds))))
        ]
        inside = bearers >= _LETTER
        opens = (kinds == _LETTER) & (np.roll(bearers, 1) != _LETTER)
        opens |= kinds == _UNSPACED_LETTER
        bounds = np.append(np.flatnonzero(opens[inside]), inside.sum())
        letters, starts = pad_segments(self.lower[points[inside]], bounds, 1)

        first_words = lengths_to_offsets(opens)[np.append(token_starts, len(points))]
        counts = np.diff(first_words)[tokens.codes]
        codes = concat_ranges(first_words[tokens.codes], counts)
        offsets = lengths_to_offsets(counts)[tokens.offsets]
        return Vocabulary(letters, np.append(starts, len(letters)), codes, offsets)
