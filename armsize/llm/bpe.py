"""Byte-level BPE encoding and decoding of documents, from a tokenizer's JSON file.

Both directions are one pass without a shuffle; only the vocabulary is broadcast. The merges are
made by ``merge_tree``.

Every input row gives one output row, so repeated rows stay repeated and an empty table stays empty.
A null text or a null list of ids counts as empty, and texts are never cut short. Only the columns
named in ``keep`` are carried along, nulls included; a result column replaces one of the same name.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, pre_tokenizers

from armsize.llm.arrays import iter_chunk_bounds, lengths_to_offsets
from armsize.llm.documents import map_texts, broadcast_with_worker_cache
from armsize.llm.merge_tree import BpeMerger
from armsize.llm.words import (
    PLAIN_WORD,
    CachedWordEncoder,
    from_bytes,
    get_bytes_and_offsets,
)

# How byte-level tokenizers split a text into the pieces that merges stay within.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SINGLE_PRETOKEN_PATTERN = re.compile(PLAIN_WORD)
_BYTES_PER_SLICE = 2 << 20
_IDS_PER_SLICE = 1 << 20


def encode(
    docs: DataFrame, tokenizer_file: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The token ``ids`` of each ``text``. Special tokens in it get their id; none are added."""
    codec = _broadcast_codec(docs, tokenizer_file)
    return map_texts(
        docs,
        keep,
        lambda texts: [codec().encode(texts)],
        "ids array<int>",
        _BYTES_PER_SLICE,
    )


def decode(
    encoded: DataFrame, tokenizer_file: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``text`` of each list of ``ids``, special tokens included.

    Null and unknown ids are skipped, and bytes that are not valid UTF-8 become U+FFFD.
    """
    codec = _broadcast_codec(encoded, tokenizer_file)
    rows = encoded.select(*keep, col("ids").alias("ids_to_decode")).drop("text")
    schema = StructType([*rows.schema.fields[:-1], StructField("text", StringType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in iter_chunk_bounds(
                _list_offsets(batch.columns[-1]), _IDS_PER_SLICE
            ):
                *kept, ids = batch.slice(first, stop - first).columns
                yield pa.RecordBatch.from_arrays([*kept, codec().decode(ids)], names)

    return rows.mapInArrow(run, schema)


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Each text's ``ids``, and the text ``decoded`` from them, in a single pass."""
    codec = _broadcast_codec(docs, tokenizer_file)

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = codec().encode(texts)
        return [ids, codec().decode(ids)]

    return map_texts(
        docs, keep, both, "ids array<int>, decoded string", _BYTES_PER_SLICE
    )


def load_codec_config(tokenizer_file: str | Path) -> dict[str, Any]:
    """The arguments of ``Codec``. Raises ``ValueError`` unless the file is plain byte-level BPE."""
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(definition)
    ids = definition["model"]["vocab"]
    special = {token["content"]: token["id"] for token in definition["added_tokens"]}
    byte_of = {symbol: byte for byte, symbol in enumerate(_bytes_to_unicode())}
    tokens = {
        i: bytes(map(byte_of.get, name))
        for name, i in ids.items()
        if name not in special
    }
    tokens |= {i: name.encode() for name, i in special.items()}
    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in definition["model"]["merges"]
    ]
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return {
        "tokens": [tokens.get(i, b"") for i in range(max(tokens) + 1)],
        "byte_ids": [ids[symbol] for symbol in byte_of],
        "merges": np.array(merges, np.int64).reshape(-1, 3),
        "special": special,
    }


class BpeCodec:
    """Encodes and decodes Arrow columns inside a task."""

    def __init__(
        self,
        tokens: list[bytes],
        byte_ids: list[int],
        merges: np.ndarray,
        special: dict[str, int],
    ) -> None:
        self._tokens = pa.array([*tokens, b""], pa.large_binary())
        self._merger = BpeMerger(byte_ids, merges)
        self._special = {name: i.to_bytes(4, "little") for name, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        alternatives = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._around_special = re.compile(f"({alternatives})").split
        # Regex engines disagree on which recent characters are letters; this is the format's own.
        self._splitter = pre_tokenizers.Split(Regex(PRETOKENIZE_PATTERN), "isolated")
        self._encode_texts = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encode_texts(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        unknown = len(self._tokens) - 1
        known_ids = np.where((ids >= 0) & (ids < unknown), ids, unknown)
        data, offsets = get_bytes_and_offsets(self._tokens.take(known_ids))
        texts = from_bytes(data, offsets[_list_offsets(lists)], pa.large_binary())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = [self._pieces(word) for word in words.to_numpy(zero_copy_only=False)]
        plain = list(
            {piece for pieces in split for piece in pieces} - self._special.keys()
        )
        merged = self._merger.merge([piece.encode() for piece in plain])
        ids = dict(zip(plain, merged, strict=True)) | self._special
        packed = [b"".join([ids[piece] for piece in pieces]) for pieces in split]
        return (
            np.frombuffer(b"".join(packed), "<i4"),
            lengths_to_offsets(list(map(len, packed))) // 4,
        )

    def _pieces(self, word: str) -> Sequence[str]:
        if _SINGLE_PRETOKEN_PATTERN.fullmatch(word):
            return (word,)
        pieces = []
        for part in self._around_special(word):
            found = (piece for piece, _ in self._splitter.pre_tokenize_str(part))
            pieces += [part] if part in self._special else found
        return pieces


def _broadcast_codec(
    rows: DataFrame, tokenizer_file: str | Path
) -> Callable[[], BpeCodec]:
    return broadcast_with_worker_cache(
        rows.sparkSession, load_codec_config(tokenizer_file), lambda v: BpeCodec(**v)
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _bytes_to_unicode() -> list[str]:
    """The character for each byte: itself if it is visible, or else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(spare)) for byte in range(0x100)]


def _validate_byte_level_bpe(definition: dict[str, Any]) -> None:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "model": model["type"] != "BPE" or any(map(model.get, options)),
        "normalizer": definition["normalizer"],
        "pre_tokenizer": splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True),
        "added_tokens": any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or re.search(r"[\s!-.]", token["content"])
            or token["content"].isalpha()
            for token in definition["added_tokens"]
        ),
    }
    if parts := [name for name, found in unsupported.items() if found]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer; see its {', '.join(parts)}"
        )
