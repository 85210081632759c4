"""Test BPE against the tokenizers library, and the merge tree against a brute-force search."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from armsize.llm import bpe, queries, words
from armsize.llm.merge_tree import BpeMerger
from tests.compare import assert_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    byte_tokenizer,
    documents,
    generate_text,
    word_tokenizer,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_tokenizer())


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(**bpe.load_codec_config(byte_tokenizer()))


def brute_force_bpe(piece, merges):
    ids = list(piece)
    ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(ids)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        ids[pos : pos + 2] = [merges[rank][2]]
    return ids


def test_merge_tree_merges_leftmost_lowest_rank_pair_first():
    merges = [
        (0, 0, 256),
        (1, 256, 257),
        (0, 1, 258),
        (256, 256, 259),
        (258, 2, 260),
        (257, 0, 261),
    ]
    rng = random.Random(1)
    pieces = [bytes(rng.choices([0, 0, 1, 2], k=n)) for n in [*range(1, 140), 600] * 2]
    merged = BpeMerger(range(256), np.array(merges)).merge([b"\0\0\0", *pieces])
    first, *rest = (np.frombuffer(ids, "<i4").tolist() for ids in merged)
    assert first == [256, 0]
    assert rest == [brute_force_bpe(piece, merges) for piece in pieces]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n\t.,'!-sStlé 日1"), min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_word_cache_eviction_does_not_change_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 500)
    for text in (generate_text(60, seed) for seed in range(4)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(7, generate_text(200_000, 1))] * 2,
    ]
    encoded = bpe.encode(
        documents(spark, rows), byte_tokenizer(), keep=["doc_id", "ids", "size"]
    )
    decoded = bpe.decode(encoded, byte_tokenizer(), keep=encoded.columns)
    expected = [
        (i, "own", library.encode(text or "").ids, text or "") for i, text in rows
    ]
    assert_rows(decoded, expected)
    assert "Exchange" not in physical_plan(decoded)
    assert bpe.encode_and_decode(documents(spark, []), byte_tokenizer()).collect() == []


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, truncated_ids)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), byte_tokenizer()
    )
    assert_rows(
        decoded, [(1, ""), (2, ""), (3, "ab"), (4, library.decode(truncated_ids))]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="model, normalizer"):
        bpe.load_codec_config(word_tokenizer())


def test_query_digests_match_reference_tokenizer(spark, usual, library):
    def build_expected_row(doc):
        ids = library.encode(doc.text, add_special_tokens=False).ids
        texts = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = queries.table(spark, usual, "documents").collect()
    assert_rows(queries.bpe_round_trip(spark, usual), map(build_expected_row, docs))
