"""Test token file ids and order against the tokenizers library, and Elias-Fano offset lookups."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from armsize.llm import queries
from armsize.llm.elias_fano import EliasFano, encode_sequence
from armsize.llm.library_encoder import (
    build_library_encoder,
    validate_word_based_tokenizer,
)
from armsize.llm.token_files import Shard, read_token_files, write_token_files
from tests.compare import assert_rows, configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    byte_tokenizer,
    documents,
    generate_text,
    word_tokenizer,
)


def expected_rows(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**50), max_size=700))
def test_elias_fano_select_returns_every_value(gaps):
    values = list(accumulate(gaps))
    sequence = EliasFano(encode_sequence(values))
    assert len(sequence) == len(values)
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_encoded_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    encoded = encode_sequence(values)
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.5
    assert (EliasFano(encoded).select(np.arange(len(values))) == values).all()
    with pytest.raises(IndexError):
        EliasFano(encoded).select([len(values)])
    with pytest.raises(ValueError, match="decrease"):
        encode_sequence([2, 1])


@pytest.fixture(scope="module", params=[word_tokenizer, byte_tokenizer])
def library_and_encoder(request):
    tokenizer = Tokenizer.from_file(request.param())
    return tokenizer, build_library_encoder(tokenizer.to_str(), by_word=True)


@settings(max_examples=200, deadline=None, database=None)
@given(st.text() | st.text(" \n.,'!-sStléΣİ́ 1"))
def test_per_word_encoding_matches_full_text_encoding(library_and_encoder, text):
    tokenizer, encode = library_and_encoder
    assert encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_validation_rejects_tokenizer_that_crosses_word_boundaries():
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    tokenizer.normalizer = normalizers.Prepend("▁")
    with pytest.raises(ValueError, match="across words"):
        validate_word_based_tokenizer(tokenizer.to_str())


@pytest.mark.parametrize(
    ("by_word", "end_id", "dtype"), [(True, 1, "<u2"), (False, 70_000, "<u4")]
)
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, by_word, end_id, dtype
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "tie"),
        (3, "tie"),
        (-(2**63), "least"),
    ]
    rows += [
        (2**63 - 1, generate_text(30_000, 0)),
        *[(90 - i, generate_text(40, i)) for i in range(30)],
    ]
    folder = str(tmp_path / "tokens")
    expected = list(expected_rows(rows, word_tokenizer(), end_id))
    docs = documents(spark, rows)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            docs, folder, word_tokenizer(), end_id, by_word=by_word
        )
    assert_rows(read_token_files(spark, folder), expected)

    shard_names = sorted(row.shard for row in manifest.collect())
    assert len(shard_names) > 3
    token_ids = np.concatenate(
        [np.fromfile(f"{folder}/{name}.bin", dtype) for name in shard_names]
    )
    assert token_ids.tolist() == [i for *_, ids in expected for i in ids]
    last_shard = Shard(folder, shard_names[-1])
    assert last_shard[len(last_shard) - 1].tolist() == expected[-1][3]
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, word_tokenizer(), end_id)


def test_task_rolls_over_to_new_shard_at_token_limit(spark, tmp_path):
    docs = spark.range(3).selectExpr("1 AS doc_id", "repeat('word ', 600000) AS text")
    manifest = write_token_files(
        docs, str(tmp_path), word_tokenizer(), 1, by_word=True, shard_tokens=9
    )
    assert_rows(
        manifest.select("start", "n_documents"), [(0, 1), (600_001, 1), (1_200_002, 1)]
    )


def test_empty_input_writes_readable_empty_output(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), word_tokenizer(), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_index_checksums_match_reference_tokenizer(spark, usual):
    docs = queries.table(spark, usual, "documents").select("doc_id", "text").collect()
    rows = expected_rows(docs, word_tokenizer(), 1)
    expected = [
        (*index_fields, zlib.crc32(np.array(ids, "<u4"))) for *index_fields, ids in rows
    ]
    assert_rows(queries.token_file_index(spark, usual), expected)
