"""Read and write token ids as flat binary files that a trainer can memory-map.

The output directory contains a manifest and shards whose names sort in document order:

- ``NAME.bin``: the concatenated token ids of the shard's documents, as little-endian unsigned
  integers of 2 bytes, or 4 if the vocabulary requires it.
- ``NAME.idx``: a header, the documents' ``doc_id`` values, and their boundaries in the id array as
  an Elias-Fano sequence, which takes about 13 bits for a 1,000-token document.
- ``manifest``: a Parquet table with each shard's name, sizes and corpus offset. It is written
  last, so its presence marks the output as complete.

Tasks read and write shards through PyArrow, so the directory must be on a file system that PyArrow
can access from every executor: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from armsize.llm.arrays import iter_chunk_bounds, lengths_to_offsets
from armsize.llm.documents import broadcast_with_worker_cache, whole_text
from armsize.llm.elias_fano import EliasFano, encode_sequence
from armsize.llm.library_encoder import (
    build_library_encoder,
    validate_word_based_tokenizer,
)
from armsize.llm.words import (
    ENCODER_SLICE_BYTES,
    Encode,
    from_bytes,
    split_batch_by_bytes,
)
from armsize.storage import snapshot
from armsize.storage.location import Location

# Header fields: magic number, bytes per token id, document count, null doc_id count.
_HEADER = "<4sIII"
_MAGIC = b"TEF1"
_TOKENS_PER_READ = 1 << 20
_DOCUMENTS_PER_SELECT = 1 << 13


class _EncodedSlice(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    by_word: bool = False,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Write each text's token ids plus ``end_id`` in ``doc_id`` order, and return the manifest.

    ``output_dir`` must be new or empty. A shard is closed soon after it reaches ``shard_tokens``,
    always at a document boundary. Task retries are idempotent: same bytes, same file names.

    Set ``by_word`` for a tokenizer that splits on whitespace and punctuation before merging.
    Each worker then encodes each distinct word only once, which is several times faster.

    A null or empty text is written as just ``end_id``, and texts are never truncated. Every row is
    written: null ``doc_id`` values sort first, and duplicate ones are ordered by text. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be between 0 and 2^31 - 1")
    uri = Location(spark, output_dir).uri()
    if Location(spark, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        validate_word_based_tokenizer(tokenizer_json)
    get_encoder = broadcast_with_worker_cache(
        spark, tokenizer_json, lambda text: build_library_encoder(text, by_word)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _encode_slices(batches, get_encoder(), end_id)
        for shard_idx, shard in enumerate(_group_into_shards(slices, shard_tokens)):
            name = f"tokens-{TaskContext.get().partitionId():07d}-{shard_idx:05d}"
            yield pa.RecordBatch.from_pylist([_write_shard(uri, name, shard)])

    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", whole_text().alias("text"))
    )
    schema = "shard string, n_documents long, n_tokens long, boundary_bytes long"
    shards_df = snapshot(sorted_df.mapInArrow(write_partition, schema), "token-shards")
    manifest_df = shards_df.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or binary little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    uri = Location(spark, input_dir).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for doc_ids, bounds, ids in Shard(uri, entry["shard"]).scan():
                offsets = bounds - bounds[0]
                ids = ids.astype("<i4")
                if packed:
                    ids_column = from_bytes(ids, 4 * offsets, pa.large_binary()).cast(
                        pa.binary()
                    )
                else:
                    ids_column = pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), ids
                    )
                columns = [
                    doc_ids,
                    entry["start"] + bounds[:-1],
                    np.diff(bounds),
                    ids_column,
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "n_tokens", "ids"]
                )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest").select("shard", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


class Shard:
    """Random-access shard reader: ``Shard(input_dir, name)[i]`` is document ``i``'s token ids."""

    def __init__(self, input_dir: str, name: str) -> None:
        self._files, self._path = _resolve_filesystem(f"{input_dir}/{name}")
        with self._files.open_input_stream(f"{self._path}.idx") as stream:
            index = memoryview(stream.read())
        magic, id_bytes, n_documents, n_null_ids = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.idx is not a token index")
        header_size = struct.calcsize(_HEADER)
        doc_ids = np.frombuffer(index, "<i8", n_documents, header_size)
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
        self._boundaries = EliasFano(index[header_size + doc_ids.nbytes :])
        self._id_bytes = id_bytes

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, doc_idx: int) -> np.ndarray:
        return self._read(*self._boundaries.select([doc_idx, doc_idx + 1]))

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document batches as ``doc_id`` values, shard-relative boundaries and token ids."""
        for batch_start in range(0, len(self), _DOCUMENTS_PER_SELECT):
            doc_ids = self.doc_ids[batch_start : batch_start + _DOCUMENTS_PER_SELECT]
            bounds = self._boundaries.select(batch_start + np.arange(len(doc_ids) + 1))
            for start, stop in iter_chunk_bounds(bounds, _TOKENS_PER_READ):
                ids = self._read(bounds[start], bounds[stop])
                yield doc_ids[start:stop], bounds[start : stop + 1], ids

    def _read(self, start: int, stop: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._path}.bin") as file:
            data = file.read_at((stop - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start)


def _encode_slices(
    batches: Iterator[pa.RecordBatch], encode: Encode, end_id: int
) -> Iterator[_EncodedSlice]:
    for batch in batches:
        for chunk in split_batch_by_bytes(batch, "text", ENCODER_SLICE_BYTES):
            ids, offsets = encode(chunk["text"])
            ids = ids.astype(
                np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
            )
            # Copy the column, since a view would keep all of the batch's texts in memory.
            doc_ids = pa.concat_arrays([chunk["doc_id"]])
            yield _EncodedSlice(
                doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)
            )


def _group_into_shards(
    slices: Iterator[_EncodedSlice], shard_tokens: int
) -> Iterator[list[_EncodedSlice]]:
    shard, n_tokens = [], 0
    for encoded in slices:
        shard.append(encoded)
        n_tokens += len(encoded.ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _write_shard(
    output_dir: str, name: str, slices: list[_EncodedSlice]
) -> dict[str, str | int]:
    doc_ids = pa.concat_arrays([encoded.doc_ids for encoded in slices])
    offsets = lengths_to_offsets(
        np.concatenate([encoded.lengths for encoded in slices])
    )
    boundaries = encode_sequence(offsets)
    header = struct.pack(
        _HEADER, _MAGIC, slices[0].ids.itemsize, len(doc_ids), doc_ids.null_count
    )
    _publish(output_dir, f"{name}.bin", [encoded.ids for encoded in slices])
    _publish(
        output_dir, f"{name}.idx", [header, doc_ids.fill_null(0).to_numpy(), boundaries]
    )
    return {
        "shard": name,
        "n_documents": len(doc_ids),
        "n_tokens": int(offsets[-1]),
        "boundary_bytes": len(boundaries),
    }


def _publish(output_dir: str, name: str, chunks: list[bytes | np.ndarray]) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping s3a/s3n to PyArrow's s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
