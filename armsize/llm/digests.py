"""Compute digests of sorted id lists that are too large to fit in a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

# Ids that differ only in this many low bits are sorted and serialized as one block.
_BLOCK_BITS = 8
_LISTS_PER_BATCH = 10_000


def compute_list_digests(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return the ``sha256`` of each binary key's distinct, ascending, comma-separated integer ids.

    Blocks of a list are sorted and serialized in parallel. Hashing is inherently sequential, so a
    single task then streams the blocks through the hash without buffering them.
    """
    block_text_expr = f"array_join(CAST(sort_array(collect_set({id_col})) AS array<string>), ',') AS text"
    blocks = df.groupBy(key_col, shiftright(id_col, _BLOCK_BITS).alias("block")).agg(
        expr(block_text_expr)
    )
    sorted_blocks = (
        blocks.repartition(key_col)
        .sortWithinPartitions(key_col, "block")
        .select(key_col, "text")
    )
    return sorted_blocks.mapInArrow(_hash_lists, "key binary, sha256 string").toDF(
        key_col, "sha256"
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        {"key": key, "sha256": _hash_blocks(blocks)}
        for key, blocks in groupby(rows, itemgetter(0))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(digests, _LISTS_PER_BATCH)
    )


def _hash_blocks(blocks: Iterator[tuple[bytes, str]]) -> str:
    digest = hashlib.sha256(next(blocks)[1].encode())
    for _, text in blocks:
        digest.update(f",{text}".encode())
    return digest.hexdigest()
