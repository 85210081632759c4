"""Spark helpers shared by the operators: document keys, sampling and batched text processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from armsize.llm.words import SLICE_BYTES, split_batch_by_bytes

_HASH_RANGE = 1 << 62


def document_key() -> Column:
    """Return a non-null join key, named ``document``, that is equal only for duplicate rows.

    It sorts by ``doc_id`` (nulls first) and distinguishes texts with a shared or missing id.
    """
    # A nullable hash preserves the key's type when stored, so joins need no cast or reshuffle.
    text_hash = when(col("text").isNotNull(), xxhash64("text")).alias("text_hash")
    return struct("doc_id", text_hash).alias("document")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its key to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def replace_row_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace the text in the ``row`` struct, updating any ``n_chars`` if the text changed."""
    df = df.withColumn("new_text", text)
    row = col("row").withField("text", col("new_text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        unchanged = expr("new_text <=> row.text")
        row = row.withField(
            "n_chars", when(unchanged, col("row.n_chars")).otherwise(length)
        )
    return df.withColumn("row", row).drop("new_text")


def bounded_sample(df: DataFrame, size: int, hash_cols: Sequence[str]) -> DataFrame:
    """Sample the ``size`` rows with the lowest hash of ``hash_cols``, regardless of partitioning.

    Rows are counted and prefiltered first, so only about ``size`` of them are shuffled.
    """
    row_hash = pmod(xxhash64(lit("sample"), *hash_cols), lit(_HASH_RANGE))
    fraction = min(1.0, (1.1 * size + 100) / max(df.count(), 1))
    return (
        df.where(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash, *hash_cols)
        .limit(size)
    )


def broadcast_with_worker_cache[T](
    spark: SparkSession, data: Any, build: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast plain, bounded-size ``data`` and return a task-side getter for ``build(data)``.

    Python workers reuse broadcast values across tasks, so the object is built once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[str | Column],
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to text batches, returning ``passthrough_cols`` and the ``schema`` columns.

    Individual texts are never split. Nulls become empty strings and invalid UTF-8 is replaced by
    U+FFFD. A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    input_df = docs.select(*passthrough_cols, whole_text().alias("whole_text")).drop(
        *computed_schema.names
    )
    output_schema = StructType(input_df.schema.fields[:-1] + computed_schema.fields)
    output_cols = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch_by_bytes(
                batch, batch.num_columns - 1, slice_bytes
            ):
                *passthrough, texts = batch_slice.columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *compute(texts)], output_cols
                )
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, output_schema)


def whole_text(column: str = "text") -> Column:
    """Return the text as non-null, valid UTF-8 that is safe to pass to Python."""
    return make_valid_utf8(coalesce(column, lit("")))
