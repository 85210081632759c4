"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last return the ``documents`` columns and pass through any extra columns, regardless of name.
No stage truncates long input texts, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armsize.llm import bpe
from armsize.llm.jaccard import drop_near_duplicates
from armsize.llm.line_templates import remove_boilerplate
from armsize.llm.mixing import mix_sources
from armsize.llm.queries import (
    BYTE_TOKENIZER,
    SOURCE_WEIGHTS,
    table,
    get_tokenizer_path,
    load_training_labels,
)
from armsize.llm.toxicity import drop_toxic
from armsize.storage import scratch_folder, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as empty, and a null language is calibrated like any other. Duplicate rows
    and rows with a null id are scored on their text. If no label is toxic, all rows are kept.
    """
    return drop_toxic(docs, load_training_labels(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop documents that contained nothing else.

    Null, empty and blank texts are unchanged. Duplicate rows count as one document and all get the
    same result. A boilerplate line is kept in the document with the lowest id (nulls first), with
    ties broken by text hash.
    """
    return remove_boilerplate(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    The lowest id is kept (nulls last), with ties broken by text hash. Duplicate rows are reduced to
    one. Null, empty and blank texts are not treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source by blocks to reach its target share of the words.

    Each output row is a contiguous span of one text. Null, empty and blank texts have no words and
    are dropped. A null source is treated as its own source, ordered last. Duplicate rows and rows
    with a shared or null id are counted separately.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and a digest of the decoded text.

    Every input row, including duplicates, yields one output row. Null or empty text has no ids.
    Tied merges are applied leftmost first. Only ``doc_id``, ``lang`` and ``source`` pass through.
    """
    keep_cols = ("doc_id", "lang", "source")
    return bpe.encode_and_decode(
        docs, get_tokenizer_path(BYTE_TOKENIZER), keep_cols
    ).selectExpr(
        *keep_cols,
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each reads the previous stage's output from Parquet.

    A stage's scratch tables are cleaned up once its output is written.
    """
    docs = table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        path = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
    return final_stage(spark, docs, sf_dir)
