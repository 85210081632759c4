"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from armsize.llm import bpe
from armsize.llm.embedding_dedup import embedding_components
from armsize.llm.jaccard import find_jaccard_clusters
from armsize.llm.languages import fit_language_model, identify_languages
from armsize.llm.line_templates import drop_recurring_lines
from armsize.llm.mixing import mix_sources
from armsize.llm.multi_index import find_nearest_neighbours
from armsize.llm.pii import detect_pii
from armsize.llm.pii_patterns import PATTERN_KINDS
from armsize.llm.token_files import read_token_files, write_token_files
from armsize.llm.toxicity import DEFAULT_THRESHOLD, classify_documents
from armsize.storage import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Weights are assigned cyclically to the sources, sorted by code point.
SOURCE_WEIGHTS = (1, 2, 3)
# Hold out the labels of one third of the documents for evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 <=> 1"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_PREDICATE})")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at the default and per-language thresholds."""
    classified_df = classify_documents(
        table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    return classified_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}) AS predicted",
        "threshold",
        "rejected",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return find_jaccard_clusters(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the pattern matches."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_KINDS
    ]
    pattern_spans_sql = format_spans_sql(
        f"filter(spans, s -> s.kind IN {PATTERN_KINDS})"
    )
    return detect_pii(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({pattern_spans_sql}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and component within its label, at cosine similarity 0.98."""
    return embedding_components(table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in three or more documents."""
    return drop_recurring_lines(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized source mix of up to three epochs."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip_df = bpe.encode_and_decode(
        table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(WORD_TOKENIZER), end_id=1, by_word=True
    )
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language mix, training on two thirds of them."""
    docs = table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_model(docs.where(f"NOT ({HOLDOUT_PREDICATE})"))
    ).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score", "languages"
    )
