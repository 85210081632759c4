"""Jaccard similarity self-join on word n-grams, using MinHash LSH with Bayesian pruning.

1. Texts with identical shingle sets are deduplicated into one node with a MinHash signature.
2. LSH banding assigns nodes to buckets. Buckets that share their most central member are merged
   into a group, so a near-duplicate cluster is processed roughly once instead of once per band.
3. Each group is split into tiles of bounded size. Each tile compares signatures incrementally and
   prunes pairs whose posterior probability of reaching the threshold falls below the tolerance.
4. Texts are fetched only for the remaining candidate pairs, which are verified on full shingle sets.
5. Tiles emit link counts and spanning trees instead of pairs, and the trees are merged into clusters.

Bucket sizes are not capped. Exact link counts for a cluster of n distinct near-duplicates require
n^2/2 comparisons, distributed over (n / 1024)^2/2 tasks.

A text shorter than one shingle is treated as a single shingle; null or blank texts have no links.
Long texts are not truncated. Duplicate rows are treated as ordinary copies and link to each other.
A row with a null ``doc_id`` is included, but supplies the cluster ID only if no other row can.
Other columns are ignored or passed through regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct

from armsize.functions.frames import exprs
from armsize.llm import minhash
from armsize.llm.documents import (
    document_key,
    wrap_with_document_key,
    map_texts,
    whole_text,
)
from armsize.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    FINGERPRINT_COLUMNS,
    deduplicate_by_fingerprint,
    assign_tiles,
    summarize_links,
    assign_clusters,
)
from armsize.llm.minhash import SimilarityConfig
from armsize.llm.words import get_bytes_and_offsets, split_batch_by_bytes
from armsize.operators.joins import MaterializedLookup, adaptive_skew_join
from armsize.storage import snapshot

# Approximate limits on the number of texts and shingles in each chunk of a group.
CHUNK_TEXTS = 1024
_CHUNK_SHINGLES = 1 << 19
_TILE_KEY_COLUMNS = ("leader", "left", "right")


def find_jaccard_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_texts: int = CHUNK_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` per row.

    ``class_id`` is the smallest ID in the row's connected component. ``n_links`` counts the other
    rows directly linked to it, including exact duplicates. Rows with the same ID and text get the
    same result, so either all or none of them are marked ``kept``.
    """
    return _classes(docs, similarity, chunk_texts).selectExpr(
        "id.document.doc_id",
        "class.document.doc_id AS class_id",
        "n_links",
        "id = class AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_texts: int = CHUNK_TEXTS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each cluster."""
    keep_flags = (
        _classes(docs, similarity, chunk_texts)
        .groupBy("id.document")
        .agg(*exprs("bool_and(id = class) AS kept", "count(*) AS copies"))
    )
    duplicates = MaterializedLookup.of(
        keep_flags.where("NOT kept OR copies > 1").drop("copies"), "near-duplicates"
    )
    rows = wrap_with_document_key(docs)
    repeated_keys = duplicates.table.where("kept")
    deduped = duplicates.exclude_from(rows, "document")
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            rows.join(repeated_keys, "document", "left_semi").dropDuplicates(
                ["document"]
            )
        )
    return deduped.select("row.*")


def _classes(
    docs: DataFrame, similarity: SimilarityConfig, chunk_texts: int
) -> DataFrame:
    signatures = _compute_signatures(docs, similarity)
    nodes = deduplicate_by_fingerprint(signatures, "shingles", "signature")
    tiles = _build_tiles(_build_candidate_groups(nodes, similarity), nodes, chunk_texts)
    schema = (
        "leader long, left long, right long, node long, position long, partners binary"
    )
    pruned = tiles.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
        lambda tile: _prune_tile(tile, similarity), schema
    )
    candidates = pruned.join(nodes.select("node", "copies", "id.document"), "node")
    candidates = snapshot(candidates, "candidates")
    texts = docs.select(document_key(), whole_text().alias("text"))
    link_summaries = (
        MaterializedLookup.of(
            candidates.select("document").distinct(), "candidate-texts"
        )
        .join_scan(texts, ["document"], "left_semi")
        .dropDuplicates(["document"])
        .join(candidates, "document")
        .drop("document")
        .groupBy(*_TILE_KEY_COLUMNS)
        .applyInArrow(lambda tile: _verify_tile(tile, similarity), LINK_SUMMARY_SCHEMA)
    )
    return assign_clusters(signatures, nodes, link_summaries)


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``id``, shingle set fingerprint, shingle count and MinHash signature."""
    nulls_last_id = struct(isnull("doc_id").alias("unnumbered"), document_key()).alias(
        "id"
    )
    schema = f"{FINGERPRINT_COLUMNS[0]} long, {FINGERPRINT_COLUMNS[1]} long, shingles long, signature binary"
    signatures = map_texts(
        docs,
        [nulls_last_id],
        partial(_compute_batch_signatures, similarity=similarity),
        schema,
    )
    return snapshot(signatures, "signatures")


def _compute_batch_signatures(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[pa.Array]:
    shingle_sets = minhash.build_shingle_sets(texts, similarity.ngram)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    ).reshape(-1, 2)
    digest_halves = [pa.array(half, mask=sizes == 0) for half in digests.T]
    return [
        *digest_halves,
        pa.array(sizes),
        _matrix_to_binary(minhash.signatures(shingle_sets, similarity.hashes)),
    ]


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per group ``leader`` and ``node``, with a bitmask of their shared ``bands``.

    A bucket's leader is the member whose shared buckets have the largest total size.
    """
    band_bytes = 2 * similarity.band_size
    bucket_expr = f"xxhash64(band, substr(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    bands = expr(f"explode(sequence(0, {similarity.bands - 1}))")
    banded = nodes.withColumn("band", bands).selectExpr("node", "band", bucket_expr)
    shared_buckets = snapshot(
        banded.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    total_bucket_size = expr("sum(count) OVER (PARTITION BY node)")
    members = snapshot(
        banded.join(shared_buckets, "bucket").withColumn("company", total_bucket_size),
        "members",
    )
    leaders = members.groupBy("bucket").agg(
        expr("max(struct(company, node)).node AS leader")
    )
    return (
        adaptive_skew_join(members, leaders, ["bucket"])
        .groupBy("leader", "node")
        .agg(expr("bit_or(shiftleft(1L, band)) AS bands"))
    )


def _build_tiles(groups: DataFrame, nodes: DataFrame, chunk_texts: int) -> DataFrame:
    members = snapshot(
        groups.join(nodes.select("node", "shingles", "signature"), "node"), "groups"
    )
    num_chunks_expr = (
        f"ceil(greatest(count(*) / {chunk_texts}, sum(shingles) / {_CHUNK_SHINGLES}))"
    )
    chunk_counts = members.groupBy("leader").agg(
        *exprs(f"least({num_chunks_expr}, count(*)) AS chunks")
    )
    members_with_counts = adaptive_skew_join(members, chunk_counts, ["leader"])
    return assign_tiles(
        members_with_counts.withColumn("chunk", expr("pmod(xxhash64(node), chunks)"))
    )


def _prune_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the nodes still paired after pruning, each with a bitmask of its later partners."""
    # Positions must be deterministic, as downstream tasks may mix rows from different task attempts.
    tile = tile.sort_by("node")
    chunk_ids = tile["chunk"].to_numpy()
    sizes = tile["shingles"].to_numpy()
    positions = np.arange(len(tile))
    pair_mask = positions[:, None] < positions
    if tile["left"][0] != tile["right"][0]:
        pair_mask &= chunk_ids[:, None] != chunk_ids
    # Jaccard similarity cannot exceed the ratio of the smaller set size to the larger.
    size_mask = sizes[:, None] >= np.floor(sizes * similarity.threshold)
    pair_mask &= size_mask & size_mask.T
    signatures = _binary_to_matrix(tile["signature"]).view("<u2")
    pair_mask = minhash.filter_candidate_pairs(
        pair_mask, signatures, tile["bands"].to_numpy(), similarity
    )
    return (
        tile.select([*_TILE_KEY_COLUMNS, "node"])
        .append_column("position", pa.array(positions))
        .append_column("partners", _matrix_to_binary(np.packbits(pair_mask, axis=1)))
        .filter(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("node")
    pair_mask = (
        np.unpackbits(_binary_to_matrix(tile["partners"]), axis=1)[
            :, tile["position"].to_numpy()
        ]
        > 0
    )
    parts = (
        part
        for batch in tile.to_batches()
        for part in split_batch_by_bytes(batch, "text")
    )
    shingle_sets = [
        s
        for part in parts
        for s in minhash.build_shingle_sets(part["text"], similarity.ngram)
    ]
    adjacency = minhash.verify_jaccard(shingle_sets, pair_mask, similarity.threshold)
    return summarize_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), adjacency
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _binary_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return get_bytes_and_offsets(column.combine_chunks())[0].reshape(len(column), -1)
