"""Helpers shared by both near-duplicate operators: exact deduplication, tiling and clustering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, monotonically_increasing_id

from armsize.functions.frames import exprs
from armsize.llm.arrays import union_components
from armsize.operators.components import connected_components
from armsize.operators.joins import MaterializedLookup
from armsize.storage import snapshot

# The two halves of a 128-bit hash that identifies exact duplicates.
FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")
# Per-tile summary of a node: the number of rows it links to and the root of its local component.
LINK_SUMMARY_SCHEMA = "node long, links long, root long"
_ROWS_PER_STEP = 128


def deduplicate_by_fingerprint(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return one ``node`` per fingerprint, with ``copies``, minimum ``id`` and ``content_cols``."""
    content_aggs = [first(name).alias(name) for name in content_cols]
    nodes = (
        df.dropna(subset=FINGERPRINT_COLUMNS)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(*exprs("count(*) AS copies", "min(id) AS id"), *content_aggs)
    )
    # Node ids are nondeterministic, so materialize them to keep them stable across retries.
    return snapshot(nodes.withColumn("node", monotonically_increasing_id()), "nodes")


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate rows to the ``(left, right)`` tiles pairing their ``chunk`` with all ``chunks``.

    A tile contains at most two chunks, and each pair of rows in a group is compared in exactly one.
    """
    tile_expr = (
        "named_struct('left', least(chunk, other), 'right', greatest(chunk, other))"
    )
    return members.selectExpr(
        "*", f"inline(transform(sequence(0, chunks - 1), other -> {tile_expr}))"
    )


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> pa.Table:
    """Aggregate a tile's links into ``LINK_SUMMARY_SCHEMA`` rows, at most one per node.

    ``adjacency`` marks each link once. Its rows correspond to the leading entries of ``nodes`` and
    its columns to the trailing entries.
    """
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(adjacency), _ROWS_PER_STEP):
        a, b = np.nonzero(adjacency[start : start + _ROWS_PER_STEP])
        a = a + start
        b = b + len(nodes) - adjacency.shape[1]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_components(roots, a, b)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def assign_clusters(
    df: DataFrame, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``n_links`` to other rows and cluster's minimum id (``class``)."""
    link_summaries = snapshot(link_summaries, "findings")
    components = connected_components(
        link_summaries.selectExpr("root AS a", "node AS b").distinct()
    )
    link_counts = (
        link_summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_nodes = nodes.join(link_counts, "node", "left").selectExpr(
        *FINGERPRINT_COLUMNS,
        "id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    linked_nodes = snapshot(linked_nodes.where("n_links > 0"), "linked-nodes")
    cluster_ids = MaterializedLookup.of(
        linked_nodes.groupBy("component").agg(F.min("id").alias("class")), "classes"
    )
    cluster_members = cluster_ids.join_to(
        linked_nodes, ["component"], spread_by=FINGERPRINT_COLUMNS
    ).drop("id", "component")
    return (
        MaterializedLookup.of(cluster_members, "class-members")
        .join_to(
            df.select("id", *FINGERPRINT_COLUMNS),
            FINGERPRINT_COLUMNS,
            spread_by=["id"],
            how="left",
        )
        .selectExpr(
            "id", "coalesce(n_links, 0) AS n_links", "coalesce(class, id) AS class"
        )
    )
