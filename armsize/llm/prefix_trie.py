"""Build a prefix trie over conversation turns and count the tokens saved by sharing each prefix.

1. A turn's id is a 128-bit hash of its role and text, and a conversation's key is the concatenation
   of its big-endian turn ids. Texts are never shuffled.
2. Conversations are deduplicated in a partial aggregate. The distinct keys are sorted into balanced
   range partitions, so a prefix shared by most conversations is spread across many tasks.
3. Each task inserts each bounded run of its keys into an adaptive radix tree, and emits a trie node
   at every byte depth aligned with a turn boundary.
4. Only nodes on a run's first or last path can also appear in another run. Given the key preceding
   the run, all their metrics reduce to sums or minima, so one small aggregate merges them.

Turns are ordered by ``turn``, nulls first, with ties broken by id; duplicate rows count as separate
turns. A null role or text is treated as empty, and long texts are not truncated. Rows with a null
``conv_id`` are dropped. A conversation's ids, 16 bytes per turn, must fit in one row. Other columns
are ignored regardless of name. If there are no conversations, no nodes are emitted, not even the
root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    regexp_count,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from armsize.functions.frames import exprs, union_all
from armsize.llm.mixing import TOKEN
from armsize.llm.radix_tree import RadixTree, common_prefix_length
from armsize.operators.joins import MaterializedLookup
from armsize.operators.ordering import with_previous_row
from armsize.storage import snapshot

ID_BYTES = 16

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        **dict.fromkeys(
            ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS), pa.int64()
        ),
        "on_border": pa.bool_(),
        "below_border": pa.bool_(),
    }
)


class PrefixTrie(NamedTuple):
    """A trie whose ``nodes`` has one row per distinct prefix of turns, including the empty prefix.

    A node's members are the conversations with that prefix. Besides ``node_id`` and ``parent_id``:

    - ``conv_id`` is the minimum member id; that member's first ``depth`` turns are the prefix.
    - ``parent_conv_id`` is the parent's ``conv_id``, or null for the root.
    - ``n_convs`` counts the node's members, ``n_children`` its children, and ``n_leaves`` the
      leaves at or below it.
    - ``saved_tokens`` counts the words saved at or below the node by storing each node only once.

    ``endings`` maps each ``conv_id`` to the ``node_id`` of its full sequence of turns.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_tree: int = 1 << 16,
) -> PrefixTrie:
    """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``conversations`` may supply additional ids; those without turns map to the root.
    ``turns_per_tree`` bounds per-task memory and does not affect the result.
    """
    keyed_df = snapshot(
        _build_conversation_keys(turns, conversations), "conversation-keys"
    )
    distinct_df = keyed_df.groupBy("key", "words").agg(
        *exprs("count(*) copies", "min(conv_id) conv_id")
    )

    def build_partial_tries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_build_partial_trie, _iter_contiguous_runs(batches, turns_per_tree))

    sorted_df = with_previous_row(distinct_df, ["key"], ["key"])
    sorted_df = sorted_df.withColumn("previous", col("previous.key"))
    partial_nodes_df = snapshot(
        sorted_df.mapInArrow(
            build_partial_tries, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
        ),
        "trie-parts",
    )
    endings_df = keyed_df.selectExpr(
        "conv_id", f"unhex({_hex_id_sql('key')}) AS node_id"
    )
    return PrefixTrie(_merge_boundary_nodes(partial_nodes_df), endings_df)


def _hex_id_sql(sql_expr: str) -> str:
    return f"left(sha2({sql_expr}, 256), {2 * ID_BYTES})"


def _build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each conversation's ``key`` and per-turn word counts (``words``)."""
    turn_struct = struct(
        "turn",
        expr(_hex_id_sql("concat(octet_length(role), ':', role, text)")).alias("id"),
        regexp_count("text", lit(TOKEN)).alias("words"),
    )
    filled_df = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    hashed_df = filled_df.select("conv_id", turn_struct.alias("turn"))
    if conversations is not None:
        hashed_df = union_all([hashed_df, conversations.select("conv_id")])
    return (
        hashed_df.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .selectExpr(
            "bigint(conv_id) conv_id",
            "unhex(array_join(turns.id, '')) key",
            "turns.words",
        )
    )


class _Conversation(NamedTuple):
    """A distinct key with its minimum ``conv_id`` and the ``previous`` key in global sort order."""

    key: bytes
    words: list[int]
    copies: int
    conv_id: int
    previous: bytes | None


@dataclass(slots=True)
class _PartialNode:
    """A node's partial aggregates for one run. ``is_new`` is set in the first run containing it."""

    parent: _PartialNode | None
    digest: Any
    depth: int
    words: int
    is_new: bool
    on_border: bool = False
    conv_id: int = (1 << 63) - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def hand_up(self) -> None:
        """Finalise this node and roll it up into its parent. Children must be finalised first."""
        self.n_leaves += self.is_new and not self.n_children
        self.saved_tokens += (self.n_convs - self.is_new) * self.words
        if parent := self.parent:
            parent.conv_id = min(parent.conv_id, self.conv_id)
            parent.n_convs += self.n_convs
            parent.n_children += self.is_new
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens

    def row(self) -> tuple:
        parent = self.parent
        ids = (
            self.digest.digest()[:ID_BYTES],
            parent and parent.digest.digest()[:ID_BYTES],
        )
        sums = (self.n_convs, self.n_children, self.n_leaves, self.saved_tokens)
        boundary_flags = (self.on_border, bool(parent and parent.on_border))
        return (
            *ids,
            self.conv_id,
            self.depth,
            parent and parent.conv_id,
            *sums,
            *boundary_flags,
        )


def _iter_contiguous_runs(
    batches: Iterator[pa.RecordBatch], max_turns: int
) -> Iterator[list[_Conversation]]:
    """Split a partition's rows into runs of keys that are contiguous in global sort order."""
    run, num_turns = [], 0
    for batch in batches:
        for row in map(
            _Conversation, *(batch[name].to_pylist() for name in _Conversation._fields)
        ):
            if run and (num_turns >= max_turns or row.previous != run[-1].key):
                yield run
                run, num_turns = [], 0
            run.append(row)
            num_turns += len(row.words)
    if run:
        yield run


def _build_partial_trie(run: list[_Conversation]) -> pa.RecordBatch:
    tree = RadixTree()
    word_counts = {row.key: row.words for row in run}
    for row in run:
        tree.insert(row.key, row)
    first_key, prev_key = run[0].key, run[0].previous
    # Traversal starts along the first key, so nodes shared with earlier runs are visited first.
    num_shared = (
        0
        if prev_key is None
        else 1 + common_prefix_length(prev_key, first_key) // ID_BYTES
    )

    nodes, path = [], []
    for depth, key, conversation in tree.aligned_prefixes(ID_BYTES):
        is_new = len(nodes) >= num_shared
        if depth:
            parent = path[depth - 1]
            node = _PartialNode(
                parent, parent.digest.copy(), depth, word_counts[key][depth - 1], is_new
            )
            node.digest.update(key[(depth - 1) * ID_BYTES : depth * ID_BYTES])
        else:
            node = _PartialNode(None, hashlib.sha256(), 0, 0, is_new)
        if conversation:
            node.conv_id, node.n_convs = conversation.conv_id, conversation.copies
        path[depth:] = [node]
        nodes.append(node)

    for node in (*nodes[:num_shared], *path):
        node.on_border = True
    if prev_key is not None and first_key.startswith(prev_key):
        # The previous run counted its last node as a leaf, but that node has children in this run.
        nodes[num_shared - 1].n_leaves -= 1
    for node in reversed(nodes):
        node.hand_up()
    return pa.RecordBatch.from_struct_array(
        pa.array(map(_PartialNode.row, nodes), pa.struct(_PARTIAL_NODE_SCHEMA))
    )


def _merge_boundary_nodes(partial_nodes_df: DataFrame) -> DataFrame:
    """Merge boundary nodes across runs and update their children's ``parent_conv_id``."""
    merged_df = (
        partial_nodes_df.where("on_border")
        .groupBy("node_id", "parent_id", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
    )
    boundary_lookup = MaterializedLookup.of(merged_df, "trie-borders")
    parents_df = boundary_lookup.table.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    interior_df = partial_nodes_df.where("NOT on_border")
    children_df = (
        interior_df.where("below_border")
        .select(*merged_df.columns)
        .unionByName(boundary_lookup.table)
    )
    joined_df = MaterializedLookup(parents_df, boundary_lookup.size_bytes).join_to(
        children_df, ["parent_id"], ["node_id"], "left"
    )
    columns = _PARTIAL_NODE_SCHEMA.names[:-2]
    return interior_df.where("NOT below_border").select(*columns).unionByName(joined_df)
