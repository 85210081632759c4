"""Test the prefix trie against a brute-force prefix dictionary. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from armsize.llm.digests import compute_list_digests
from armsize.llm.prefix_trie import build_prefix_trie
from armsize.llm.radix_tree import RadixTree
from tests.compare import assert_rows, configured, recording_writes
from tests.llm.brute_force import trie_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))


def flatten_conversations(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def nodes_with_digests(trie):
    digests = compute_list_digests(trie.endings, "node_id", "conv_id")
    return trie.nodes.join(digests, "node_id", "left").selectExpr(
        "* EXCEPT (node_id, parent_id, sha256)", "coalesce(sha256, sha2('', 256))"
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([b"aa", b"ab", b"\xffa", b"\0\0"])).map(b"".join))
)
def test_radix_tree_yields_distinct_aligned_prefixes_in_order(keys):
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    prefixes = sorted(
        {b"", *(key[:end] for key in keys for end in range(0, len(key) + 1, 2))}
    )
    actual = [
        (key[: 2 * n_units], value) for n_units, key, value in tree.aligned_prefixes(2)
    ]
    assert actual == [
        (prefix, prefix if prefix in keys else None) for prefix in prefixes
    ]


def test_radix_tree_grows_node_capacity_and_compresses_paths():
    tree, capacities = RadixTree(), []
    keys = [
        b"shared" + bytes([byte]) + b"."
        for byte in random.Random(0).sample(range(256), 256)
    ]
    for count, key in enumerate(keys, 1):
        for new_key in (key + b"one more", key):
            tree.insert(new_key, new_key)
        ((_, branch_node),) = tree.root.children.items()
        capacities.append(branch_node.children.capacity)
        stored_values = [
            value for n_units, _, value in tree.aligned_prefixes(8) if n_units == 1
        ]
        assert stored_values == sorted(keys[:count])
    assert (
        branch_node.depth == 6
        and capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208
    )


@pytest.mark.parametrize(
    ("turns_per_tree", "broadcast"), [(1, "10m"), (23, "-1"), (9999, "10m")]
)
def test_trie_matches_brute_force_for_any_subtree_size(
    spark, turns_per_tree, broadcast
):
    rng = random.Random(turns_per_tree)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "and what\tthen ?"),
        ("use", "rhi"),
    ]
    conversations = {
        3 * i - 400: rng.choices(messages, [6, 2, 2, 1], k=rng.randint(0, 6))
        for i in range(600)
    }
    conv_ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast,
    }
    with configured(spark, spark_conf):
        trie = build_prefix_trie(
            make_turns_df(spark, flatten_conversations(conversations)[::-1]),
            conv_ids,
            turns_per_tree,
        )
        assert_rows(nodes_with_digests(trie), trie_rows(conversations))


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(50_000, 0)]
    conversations = {
        conv_id: [("user", text or "") for text in texts] for conv_id in (1, 2)
    }
    conversations |= {
        conv_id: [("", ""), ("", "a b"), ("", "a b")] for conv_id in (3, 4)
    }
    conversations[5] = [("user", "again")] * 1500
    rows = [
        *flatten_conversations({1: [("user", text) for text in texts]}),
        *flatten_conversations(
            {conv_id: conversations[conv_id] for conv_id in (2, 3, 5)}
        ),
        *[
            (4, -7, None, "a b"),
            (4, -7, "", "a b"),
            (4, None, None, None),
            (None, 0, "user", "hi"),
        ],
    ]
    assert_rows(
        nodes_with_digests(build_prefix_trie(make_turns_df(spark, rows))),
        trie_rows(conversations),
    )

    tied_rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 0, "user", "y"),
        (2, 0, "user", "x"),
    ]
    nodes = build_prefix_trie(make_turns_df(spark, tied_rows)).nodes
    assert_rows(nodes.select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)])


def test_shared_first_turn_does_not_cause_partition_skew(spark):
    turns = spark.range(6000).selectExpr(
        "id AS conv_id",
        "'user' AS role",
        "posexplode(array('hello', string(id))) AS (turn, text)",
    )
    with configured(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), recording_writes() as writes:
        nodes = build_prefix_trie(turns).nodes
    (trie_parts,) = (
        spark.read.parquet(path) for path in writes if "trie-parts" in path
    )
    assert (
        trie_parts.groupBy("_metadata.file_name")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 1200
    )
    node_stats = nodes.where("depth = 1").select(
        "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    assert_rows(node_stats, [(6000, 6000, 6000, 5999)])


def test_empty_input_returns_no_nodes(spark):
    assert (
        nodes_with_digests(build_prefix_trie(make_turns_df(spark, []))).collect() == []
    )
