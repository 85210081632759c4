"""Test that source mixing meets exact targets in contiguous token blocks, for any partitioning."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from armsize.llm import mixing, queries
from armsize.llm.mixing import TOKEN, mix_sources, permute
from tests.compare import assert_rows, physical_plan
from tests.llm.brute_force import spark_hash
from tests.llm.corpus import documents


def make_numbered_doc(doc_id, num_tokens, source):
    return doc_id, " \n".join(f"{doc_id}:{i}" for i in range(num_tokens)), "en", source


ROWS = [
    *[make_numbered_doc(i, 1 + i % 23, "big") for i in range(150)],
    make_numbered_doc(200, 900, "long"),
    *[make_numbered_doc(300, 5, "tiny")] * 2,
    make_numbered_doc(None, 40, None),
    make_numbered_doc(400, 300, None),
    (500, None, None, "void"),
    (501, " \t", None, "big"),
]


def reference_source_targets(sizes):
    """Compute token targets, capping sources at three epochs and redistributing until all fit."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | {name: scale * weights[name] for name in uncapped}
        targets |= newly_capped


def assert_meets_targets(usage, docs):
    sizes, sampled_counts = Counter(), Counter()
    docs = [
        (doc_id, len(re.findall(TOKEN, text or "")), source)
        for doc_id, text, _, source in docs
    ]
    for _, size, source in docs:
        sizes[source] += size
    targets = reference_source_targets(sizes)
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_rows([row[:4] for row in usage], expected)
    for row in usage:
        sampled_counts[row.source] += row.taken
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, (1, 2, 3), block_tokens=8, shard_blocks=32)


def test_each_source_meets_target_within_three_epochs(mix):
    assert_meets_targets(mix.usage().collect(), ROWS)


def test_blocks_are_full_and_sources_are_shuffled_across_shards(mix, docs):
    blocks = mix.blocks(docs).collect()
    assert sorted(32 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert max(len(block.tokens) for block in blocks) == 8
    assert (
        max(Counter(block.source for block in blocks if len(block.tokens) < 8).values())
        <= 3
    )
    starts = [
        int(block.tokens[0][4:]) for block in sorted(blocks) if block.source == "long"
    ]
    assert {start % 8 for start in starts} == {0} and starts != sorted(starts)
    per_shard = Counter(block.shard for block in blocks if block.source == "long")
    counts = [per_shard[shard] for shard in range(len(blocks) // 32)]
    share = len(starts) / len(blocks)
    assert 0.2 < np.var(counts) / (32 * share * (1 - share)) < 3


def test_mixed_documents_and_blocks_contain_same_tokens(mix, docs):
    mixed_df = mix.documents(docs)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert all(row.n_chars == len(row.text) and row["size"] == "own" for row in rows)
    block_token_counts = Counter(
        token for block in mix.blocks(docs).collect() for token in block.tokens
    )
    assert (
        Counter(token for row in rows for token in row.text.split())
        == block_token_counts
    )
    assert [row.text for row in rows if row.doc_id == 300] == [
        make_numbered_doc(300, 5, "")[1]
    ] * 6


def test_every_mixed_row_is_substring_of_original_text(mix, docs):
    rows = mix.documents(docs).collect()
    texts = {doc_id: text for doc_id, text, *_ in ROWS}
    assert all(row.text in texts[row.doc_id] for row in rows)
    assert sum(row.doc_id == 200 for row in rows) > 3


def reference_permutation(index, size, key):
    for step in map(np.int32, range(1, 33)):
        swap_index = (spark_hash(key, step) - index) % size
        index = (
            swap_index if spark_hash(key, step, max(index, swap_index)) < 0 else index
        )
    return index


def reference_blocks(rows, source, quota):
    """Yield a source's blocks of up to eight tokens, in the order they are assigned to slots."""
    source_rows = [(doc_id, text) for doc_id, text, _, name in rows if name == source]
    hashes = {
        row: spark_hash(np.int32(0), row[0], row[1] and spark_hash(row[1]))
        for row in source_rows
    }
    num_buckets = math.ceil(math.sqrt(len(source_rows)))
    source_rows.sort(key=lambda row: (hashes[row] % num_buckets, hashes[row]))
    tokens = [token for _, text in source_rows for token in (text or "").split()]
    for epoch in range(3):
        key = spark_hash(np.int32(0), "1" if source is None else f"0{source}", epoch)
        num_full_blocks = len(tokens) // 8
        for block in [
            *(
                reference_permutation(i, num_full_blocks, key)
                for i in range(num_full_blocks)
            ),
            num_full_blocks,
        ]:
            if block_tokens := tokens[8 * block :][: min(8, quota)]:
                quota -= len(block_tokens)
                yield block_tokens


def test_shards_blocks_and_token_usage_match_reference(mix, docs):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len((text or "").split())
    targets = sorted(
        reference_source_targets(sizes).items(),
        key=lambda item: (item[0] is None, item[0]),
    )
    blocks = {
        name: list(reference_blocks(ROWS, name, int(target + 0.5)))
        for name, target in targets
    }
    block_sources = [
        name for name, source_blocks in blocks.items() for _ in source_blocks
    ]
    shuffled_sources = [
        block_sources[reference_permutation(i, len(block_sources), np.int32(0))]
        for i in range(len(block_sources))
    ]
    expected = [
        (slot // 32, name, blocks[name].pop(0))
        for slot, name in enumerate(shuffled_sources)
    ]
    assert_rows(mix.blocks(docs).select("shard", "source", "tokens"), expected)
    expected_totals = Counter(
        token.partition(":")[0] for *_, tokens in expected for token in tokens
    )
    totals = mix.usage().where("taken > 0").groupBy("doc_id").sum("taken").collect()
    assert {str(doc_id): total for doc_id, total in totals} == expected_totals


@pytest.mark.parametrize("share", [0.5, 2])
def test_partition_count_scales_with_slot_count(docs, monkeypatch, share):
    monkeypatch.setattr(mixing, "_SLOTS_PER_TASK", 64)
    monkeypatch.setattr(mixing, "_join_blocks", lambda slots, *_: slots)
    slots = mix_sources(
        docs, (1, 2, 3), share=share, block_tokens=8, shard_blocks=32
    ).pieces
    partition_sizes = Counter(
        row[-1] for row in slots.select("*", spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) == math.ceil(partition_sizes.total() / 64) > 2
        and max(partition_sizes.values()) == 64
    )


def test_partitioning_does_not_change_the_mix(mix, docs):
    repartitioned_mix = mix_sources(
        docs.repartition(5, "text"), (1, 2, 3), block_tokens=8, shard_blocks=32
    )
    assert_rows(repartitioned_mix.usage(), mix.usage())


def test_named_weights_exclude_unlisted_sources(docs):
    usage = mix_sources(docs, {"tiny": 5, None: 1}, max_epochs=2).usage()
    totals = usage.groupBy("source").sum("taken").where("`sum(taken)` > 0")
    assert_rows(totals, [("tiny", 20), (None, 680)])


def test_permute_is_bijective_for_each_size_and_varies_by_key(spark):
    indices_df = spark.range(1, 60).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS i"
    )
    permuted_cols = [permute(col("i"), col("size"), lit(key)) for key in (1, 2)]
    rows = indices_df.select("size", "i", *permuted_cols).collect()
    assert sorted((size, permuted) for size, _, permuted, _ in rows) == sorted(
        row[:2] for row in rows
    )
    assert sum(len(set(row[1:])) < 3 for row in rows) < 0.15 * len(rows)


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    mix = mix_sources(docs, (1, 2))
    assert mix.usage().collect() == mix.documents(docs).collect() == []


def test_query_meets_targets_without_python_udfs(spark, usual):
    usage = queries.source_mix(spark, usual)
    docs = queries.table(spark, usual, "documents").drop("n_chars")
    assert_meets_targets(usage.collect(), docs.collect())
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(usage)
    )
