"""Test the Jaccard join against all-pairs brute force, and its pruning against the posterior."""

import random

import numpy as np
import pyarrow as pa
import pytest

from armsize.llm import jaccard, minhash, queries
from armsize.llm.jaccard import drop_near_duplicates, find_jaccard_clusters
from armsize.llm.minhash import SimilarityConfig
from tests.compare import assert_rows, configured
from tests.llm.brute_force import jaccard_links, links_and_classes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.stops import losing_shuffle_output


def mutate_text(text, num_edits, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def numbers(start, num_shingles):
    return " ".join(map(str, range(start, start + num_shingles + 4)))


def assert_matches_brute_force(clusters_df, rows):
    ids, texts = zip(*rows)
    expected = links_and_classes(ids, jaccard_links(texts))
    assert_rows(clusters_df.select("doc_id", "n_links", "class_id"), expected)


def test_clusters_match_brute_force_with_small_tiles_and_broadcast_disabled(spark):
    base = generate_text(150, 1)
    long_text = generate_text(40_000, 2)
    prefix = generate_text(80, 3)
    texts = [
        *[mutate_text(base, seed % 5, seed) for seed in range(120)],
        *[numbers(1000 + 8 * step, 100) for step in range(12)],
        *[f"{prefix} {generate_text(12 + seed, 100 + seed)}" for seed in range(30)],
        *[numbers(0, 100), numbers(0, 80), numbers(21, 79)],
        *[
            long_text,
            mutate_text(long_text, 500, 1),
            "One two",
            "one\n TWO",
            "one two three",
        ],
        *[*EDGE_CASE_TEXTS, "", None],
    ]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[1], texts[1]),
        (ids[1], "other"),
        (None, base),
        (None, "alone"),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_brute_force(
            find_jaccard_clusters(documents(spark, rows), chunk_texts=16), rows
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(200, 1)
    rows = [
        (5, text),
        *[(3, mutate_text(text, 1, 1))] * 2,
        (None, text),
        (9, "other"),
        (7, None),
        (8, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 7, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_clusters(documents(spark, [])).collect() == []


def test_posterior_matches_normalized_likelihood_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 20, 26, 32):
        likelihood = grid**matches * (1 - grid) ** (32 - matches)
        tail = likelihood[grid >= 0.8].sum() / likelihood.sum()
        assert SimilarityConfig().posterior(32)[matches] == pytest.approx(
            tail, rel=1e-4
        )
    for num_compared, min_matches in SimilarityConfig().least_matches.items():
        posterior = SimilarityConfig().posterior(num_compared)
        assert (
            posterior[min_matches - 1]
            < SimilarityConfig.tolerance
            <= posterior[min_matches]
        )


@pytest.mark.parametrize(("common", "surviving"), [(80, 500), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(common, surviving):
    texts = [
        numbers(1000 * pair, size) for pair in range(500) for size in (100, common)
    ]
    signatures = minhash.signatures(minhash.build_shingle_sets(pa.array(texts), 5), 160)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        common / 100, abs=0.01
    )
    candidates, _ = minhash.prune_by_signature(
        np.arange(0, 1000, 2), np.arange(1, 1000, 2), signatures, SimilarityConfig()
    )
    assert len(candidates) == surviving


def test_retried_tile_is_deterministic_regardless_of_row_order():
    shingle_sets = minhash.build_shingle_sets(
        pa.array([mutate_text(generate_text(100, 1), i % 6, i) for i in range(12)]), 5
    )
    common_fields = {"leader": 0, "left": 0, "right": 0, "chunk": 0, "bands": 2**32 - 1}
    rows = [
        {
            **common_fields,
            "node": i,
            "shingles": len(shingle_sets[i]),
            "signature": signature.tobytes(),
        }
        for i, signature in enumerate(minhash.signatures(shingle_sets, 160))
    ]
    tiles = map(pa.Table.from_pylist, (rows, rows[::-1]))
    first_result, retry_result = (
        jaccard._prune_tile(tile, SimilarityConfig()) for tile in tiles
    )
    assert len(first_result) > 2 and first_result == retry_result


def test_query_matches_brute_force_under_executor_loss(spark, usual):
    rows = queries.table(spark, usual, "documents").select("doc_id", "text").collect()
    with losing_shuffle_output(spark, times=5, every_seconds=1):
        assert_matches_brute_force(queries.near_duplicate_texts(spark, usual), rows)


def test_drops_only_duplicates_with_broadcast_disabled(spark):
    originals = [(i, generate_text(120, i)) for i in range(60)] + [
        (None, generate_text(120, 99)),
        (90, None),
    ]
    duplicates = [
        (100 + i, generate_text(120, i) + " kalo" * (i % 2)) for i in range(20)
    ]
    docs = documents(spark, [*originals, *duplicates, originals[30]])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(docs)
        assert deduped_df.columns == docs.columns
        assert_rows(deduped_df.select("doc_id", "text"), originals)
