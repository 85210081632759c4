"""Tests that Bloom filters have no false negatives, respect size limits and reduce shuffle size."""

import pytest

from armsize.operators.bloom import BLOOM_ENABLED_CONF, BLOOM_MAX_BITS_CONF, BloomFilter
from armsize.operators.joins import MaterializedLookup
from armsize.operators.membership import build_cohort_filter
from armsize.storage import planning_only
from tests.compare import configured, devices, recording_writes

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_device_ids(spark, start, end, step=1):
    return spark.range(start, end, step).toDF("device_id")


def apply_bloom_filter(bloom_filter, df):
    return df.where(bloom_filter.may_hold(df))


def count_shuffled_rows(node):
    """Return the total shuffle records written by all Exchange nodes in an executed plan."""
    child_total = sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )
    if node.nodeName() != "Exchange":
        return child_total
    return child_total + node.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize(
    ("bits", "passing"), [(1 << 26, 0.01), (40_000, 0.05), (10_048, 0.42)]
)
def test_no_false_negatives_and_bounded_false_positives_within_size_limit(
    spark, bits, passing
):
    with configured(spark, {BLOOM_MAX_BITS_CONF: str(bits)}):
        bloom_filter = BloomFilter.of(
            make_device_ids(spark, -50_000, 50_000, 20), "device_id"
        )
    candidate_ids = set(
        devices(
            apply_bloom_filter(bloom_filter, make_device_ids(spark, -50_000, 50_000))
        )
    )
    assert candidate_ids >= set(range(-50_000, 50_000, 20))
    assert len(candidate_ids) - 5000 < passing * 95_000
    assert len(bloom_filter.table.first().words) * 64 <= bits


def test_null_duplicate_and_extreme_keys_match_and_empty_filter_matches_nothing(spark):
    edge_cases_df = spark.createDataFrame(
        [(None,), (7,), (7,), (-(2**63),), (2**63 - 1,)], "words bigint"
    )
    assert (
        apply_bloom_filter(
            BloomFilter.of(edge_cases_df, "words"), edge_cases_df
        ).count()
        == 5
    )
    assert apply_bloom_filter(
        BloomFilter.of(edge_cases_df.limit(0), "words"), edge_cases_df
    ).isEmpty()


def test_filter_is_not_built_when_disabled_undersized_or_planning_only(spark):
    members_df = make_device_ids(spark, 0, 1000)
    with recording_writes() as writes:
        for settings in ({BLOOM_ENABLED_CONF: "false"}, {BLOOM_MAX_BITS_CONF: "1024"}):
            with configured(spark, settings):
                assert BloomFilter.of(members_df, "device_id") is None
        with planning_only():
            assert BloomFilter.of(members_df, "device_id") is None
    assert not writes


def test_large_cohort_filter_shuffles_few_unmatched_rows(spark):
    df = spark.range(100_000).selectExpr("id % 20000 AS device_id")
    with configured(spark, SHUFFLE_JOIN_CONF):
        filtered_df = build_cohort_filter(make_device_ids(spark, 0, 20_000, 20))(df)
        assert devices(filtered_df) == sorted([*range(0, 20_000, 20)] * 5)
        assert (
            6000
            <= count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan())
            < 7000
        )


def test_cohort_filter_matches_int_ids_against_bigint_ids(spark):
    cohort = spark.range(0, 100, 10).selectExpr("int(id) AS device_id")
    with configured(spark, SHUFFLE_JOIN_CONF):
        assert devices(build_cohort_filter(cohort)(make_device_ids(spark, 0, 100))) == [
            *range(0, 100, 10)
        ]


@pytest.mark.parametrize(
    "bits", [1 << 26, 1024, 64], ids=["ample", "crowded", "too small"]
)
def test_joins_are_exact_regardless_of_false_positive_rate(spark, bits):
    df = spark.range(5000).selectExpr(
        "id", "struct(nullif(id, 0) a, string(id) b) AS key"
    )
    with configured(
        spark, SHUFFLE_JOIN_CONF | {BLOOM_MAX_BITS_CONF: str(bits)}
    ), recording_writes() as writes:
        lookup = MaterializedLookup.of(df.where("id % 10 = 0").select("key"), "tenth")
        matched_df = lookup.join_scan(df, ["key"])
        unmatched_df = lookup.exclude_from(df, "key")
        assert sorted(row.id for row in matched_df.collect()) == [*range(0, 5000, 10)]
        assert sorted(row.id for row in unmatched_df.collect()) == [
            i for i in range(5000) if i % 10
        ]
        shuffled_count = count_shuffled_rows(
            unmatched_df._jdf.queryExecution().executedPlan()
        )
    assert (len(writes), shuffled_count < 3500) == (
        (1, False) if bits == 64 else (2, True)
    )
