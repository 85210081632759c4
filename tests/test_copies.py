"""Tests for exact deduplication, which buffers only candidate duplicate rows."""

import pytest

from armsize.operators import bloom
from armsize.operators.copies import deduplicate_rows
from tests.compare import assert_rows, configured, physical_plan


@pytest.mark.parametrize(
    "settings", [{}, {bloom.BLOOM_ENABLED_CONF: "false"}], ids=["filter", "no filter"]
)
def test_preserves_distinct_rows_with_same_key(spark, settings):
    unique_rows = [(1, "a"), (2, "a"), (2, "b"), (3, None), (None, "a"), (None, None)]
    df = spark.createDataFrame(
        unique_rows + unique_rows[2:] * 2, "key long, value string"
    )
    with configured(spark, settings):
        assert_rows(deduplicate_rows(df, "key"), unique_rows)


def test_skewed_duplicates_are_split_across_tasks(spark):
    df = spark.range(0, 600_000, 1, 12).selectExpr(
        "if(id < 1000, id, 0) AS key", "'a' AS value"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}):
        deduplicated_df = deduplicate_rows(df, "key")
        assert_rows(deduplicated_df, [(key, "a") for key in range(1000)])
        assert "skewed" in physical_plan(deduplicated_df)
