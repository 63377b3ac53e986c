"""Tests that skew-aware joins match plain joins and balance hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import assert_rows_equal
from tillcast.operators.joins import (
    HotKey,
    find_hot_keys,
    lookup_join,
    skew_safe_join,
    salted_join,
)


def make_join_input(
    spark, value_col: str, key_counts: dict[int | None, int], unique_keys: range
):
    """Build a DataFrame with the given join keys; rows for a hot key are mostly duplicates."""
    df = spark.range(unique_keys.start, unique_keys.stop, 1, 2).selectExpr(
        "id AS key", f"id AS {value_col}"
    )
    for key, count in key_counts.items():
        hot_key_df = spark.range(0, count, 1, 8).select(
            lit(key).cast("long"), col("id") % 3
        )
        df = df.union(hot_key_df)
    return df


def collect_row_counts(df):
    return df.groupBy(df.columns).count().collect()


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def sales(cluster_like):
    return make_join_input(
        cluster_like, "sale", {0: 900, 1: 4000, 2: 4000, None: 4000}, range(3, 900)
    )


@pytest.fixture(scope="module")
def products(cluster_like):
    return make_join_input(
        cluster_like,
        "item",
        {0: 700, 1: 1, 3: 4000, -1: 4000, None: 50},
        range(500, 999),
    )


def test_detects_hot_keys_on_either_side(sales, products):
    hot_keys = {
        key.value: key
        for key in find_hot_keys(sales, products, "key", rows_per_task=1000)
    }
    assert hot_keys.keys() == {0, 1, 2, 3, -1, None}
    assert [key.value for key in hot_keys.values() if key.multiplies] == [0]
    assert hot_keys[1].right_stripes == 1 and hot_keys[3].left_stripes == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_matches_plain_join(sales, products, how):
    joined_df = skew_safe_join(sales, products, "key", how, rows_per_task=1000)
    assert_rows_equal(
        collect_row_counts(joined_df),
        collect_row_counts(sales.join(products, "key", how)),
    )


def test_skew_safe_join_balances_many_to_many_key_across_partitions(sales, products):
    assert largest_partition_share(sales.join(products, "key")) > 0.95
    assert (
        largest_partition_share(
            skew_safe_join(sales, products, "key", rows_per_task=1000)
        )
        < 0.4
    )


def test_lookup_join_balances_hot_key_across_partitions(cluster_like):
    fact_df = make_join_input(cluster_like, "sale", {5: 30_000}, range(3000))
    dim_df = make_join_input(cluster_like, "home", {}, range(2000))
    joined_df = lookup_join(fact_df, dim_df, "key", rows_per_task=1000)
    assert_rows_equal(
        collect_row_counts(joined_df),
        collect_row_counts(fact_df.join(dim_df, "key", "left")),
    )
    assert largest_partition_share(joined_df) < 0.4


def test_salted_inner_join_is_correct_with_misidentified_hot_keys(sales, products):
    wrong_hot_keys = [
        HotKey(600, 3, 2, True),
        HotKey(12345, 2, 2, True),
        HotKey(1, 1, 4, False),
    ]
    joined_df = salted_join(sales, products, "key", wrong_hot_keys)
    assert_rows_equal(
        collect_row_counts(joined_df), collect_row_counts(sales.join(products, "key"))
    )


def test_unique_keys_are_not_detected_as_hot(spark):
    df = spark.range(100_000).toDF("key")
    assert find_hot_keys(df, df, "key", rows_per_task=10) == []
