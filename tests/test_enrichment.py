"""Test weighted label sampling and surrogate key generation."""

from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.support import assert_rows_equal
from tillcast.frames import small_frame
from tillcast.operators import enrichment

WEIGHTS_SCHEMA = "kind string, label_name string, weight double"


@pytest.fixture
def weights(frame):
    countries = [("country", "A", 0.6), ("country", "B", 0.15), ("country", "C", 0.05)]
    return frame(
        [*countries, ("country", "Z", 0.0), ("category", "tea", 1.0)], WEIGHTS_SCHEMA
    )


def test_labels_are_sampled_in_proportion_to_weights(spark, weights):
    num_customers = 50_000
    labeled_df = enrichment.assign_country(
        spark.range(num_customers).toDF("customer_id"), weights
    )
    counts = dict(labeled_df.groupBy("country").count().collect())
    assert counts.keys() == {"A", "B", "C"}
    for label, share in {"A": 0.75, "B": 0.1875, "C": 0.0625}.items():
        assert abs(counts[label] - num_customers * share) < 4 * sqrt(
            num_customers * share * (1 - share)
        )


def test_label_depends_only_on_key_and_weights(spark, weights):
    subset_df = spark.range(100).toDF("customer_id")
    full_df = spark.range(999, -1, -1).toDF("customer_id").repartition(5)
    labeled_df = enrichment.assign_country(full_df, weights.orderBy(desc("label_name")))
    assert set(enrichment.assign_country(subset_df, weights).collect()) < set(
        labeled_df.collect()
    )


def test_null_key_is_labeled_unless_all_weights_are_invalid(frame, weights):
    null_key_df = frame([(None,)], "product_id long")
    assert_rows_equal(enrichment.assign_category(null_key_df, weights), [(None, "tea")])
    invalid_weights_df = frame(
        [("category", "tea", 0.0), ("category", "odd", float("nan"))], WEIGHTS_SCHEMA
    )
    assert_rows_equal(
        enrichment.assign_category(null_key_df, invalid_weights_df), [(None, None)]
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(cluster_like):
    rows = [(7, 1.0)] * 300 + [(None, None)] * 5 + [(n, n / 4) for n in range(200)]
    layouts = [(rows, 1), (rows[::-1], 7)]
    first, second = (
        enrichment.with_surrogate_keys(
            small_frame(
                cluster_like, input_rows, "customer_id long, price double"
            ).repartition(num_partitions)
        ).collect()
        for input_rows, num_partitions in layouts
    )
    assert_rows_equal(first, second)
    assert_rows_equal([row[1:] for row in first], rows)
    start = enrichment.FIRST_LINE_KEY
    assert sorted(row.product_id for row in first) == list(
        range(start, start + len(rows))
    )


def test_surrogate_keys_avoid_partition_skew_on_duplicate_rows(cluster_like):
    duplicates_df = cluster_like.range(0, 4000, 1, 8).select(
        lit(7).alias("customer_id")
    )
    partition_sizes_df = (
        enrichment.with_surrogate_keys(duplicates_df)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 1500
