"""Tests for distributed row numbers, running totals and quantiles against plain Python results."""

import random
import statistics
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_rows_equal
from tillcast.frames import small_frame
from tillcast.operators import ranking

_rng = random.Random(3)
ROWS = [
    (
        key,
        _rng.choice(["hot"] * 8 + ["rare", None]),
        _rng.choice([0.0, _rng.randrange(500) / 4]),
    )
    for key in range(1003)
] + [(-1, "single", 7.0)]


@pytest.fixture(scope="module")
def rows(cluster_like):
    return small_frame(
        cluster_like, ROWS, "key int, label string, value double"
    ).repartition(5)


def values_for_label(label: str | None) -> list[float]:
    return [value for _, row_label, value in ROWS if row_label == label]


def test_rows_are_numbered_across_partitions(rows):
    numbered_df, total = ranking.number_rows(rows, desc("value"), "key")
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert total == len(ROWS)
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        numbered_df, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


@pytest.mark.parametrize("count", [0, 3, 25])
def test_decile_sizes_are_balanced(cluster_like, count):
    deciles_df = ranking.with_decile(cluster_like.range(count).repartition(3), "id")
    assert_rows_equal(
        deciles_df, [(index, 1 + 10 * index // count) for index in range(count)]
    )


def test_running_totals_accumulate_across_range_partitions(rows):
    expected = {
        (
            label,
            value,
            values.count(value),
            sum(other <= value for other in values),
            len(values),
        )
        for label in {row[1] for row in ROWS}
        for values in [values_for_label(label)]
        for value in values
    }
    assert_rows_equal(ranking.compute_distribution(rows, "label", "value"), expected)


def test_medians_are_exact(rows):
    grouped = ranking.compute_distribution(rows, "label", "value").groupBy("label")
    expected = {
        (label, statistics.median(values_for_label(label))) for _, label, _ in ROWS
    }
    assert_rows_equal(grouped.agg(ranking.median("value")), expected)


def test_quantiles_are_exact(rows):
    probabilities = [Fraction(1, 4), Fraction(3, 5), Fraction(4, 5), Fraction(1)]
    quantiles = ranking.compute_exact_quantiles(rows, ["key", "value"], probabilities)
    for name, index in (("key", 0), ("value", 2)):
        sorted_values = sorted(row[index] for row in ROWS)
        assert quantiles[name] == [
            sorted_values[ceil(p * len(ROWS)) - 1] for p in probabilities
        ]


def test_rank_ties_are_broken_by_code_point(frame):
    labels = ["b", "b", "\U0001f34e", "\uff5e", "a", "Z", "", None]
    ranked_df = ranking.rank_by_count(
        frame([(x,) for x in labels], "label string"), "label", "rows"
    )
    ranked_labels = [row.label for row in ranked_df.orderBy("position").collect()]
    assert ranked_labels == ["b", "", "Z", "a", "\uff5e", "\U0001f34e"]
