"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from tests.support import get_physical_plan
from tillcast.operators.revenue import build_revenue_cube
from tillcast.queries import enrichment, features, insights, quality
from tillcast.sources.dataset import Dataset


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    "query",
    [
        features.customer_features,
        features.multi_horizon_features,
        features.rolling_cutoff_features,
    ],
)
def test_features_read_three_columns_and_shuffle_once(cluster_like, awkward_dir, query):
    plan = get_physical_plan(query(cluster_like, awkward_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<customer_id:bigint,date:string,price:double>"
    ]
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert count_shuffles(plan) == 1 and "partial_sum" in plan and "Join" not in plan


@pytest.mark.parametrize("query", [enrichment.assign_line_category])
def test_row_level_queries_do_not_shuffle(cluster_like, awkward_dir, query):
    assert "Exchange" not in get_physical_plan(query(cluster_like, awkward_dir))


def test_cube_shuffles_only_aggregates_after_explode(cluster_like, awkward_dir):
    plan = get_physical_plan(
        build_revenue_cube(Dataset(cluster_like, awkward_dir).purchases())
    )
    plan_after_explode = plan[: plan.index("Generate")]
    (last_shuffle,) = re.findall("Exchange .*", plan_after_explode)
    assert "customer_id" not in last_shuffle


def test_cube_does_not_explode_customer_level_rows(cluster_like, awkward_dir):
    plan = get_physical_plan(
        build_revenue_cube(Dataset(cluster_like, awkward_dir).purchases())
    )
    (generate_node,) = re.findall("Generate .*", plan)
    assert "customer_id" not in generate_node


def test_top_customers_per_country_uses_partial_window_group_limit(
    cluster_like, awkward_dir
):
    plan = get_physical_plan(
        insights.top_customers_per_country(cluster_like, awkward_dir)
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        enrichment.enrich_lines,
        enrichment.first_purchase,
        insights.cohort_lifetime_value,
        insights.trailing_60_day_activity,
        quality.csv_schema_inference,
        quality.extract_reconciliation,
        quality.feed_delivery_audit,
        quality.join_fanout_audit,
        quality.missing_value_profile,
    ],
)
def test_no_single_partition_cross_join_broadcast_or_python_udf(
    cluster_like, awkward_dir, query
):
    plan = get_physical_plan(query(cluster_like, awkward_dir))
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python|Pandas", plan)
