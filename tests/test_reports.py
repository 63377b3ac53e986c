"""Tests for the reports, using small synthetic inputs and hand-computed expected values."""

import datetime

import pytest

from tests.support import assert_rows_equal
from tillcast import schemas
from tillcast.operators import retention
from tillcast.operators.feed import audit_deliveries
from tillcast.operators.lifetime import compute_discounted_lifetime_value
from tillcast.operators.profiling import find_spelling_variants
from tillcast.operators.revenue import compute_trailing_activity


def day(day_num: int) -> datetime.date:
    """Convert a day number to a date, where day 1 is 2023-01-01."""
    return datetime.date(2022, 12, 31) + datetime.timedelta(days=day_num)


@pytest.fixture
def purchases(frame):
    def build(*lines: tuple):
        rows = [
            (customer, day_num and day(day_num), float(price))
            for customer, day_num, price in lines
        ]
        return frame(rows, "customer_id long, date date, price double")

    return build


def test_revenue_bridge_classifies_each_movement(purchases):
    purchases_df = purchases(
        *[(1, 5, 10), (1, 11, 15), (1, 30, 15)],
        *[(2, 10, 8), (2, 21, 3)],
        *[(3, 20, 7), (3, 22, 1), (3, 23, 1)],
        *[(None, 15, 99), (1, None, 99)],
    )
    assert_rows_equal(
        retention.compute_revenue_bridge(purchases_df, period_days=10),
        [
            (day(10), "new", 2, 0.0, 18.0),
            (day(20), "grown", 1, 10.0, 15.0),
            (day(20), "lapsed", 1, 8.0, 0.0),
            (day(20), "new", 1, 0.0, 7.0),
            (day(30), "steady", 1, 15.0, 15.0),
            (day(30), "returned", 1, 0.0, 3.0),
            (day(30), "shrunk", 1, 7.0, 2.0),
        ],
    )


def test_second_purchase_curve_censors_recent_customers(purchases):
    # Two customers repurchase after 2 and 6 days; the others are censored after 9 and 3 days.
    purchases_df = purchases(
        (1, 1, 1),
        (1, 1, 1),
        (1, 3, 1),
        (1, 10, 1),
        (2, 2, 1),
        (2, 8, 1),
        (3, 1, 1),
        (4, 7, 1),
    )
    expected = [(2, 4, 1, 1 / 4), (6, 2, 1, 1 - 3 / 4 * 1 / 2)]
    assert_rows_equal(retention.compute_second_purchase_curve(purchases_df), expected)


def test_cohort_value_is_averaged_over_initial_cohort_size(purchases):
    purchases_df = purchases(
        (1, 1, 10), (1, 31, 2), (2, 15, 4), (1, 60, 6), (3, 32, 5), (None, 1, 99)
    )
    assert_rows_equal(
        retention.compute_cohort_value(purchases_df),
        [
            (day(1), 0, 2, 2, 1.0, 16.0, 8.0),
            (day(1), 2, 2, 1, 0.5, 6.0, 11.0),
            (day(32), 0, 1, 1, 1.0, 5.0, 5.0),
        ],
    )


def test_customer_is_overdue_only_after_exceeding_longest_gap(purchases):
    days = {1: [1, 1, 2, 4, 13], 2: [1, 3, 10], 3: [5], None: [22]}
    purchases_df = purchases(
        *((customer, day_num, 1) for customer in days for day_num in days[customer])
    )
    expected = [(1, 4, 4.0, 2.0, 9, 9, False), (2, 3, 4.5, 4.5, 7, 12, True)]
    assert_rows_equal(retention.compute_purchase_gaps(purchases_df), expected)


def test_trailing_window_counts_distinct_customers(purchases):
    purchases_df = purchases((1, 1, 10), (1, 3, 20), (None, 3, 1), (2, 4, 5), (1, 9, 7))
    assert_rows_equal(
        compute_trailing_activity(purchases_df, window_days=3),
        [
            (day(1), 1, 10.0, 1, 1),
            (day(3), 3, 31.0, 1, 1),
            (day(4), 3, 26.0, 2, 1),
            (day(9), 1, 7.0, 1, 0),
        ],
    )


def test_lifetime_value_solves_bellman_equation(purchases):
    # One of three active periods is followed by a spend of 12, and the only idle period by 6, so
    # v0 = 4 + (v0 / 3 + 2 v1 / 3) / 2 and v1 = 6 + v0 / 2.
    purchases_df = purchases((1, 1, 1), (1, 2, 12), (2, 1, 1), (2, 3, 6))
    clv_df = compute_discounted_lifetime_value(
        purchases_df, period_days=1, discount=0.5, last_state=2
    )
    assert_rows_equal(clv_df, [(0, 3, 4.0, 9.0), (1, 1, 6.0, 10.5), (2, 0, 0.0, 0.0)])


def test_spelling_variants_map_to_most_frequent_form(frame):
    labels = ["Kél"] * 3 + ["Kél", " kÉl", " kÉl", "Kel", "fr", "FR", None]
    assert_rows_equal(
        find_spelling_variants(
            frame([(label,) for label in labels], "country string"), ["country"]
        ),
        [
            ("country", "Kél", 1, "Kél"),
            ("country", " kÉl", 2, "Kél"),
            ("country", "fr", 1, "FR"),
        ],
    )


def test_audit_classifies_deliveries_against_earlier_records(frame):
    # Each tuple is (arrival day, product ID, price). Product 9 is already stored.
    deliveries = [(1, 5, 1.0), (1, 5, 1.0), (1, None, 1.0), (1, 9, 1.0)]
    deliveries += [
        (2, 5, 2.0),
        (2, 5, 1.0),
        (2, None, 1.0),
        (2, 6, None),
        (2, 6, float("nan")),
    ]
    feed_df = frame(
        [
            (
                feed_id,
                datetime.datetime(2023, 1, arrival),
                1,
                "FR",
                None,
                product_id,
                1,
                price,
                "tea",
            )
            for feed_id, (arrival, product_id, price) in enumerate(deliveries)
        ],
        schemas.PURCHASE_FEED.toDDL(),
    )
    audit_df = audit_deliveries(feed_df, frame([(9,)], "product_id long"))
    assert_rows_equal(audit_df, [(day(1), 4, 1, 1, 1, 1), (day(2), 5, 1, 1, 0, 3)])
