"""Tests for the feature tables, using ten line items with hand-verifiable results."""

import datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows_equal
from tillcast import schemas
from tillcast.errors import ConfigurationError, MissingColumnError, InvalidDateError
from tillcast.operators import rfm
from tillcast.operators.cleaning import normalize_purchases, describe_dates, zero_fill
from tillcast.operators.first_purchase import get_first_purchases
from tillcast.operators.statistics import compute_feature_correlations
from tillcast.operators.timeline import latest_split, find_rolling_splits
from tillcast.plans.feature_tables import rebuild_features, store_holdout_split

LINE_ITEMS = [
    (1, "FR", "1998-01-01", 101, 1, 10.0, None),
    (1, "FR", "19980301", 102, 2, 30.0, "dairy"),
    (1, "FR", "1998-06-30", 103, 3, 25.0, "meat"),
    (2, "DE", "1998-04-01", 104, 1, 5.0, "fruit"),
    (2, "DE", "19980401", 105, 4, 15.0, "snacks"),
    (3, "US", "1998-05-01", 106, 1, 8.0, "pets"),
    (3, "US", "1998-05-02", 107, 1, 0.0, "pets"),
    (4, "JP", "1998-06-01", 108, 1, 99.0, "frozen"),
    (5, "BR", "1998-02-01", 109, 1, float("nan"), "baking"),
    (None, None, "1998-02-15", 110, 1, 7.0, "cheese"),
]
INVALID_DATE_LINE_ITEM = (2, "DE", "1998-02-30", 111, 1, 1000.0, "fruit")
EXPECTED_FEATURES = [
    (1, -61.0, 2, 40.0, 20.0, 25.0, 1),
    (2, -30.0, 2, 20.0, 10.0, 0.0, 0),
    (3, 0.0, 1, 8.0, 8.0, 0.0, 1),
    (5, -89.0, 1, 0.0, 0.0, 0.0, 0),
]


@pytest.fixture
def lines(frame):
    return frame([*LINE_ITEMS, INVALID_DATE_LINE_ITEM], schemas.PURCHASE_LINES.toDDL())


@pytest.fixture
def purchases(lines):
    return normalize_purchases(lines)


def test_features_and_labels(purchases, caplog):
    assert_rows_equal(rfm.build_labelled_features(purchases), EXPECTED_FEATURES)
    assert "1 line(s) have no readable date" in caplog.text


def test_recency_is_relative_to_last_purchase_before_cutoff(purchases):
    features = rfm.build_labelled_features(purchases.filter("product_id <> 106"))
    assert_rows_equal(
        features["customer_id", "recency"], [(1, -31.0), (2, 0.0), (5, -59.0)]
    )


def test_null_customer_rows_count_toward_cutoff_and_reference_date(purchases):
    customer_id = when(~col("product_id").isin(103, 106), col("customer_id"))
    features = rfm.build_labelled_features(
        purchases.withColumn("customer_id", customer_id)
    )
    assert_rows_equal(
        features["customer_id", "recency"], [(1, -61.0), (2, -30.0), (5, -89.0)]
    )


def test_features_are_empty_without_purchase_history(purchases):
    assert rfm.build_labelled_features(
        purchases.filter("product_id IN (103, 108)")
    ).isEmpty()


def test_supports_custom_column_names_numeric_dates_and_custom_horizon(frame):
    sales = frame(
        [("ann", 19980101, 3), ("ann", 19980111, 4)], "who string, day long, paid int"
    )
    purchases = normalize_purchases(sales, customer="who", date="day", price="paid")
    features = rfm.build_labelled_features(purchases, latest_split(purchases, 10))
    assert rfm.Labels.of(features) == ("spend_10_day", "spend_10_flag")
    assert_rows_equal(features, [("ann", 0.0, 1, 3.0, 3.0, 4.0, 1)])


def test_handles_min_and_max_dates(frame):
    rows = [(1, "0001-01-01", 1.0), (2, "99991231", 2.0)]
    purchases = normalize_purchases(
        frame(rows, "customer_id long, date string, price double")
    )
    recency = float((datetime.date.min - datetime.date.max).days)
    assert_rows_equal(
        rfm.build_labelled_features(purchases), [(1, 0.0, 1, 1.0, 1.0, 0.0, 0)]
    )
    assert_rows_equal(
        rfm.build_current_features(purchases),
        [(1, recency, 1, 1.0, 1.0), (2, 0.0, 1, 2.0, 2.0)],
    )


def test_single_pass_features_match_separate_builds(purchases):
    splits = find_rolling_splits(purchases, 3)
    for split, snapshot in zip(
        splits, rfm.build_feature_snapshots(purchases, splits), strict=True
    ):
        assert_rows_equal(
            snapshot, rfm.build_labelled_features(purchases, split).collect()
        )
    training_df, scoring_df = rfm.build_training_and_scoring_features(purchases)
    assert_rows_equal(training_df, EXPECTED_FEATURES)
    assert_rows_equal(
        scoring_df["customer_id", *rfm.FEATURES],
        rfm.build_current_features(purchases).collect(),
    )


def test_invalid_inputs_raise_clear_errors(lines, purchases):
    with pytest.raises(MissingColumnError, match="price"):
        normalize_purchases(lines.drop("price"))
    with pytest.raises(ConfigurationError):
        latest_split(purchases, 0)


def test_strict_parsing_reports_invalid_date(lines):
    with pytest.raises(InvalidDateError, match="1998-02-30"):
        describe_dates(lines, strict=True)
    assert describe_dates(
        lines.filter("product_id <> 111"), strict=True
    ).count() == len(LINE_ITEMS)


def test_first_purchase_uses_first_non_null_value_per_column(purchases):
    first_purchase = get_first_purchases(purchases).filter("customer_id = 1")
    assert_rows_equal(
        first_purchase, [(1, datetime.date(1998, 1, 1), 1, 101, 10.0, "dairy", "FR")]
    )


def test_zero_fill_only_fills_selected_columns(frame):
    df = frame(
        [(None, None, float("nan"), None)], "id long, note string, x double, ok boolean"
    )
    assert_rows_equal(zero_fill(df), [(0, "0", 0.0, False)])
    assert_rows_equal(zero_fill(df, ["x", "note"]), [(None, "0", 0.0, None)])
    with pytest.raises(MissingColumnError, match="price"):
        zero_fill(df, ["price"])


def test_correlation_is_null_for_constant_column(purchases):
    features = rfm.build_labelled_features(purchases).withColumn("price_mean", lit(0.1))
    for row in compute_feature_correlations(features).collect():
        assert (
            (row.pearson is None)
            == (row.spearman is None)
            == (row.feature == "price_mean")
        )


def test_holdout_split_writes_each_row_to_exactly_one_table(spark, lines, workspace):
    namespace = workspace.namespace("split")
    store_holdout_split(lines, namespace)
    assert namespace.table("history").read(spark).count() == 7
    assert_rows_equal(
        namespace.table("holdout").read(spark)[["product_id"]], [(103,), (107,), (108,)]
    )
    assert_rows_equal(namespace.table("undated").read(spark), [INVALID_DATE_LINE_ITEM])


def test_daily_rebuild_is_point_in_time_and_idempotent(spark, frame, workspace):
    january_ts = datetime.datetime(2024, 1, 1)
    april_ts = datetime.datetime(2024, 4, 1, 23, 59, 59)
    correction_ts = datetime.datetime(2024, 4, 2)
    feed = frame(
        [
            (1, january_ts, 1, "FR", january_ts, 101, 1, 10.0, "dairy"),
            (2, april_ts, 1, "FR", april_ts, 102, 1, 5.0, "dairy"),
            (3, correction_ts, 2, "FR", january_ts, 101, 1, 12.0, "dairy"),
        ],
        schemas.PURCHASE_FEED.toDDL(),
    )
    table = workspace.table("features")
    original = (1, 0.0, 1, 10.0, 10.0, 5.0, 1)
    corrected = (2, 0.0, 1, 12.0, 12.0, 0.0, 0)
    for day, expected in [(1, original), (9, corrected), (9, corrected)]:
        assert rebuild_features(feed, datetime.date(2024, 4, day), table) == 1
        assert_rows_equal(table.read(spark), [expected])
