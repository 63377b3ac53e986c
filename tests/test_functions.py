"""Tests for the date, money and report formatting column expressions."""

import datetime
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal
from tillcast.functions.cells import money_cell, number_cell
from tillcast.functions.dates import (
    date_form,
    days_between,
    epoch_micros,
    from_epoch_micros,
    parse_day,
)
from tillcast.functions.money import money_mean, money_sum, round_to_cents

NAN = float("nan")


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(func, data_type: str, cases: dict) -> None:
        df = frame([(value,) for value in cases], f"x {data_type}")
        assert dict(df.select("x", func(col("x"))).collect()) == cases

    return assert_cases


def reference_parse_date(text: str) -> datetime.date | None:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def test_parse_day_accepts_only_valid_dashed_or_compact_dates(check):
    # Fuzz inputs: every single-character edit of a few dates, plus many random double edits.
    dates = [
        "2024-02-29",
        "20230228",
        "0001-01-01",
        "99991231",
        "1582-10-10",
        "19000228",
    ]
    edits = ["", *"0139-+ T:/\n\t\x7f\u0663\u00a0"]
    inputs = {
        date[:pos] + edit + date[pos + num_removed :]
        for date in dates
        for pos in range(len(date) + 1)
        for edit in edits
        for num_removed in (0, 1)
    }
    rng = random.Random(0)
    for text in rng.choices(sorted(inputs), k=6000):
        pos = rng.randrange(len(text))
        inputs.add(text[:pos] + rng.choice(edits) + text[pos + rng.randrange(2) :])
    check(parse_day, "string", {text: reference_parse_date(text) for text in inputs})


def test_detects_date_format(check):
    cases = {
        "2023-01-05": "dashed",
        "20230105": "compact",
        None: "missing",
        "": "unreadable",
    }
    check(date_form, "string", cases)


def test_days_between_ignores_dst_transitions(check):
    start_ts = lit("2024-03-09 12:00:00").cast("timestamp_ntz")
    cases = {
        datetime.datetime(2024, 3, 10, 12): 1.0,
        datetime.datetime(2024, 3, 9, 6): -0.25,
    }
    check(lambda ts: days_between(start_ts, ts), "timestamp_ntz", cases)


def test_epoch_micros_round_trip(check):
    timestamps = [
        datetime.datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.datetime(1969, 12, 31, 23, 59),
    ]
    cases = {ts: ts for ts in timestamps}
    check(lambda ts: from_epoch_micros(epoch_micros(ts)), "timestamp_ntz", cases)


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(frame, partitions):
    rng = random.Random(partitions)
    cents = [rng.randrange(-(10**4), 10**7) for _ in range(2000)]
    prices = frame([(c / 100,) for c in cents] + [(None,), (NAN,)], "price double")
    total = prices.repartition(partitions).agg(money_sum("price")).first()[0]
    assert total == float(Decimal(sum(cents)) / 100)


def test_money_sum_preserves_fractional_cents_and_defaults_to_zero(frame):
    prices = frame(
        [(1, 0.004), (1, 0.003), (2, None), (2, NAN)], "key int, price double"
    )
    assert_rows_equal(
        prices.groupBy("key").agg(money_sum("price")), [(1, 0.007), (2, 0.0)]
    )


def test_money_mean_returns_identical_doubles_for_equal_means(frame):
    totals = frame([(0.1, 1), (0.3, 3), (0.7, 7), (0.0, 0)], "total double, lines long")
    means = totals.select(money_mean(col("total"), col("lines"))).collect()
    assert [mean for (mean,) in means] == [0.1, 0.1, 0.1, 0.0]


def test_half_cents_round_away_from_zero(check):
    check(
        round_to_cents,
        "double",
        {1.005: 1.01, -1.005: -1.01, 0.7 + 0.105: 0.81, 2.344: 2.34},
    )


def test_money_cells_have_two_decimals_and_no_exponent_or_negative_zero(check):
    cases = {
        12345678.9: "12345678.90",
        -0.001: "0.00",
        -2.5: "-2.50",
        1e-9: "0.00",
        None: "",
    }
    check(money_cell, "double", cases)


def test_number_cells_omit_trailing_decimal_zeros(check):
    cases = {
        -12.0: "-12",
        -0.0: "0",
        0.00025: "0.00025",
        1.5e10: "15000000000",
        None: "",
    }
    check(number_cell, "double", cases)
