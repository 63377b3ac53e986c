"""Time-based splits of purchases into a history for features and a holdout for labels."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc_nulls_first,
    lit,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from tillcast.errors import ConfigurationError
from tillcast.functions.dates import MICROS_PER_DAY, epoch_micros
from tillcast.functions.money import money_sum

log = logging.getLogger(__name__)

HORIZON_DAYS = 60


@dataclass(frozen=True)
class Split:
    """A history up to and including ``cutoff``, followed by a holdout of ``horizon_days``.

    Times are ticks since the Unix epoch: days for date columns, microseconds for timestamps.
    ``anchor`` is the latest purchase time in the history, which precedes the cutoff if the shops
    were closed then. Both are None if there are no dated purchases; ``anchor`` is also None if the
    history is empty.
    """

    cutoff: int | None
    anchor: int | None
    horizon_days: int
    ticks_per_day: int
    undated_lines: int

    @property
    def tick(self) -> Column:
        """The purchase time of a line, in ticks."""
        return _date_to_ticks(self.ticks_per_day)

    @property
    def cutoff_day(self) -> Column:
        """The cutoff as a date."""
        epoch_day = None if self.cutoff is None else self.cutoff // self.ticks_per_day
        return date_from_unix_date(lit(epoch_day))

    @property
    def in_history(self) -> Column:
        """Whether a line was purchased at or before the cutoff; null if it is undated."""
        return self.tick <= self._after_cutoff(0)

    @property
    def in_holdout(self) -> Column:
        """Whether a line was purchased within the horizon after the cutoff."""
        return self.tick.between(
            self._after_cutoff(0) + 1, self._after_cutoff(self.horizon_days)
        )

    @property
    def in_recent_history(self) -> Column:
        """Whether a line was purchased within one horizon before the cutoff."""
        return self.tick.between(
            self._after_cutoff(-self.horizon_days) + 1, self._after_cutoff(0)
        )

    def _after_cutoff(self, days: int) -> Column:
        ticks = None if self.cutoff is None else self.cutoff + days * self.ticks_per_day
        return lit(ticks).cast("long")


def _date_to_ticks(ticks_per_day: int) -> Column:
    return unix_date("date") if ticks_per_day == 1 else epoch_micros(col("date"))


def find_splits(purchases: DataFrame, windows: list[tuple[int, int]]) -> list[Split]:
    """Return one split per (days from the cutoff to the latest purchase, horizon in days) pair.

    Cutoffs and anchors are collected as constants to avoid a join in the main pass. For a date
    column, one scan finds them all: the anchor of a cutoff n days back is among the last n + 1
    trading days. Lines without a valid date are counted and logged.
    """
    if any(not 0 < horizon <= days_back for days_back, horizon in windows):
        raise ConfigurationError(
            "A holdout must last at least a day and end by the latest date"
        )
    is_date_type = isinstance(purchases.schema["date"].dataType, DateType)
    ticks_per_day = 1 if is_date_type else MICROS_PER_DAY
    tick = _date_to_ticks(ticks_per_day)

    daily_counts = dict(
        purchases.groupBy(col("date").cast("date").alias("day"))
        .agg(F.max(tick).alias("closing"), count("*").alias("lines"))
        .select("closing", "lines")
        .orderBy(desc_nulls_first("closing"))
        .take(max(days_back for days_back, _ in windows) + 2)
    )
    undated_count = daily_counts.pop(None, 0)
    if undated_count:
        log.warning(
            "%d line(s) have no readable date and are on neither side of a cutoff",
            undated_count,
        )
    if not daily_counts:
        return [
            Split(None, None, horizon, ticks_per_day, undated_count)
            for _, horizon in windows
        ]

    cutoffs = [
        max(daily_counts) - days_back * ticks_per_day for days_back, _ in windows
    ]
    if is_date_type:
        anchors = [
            max((d for d in daily_counts if d <= cutoff), default=None)
            for cutoff in cutoffs
        ]
    else:
        anchors = purchases.select(
            [F.max(when(tick <= c, tick)) for c in cutoffs]
        ).first()
    return [
        Split(cutoff, anchor, horizon, ticks_per_day, undated_count)
        for cutoff, anchor, (_, horizon) in zip(cutoffs, anchors, windows, strict=True)
    ]


def latest_split(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> Split:
    """Return the split whose holdout ends at the latest purchase."""
    return find_rolling_splits(purchases, 1, horizon_days)[0]


def find_rolling_splits(
    purchases: DataFrame, num_splits: int, horizon_days: int = HORIZON_DAYS
) -> list[Split]:
    """Return ``num_splits`` splits with consecutive holdouts, most recent first."""
    steps = range(1, num_splits + 1)
    return find_splits(
        purchases, [(step * horizon_days, horizon_days) for step in steps]
    )


def get_scoring_split(train_split: Split) -> Split:
    """Advance the result of ``latest_split`` by one horizon so all dated lines are history."""
    if train_split.cutoff is None:
        return train_split
    holdout_end = (
        train_split.cutoff + train_split.horizon_days * train_split.ticks_per_day
    )
    return replace(train_split, cutoff=holdout_end, anchor=holdout_end)


def latest_date(purchases: DataFrame) -> Column:
    """Return the latest purchase date, including unknown customers, as a scalar subquery."""
    return purchases.agg(F.max("date")).scalar()


def aggregate_dated_lines(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``lines`` and ``spend`` of dated lines by ``keys``, one of which must be a period.

    Undated lines form separate groups, which are dropped after aggregation. Filtering first would
    push the predicate down to the scan and parse every date twice.
    """
    return (
        purchases.groupBy(*keys)
        .agg(count("date").alias("lines"), money_sum("price").alias("spend"))
        .filter(col("lines") > 0)
    )


def summarize_split(tagged_purchases: DataFrame, split: Split) -> DataFrame:
    """Summarize each ``side`` of a split: lines, spend, dates, and total and exclusive customers."""
    per_customer = tagged_purchases.groupBy("customer_id", "side").agg(
        count("*").alias("lines"),
        money_sum("price").alias("spend"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    side_count = count("*").over(Window.partitionBy("customer_id"))
    return (
        per_customer.withColumn("only_here", when(side_count == 1, col("customer_id")))
        .groupBy("side")
        .agg(
            split.cutoff_day.alias("cutoff"),
            F.sum("lines").alias("line_count"),
            money_sum("spend").alias("price_total"),
            count("customer_id").alias("customers"),
            count("only_here").alias("customers_only_here"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
