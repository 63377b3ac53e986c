"""Per-customer recency, frequency and monetary (RFM) features and their labels.

* ``recency`` is the customer's last purchase minus the latest purchase overall, in days. It is
  zero or negative, so that higher is better for all features.
* ``frequency`` counts lines, not orders or days.
* ``price_sum`` and ``price_mean`` ignore null prices. A price is the line total, so quantity is
  not used.

Each table is a single aggregation by customer. Spark applies partial aggregation before the
shuffle, so even an account with a third of all lines does not cause skew.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline_outer, lit, struct, when

from tillcast.errors import MissingColumnError
from tillcast.functions.dates import days_between
from tillcast.functions.money import money_mean, money_sum
from tillcast.operators.cleaning import filter_known_customers
from tillcast.operators.timeline import (
    HORIZON_DAYS,
    Split,
    latest_split,
    get_scoring_split,
)
from tillcast.session import materialize

FEATURES = ("recency", "frequency", "price_sum", "price_mean")


class Labels(NamedTuple):
    """Names of the label columns: holdout spend and the purchase flag."""

    spend: str
    flag: str

    @classmethod
    def for_horizon(cls, days: int) -> "Labels":
        """Return the label column names for a holdout of the given length."""
        return cls(f"spend_{days}_day", f"spend_{days}_flag")

    @classmethod
    def of(cls, features: DataFrame) -> "Labels":
        """Infer the label column names from a labelled feature table of any horizon."""
        for name in features.columns:
            if match := re.fullmatch(r"spend_(\d+)_day", name):
                return cls.for_horizon(int(match[1]))
        raise MissingColumnError(
            "The feature table has no label column like spend_60_day"
        )


class LineCounts(NamedTuple):
    """Columns holding the total and priced line counts of pre-aggregated rows."""

    lines: Column
    priced_lines: Column


def _labelled_aggregates(
    split: Split, labels: Labels, tally: LineCounts | None = None
) -> list[Column]:
    in_history = split.in_history
    in_holdout = split.in_holdout
    if tally is None:
        line_count = count_if(in_history)
        priced_count = F.count(when(in_history, col("price")))
    else:
        line_count, priced_count = (F.sum(when(in_history, count)) for count in tally)
    last_tick = F.max(when(in_history, split.tick))
    history_spend = money_sum("price", where=in_history)
    return [
        ((last_tick - lit(split.anchor)) / split.ticks_per_day).alias("recency"),
        line_count.alias("frequency"),
        history_spend.alias("price_sum"),
        money_mean(history_spend, priced_count).alias("price_mean"),
        money_sum("price", where=in_holdout).alias(labels.spend),
        (count_if(in_holdout) > 0).cast("int").alias(labels.flag),
    ]


def build_labelled_features(
    purchases: DataFrame,
    split: Split | None = None,
    extra_aggs: Sequence[Column] = (),
    tally: LineCounts | None = None,
) -> DataFrame:
    """Build history features and holdout labels for each customer with a purchase history.

    Any holdout line sets the flag, even a zero-priced one. ``split`` defaults to a holdout of the
    last 60 days. ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    split = split or latest_split(purchases)
    return (
        filter_known_customers(purchases)
        .groupBy("customer_id")
        .agg(
            *_labelled_aggregates(split, Labels.for_horizon(split.horizon_days), tally),
            *extra_aggs,
        )
        .filter(col("frequency") > 0)
    )


def build_features_per_split(
    purchases: DataFrame, splits: Sequence[Split], labels: Labels
) -> DataFrame:
    """Build labelled features for several splits, tagged with ``horizon_days`` and ``cutoff``.

    All splits are aggregated together and then exploded into rows, so the input is scanned and
    shuffled once regardless of the number of splits.
    """
    split_structs = [
        struct(
            lit(split.horizon_days).alias("horizon_days"),
            split.cutoff_day.alias("cutoff"),
            *_labelled_aggregates(split, labels),
        )
        for split in splits
    ]
    return (
        filter_known_customers(purchases)
        .groupBy("customer_id")
        .agg(array(*split_structs).alias("variants"))
        .select("customer_id", inline_outer("variants"))
        .filter(col("frequency") > 0)
    )


def build_feature_snapshots(
    purchases: DataFrame,
    splits: Sequence[Split],
    extra_aggs: Sequence[Column] = (),
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> list[DataFrame]:
    """Build a labelled feature table per split from one aggregation, persisted by ``store``."""
    snapshots = {
        f"_{index}": struct(
            *_labelled_aggregates(split, Labels.for_horizon(split.horizon_days))
        )
        for index, split in enumerate(splits)
    }
    aggregates = [snapshot.alias(name) for name, snapshot in snapshots.items()]
    wide_df = store(
        filter_known_customers(purchases)
        .groupBy("customer_id")
        .agg(*aggregates, *extra_aggs)
    )
    extra_cols = wide_df.columns[1 + len(splits) :]
    return [
        wide_df.select("customer_id", f"{name}.*", *extra_cols).filter(
            col("frequency") > 0
        )
        for name in snapshots
    ]


def recent_activity_aggregates(split: Split) -> list[Column]:
    """Return ``recent_spend`` and ``recent_flag`` aggregates for the horizon before the cutoff."""
    is_recent = split.in_recent_history
    return [
        money_sum("price", where=is_recent).alias("recent_spend"),
        (count_if(is_recent) > 0).cast("int").alias("recent_flag"),
    ]


def build_training_and_scoring_features(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Build labelled training features, and scoring features with recent activity, in one pass."""
    train_split = latest_split(purchases, horizon_days)
    scoring_split = get_scoring_split(train_split)
    labels = Labels.for_horizon(horizon_days)
    train_df, scoring_df = build_feature_snapshots(
        purchases,
        [train_split, scoring_split],
        recent_activity_aggregates(scoring_split),
    )
    return train_df.select("customer_id", *FEATURES, *labels), scoring_df.drop(*labels)


def find_holdout_buyers(purchases: DataFrame, split: Split) -> DataFrame:
    """Return known customers who bought in the holdout.

    Those for whom ``has_history`` is false are absent from the feature table.
    """
    labels = Labels.for_horizon(split.horizon_days)
    return (
        filter_known_customers(purchases)
        .groupBy("customer_id")
        .agg(*_labelled_aggregates(split, labels))
        .filter(col(labels.flag) == 1)
        .select("customer_id", *labels, (col("frequency") > 0).alias("has_history"))
    )


def summarize_customers(
    purchases: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate dated lines into per-customer summaries that can be merged incrementally.

    Unknown customers are kept as a single row, since their lines can also advance the latest date.
    Supports both streaming and batch DataFrames.
    """
    has_date = col("date").isNotNull()
    return (
        purchases.groupBy("customer_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("date").alias("frequency"),
            F.count(when(has_date, col("price"))).alias("priced_lines"),
            money_sum("price", where=has_date).alias("price_sum"),
            *extra_aggs,
        )
        .filter(col("frequency") > 0)
    )


def merge_summaries(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge two customer summaries without rereading the underlying lines."""
    return (
        existing_df.unionByName(new_df)
        .groupBy("customer_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("frequency").alias("frequency"),
            F.sum("priced_lines").alias("priced_lines"),
            money_sum("price_sum").alias("price_sum"),
        )
    )


def with_rfm(summary: DataFrame) -> DataFrame:
    """Return known customers with ``recency`` and ``price_mean`` as of the summary's last date."""
    as_of = summary.agg(F.max("last_date")).scalar()
    return filter_known_customers(summary).withColumns(
        {
            "recency": days_between(as_of, col("last_date")),
            "price_mean": money_mean(col("price_sum"), col("priced_lines")),
        }
    )


def build_current_features(purchases: DataFrame) -> DataFrame:
    """Build each known customer's scoring features as of the latest date, with no holdout."""
    summary = materialize(summarize_customers(purchases))
    return with_rfm(summary).select("customer_id", *FEATURES)
