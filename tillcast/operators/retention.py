"""Customer retention metrics: cohorts, gaps between purchases, and repurchase rates.

Lines are first aggregated to one row per customer and day or month. Per-customer windows are then
bounded by the date range, even for a skewed account with a third of all lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    exp,
    expr,
    first,
    floor,
    inline,
    lag,
    lead,
    lit,
    log1p,
    median,
    struct,
    trunc,
    when,
    year,
)

from tillcast.functions.money import money_mean, money_sum
from tillcast.operators.cleaning import filter_known_customers
from tillcast.operators.rfm import Labels
from tillcast.operators.timeline import HORIZON_DAYS, aggregate_dated_lines, latest_date

RECENCY_BAND_DAYS = 30


def aggregate_customer_days(purchases: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``spend`` per known customer and purchase ``date``."""
    return aggregate_dated_lines(
        filter_known_customers(purchases), "customer_id", "date"
    )


def aggregate_customer_months(purchases: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``spend`` per known customer and ``month``.

    ``cohort_month`` is the month of the customer's first purchase.
    """
    month = trunc("date", "month").alias("month")
    monthly_df = aggregate_dated_lines(
        filter_known_customers(purchases), "customer_id", month
    )
    return monthly_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )


def aggregate_customer_periods(purchases: DataFrame, period_days: int) -> DataFrame:
    """Aggregate ``lines`` and ``spend`` per known customer and ``periods_ago``.

    Period 0 ends on the latest date.
    """
    periods_ago = floor(datediff(latest_date(purchases), "date") / period_days)
    by_period = filter_known_customers(purchases).withColumn("periods_ago", periods_ago)
    return aggregate_dated_lines(by_period, "customer_id", "periods_ago")


def compute_revenue_bridge(
    purchases: DataFrame, period_days: int = HORIZON_DAYS
) -> DataFrame:
    """Break down the period-over-period change in revenue from known customers.

    A customer's ``movement`` is 'new' in their first period, 'lapsed' in the period after they
    stop buying, 'returned' after a gap, and otherwise 'grown', 'shrunk' or 'steady' depending on
    spend. A period's rows sum to its total ``revenue`` and ``previous_revenue``.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(desc("periods_ago"))
    period = col("periods_ago")
    spend = col("spend")
    prev_period = lag(period).over(customer_window)
    prev_spend = lag(spend).over(customer_window)
    active_prev_period = prev_period == period + 1
    active_next_period = lead(period, default=-1).over(customer_window) == period - 1
    movement = (
        when(prev_period.isNull(), "new")
        .when(~active_prev_period, "returned")
        .when(spend > prev_spend, "grown")
        .when(spend < prev_spend, "shrunk")
        .otherwise("steady")
    )

    def build_entry(*values: Column) -> Column:
        names = ("periods_ago", "movement", "previous_revenue", "revenue")
        return struct(
            *[value.alias(name) for name, value in zip(names, values, strict=True)]
        )

    entries = array(
        build_entry(period, movement, when(active_prev_period, prev_spend), spend),
        when(
            ~active_next_period, build_entry(period - 1, lit("lapsed"), spend, lit(0.0))
        ),
    )
    period_end = date_sub(latest_date(purchases), (period * period_days).cast("int"))
    return (
        aggregate_customer_periods(purchases, period_days)
        .select(entries.alias("entries"))
        .select(inline("entries"))
        .filter(period.isNotNull())
        .groupBy(period, "movement")
        .agg(
            count("*").alias("customers"),
            money_sum("previous_revenue").alias("previous_revenue"),
            money_sum("revenue").alias("revenue"),
        )
        .select(period_end.alias("period_end"), "*")
        .drop("periods_ago")
    )


def compute_cohort_value(purchases: DataFrame) -> DataFrame:
    """Compute retention and cumulative value by first-purchase month and months elapsed."""

    def month_number(name: str) -> Column:
        return year(name) * 12 + F.month(name)

    month_index = (month_number("month") - month_number("cohort_month")).alias(
        "month_index"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_index")
    cohort_size = first("active_customers").over(cohort_window)
    return (
        aggregate_customer_months(purchases)
        .groupBy("cohort_month", month_index)
        .agg(count("*").alias("active_customers"), money_sum("spend").alias("revenue"))
        .select(
            "cohort_month",
            "month_index",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
            (F.sum("revenue").over(cohort_window) / cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def compute_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Summarize the gaps between purchase days for each repeat customer.

    A customer is ``overdue`` if they have been inactive for longer than their longest gap.
    """
    previous_day = lag("date").over(Window.partitionBy("customer_id").orderBy("date"))
    return (
        aggregate_customer_days(purchases)
        .withColumn("gap", datediff("date", previous_day))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("date").alias("last_day"),
        )
        .filter(col("purchase_days") > 1)
        .withColumn("days_silent", datediff(latest_date(purchases), "last_day"))
        .withColumn("overdue", col("days_silent") > col("max_gap"))
        .drop("last_day")
    )


def compute_second_purchase_curve(purchases: DataFrame) -> DataFrame:
    """Estimate the share of customers who buy again within ``days`` of their first purchase.

    Recent customers have had little time to return, so treating them as churned would flatten the
    curve. The Kaplan-Meier (1958) estimator right-censors them at the latest date instead.
    ``waiting`` is the number at risk: customers still observed who had not returned earlier.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("date")
    observation_end = coalesce("second_day", latest_date(purchases))
    duration_counts = (
        aggregate_customer_days(purchases)
        .select(
            "date",
            lag("date").over(customer_window).isNull().alias("is_first"),
            lead("date").over(customer_window).alias("second_day"),
        )
        .filter("is_first")
        .withColumn("days", datediff(observation_end, "date"))
        .groupBy("days")
        .agg(count("*").alias("customers"), count("second_day").alias("returned"))
    )
    # These unpartitioned windows process one row per duration, so the date range bounds their size.
    at_risk = F.sum("customers").over(Window.orderBy(desc("days")))
    log_survival = F.sum(log1p(-col("returned") / col("waiting")))
    share_returned = 1 - exp(log_survival.over(Window.orderBy("days")))
    return (
        duration_counts.select("days", at_risk.alias("waiting"), "returned")
        .filter(col("returned") > 0)
        .withColumn(
            "share_returned",
            when(col("returned") < col("waiting"), share_returned).otherwise(1.0),
        )
    )


def compute_repurchase_rates(features: DataFrame) -> DataFrame:
    """Compute holdout repurchase rates by 30-day recency band and power-of-two frequency band."""
    labels = Labels.of(features)
    recency_band = floor(-col("recency") / RECENCY_BAND_DAYS).cast("int")
    frequency_band = expr("shiftleft(1L, length(bin(frequency)) - 1)")
    return features.groupBy(
        recency_band.alias("recency_band"), frequency_band.alias("frequency_band")
    ).agg(
        count("*").alias("customers"),
        F.sum(labels.flag).alias("buyers"),
        avg(labels.flag).alias("repurchase_rate"),
        money_mean(money_sum(labels.spend), count("*")).alias("mean_spend"),
    )
