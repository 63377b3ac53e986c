"""Revenue, line count and buyer metrics over time, for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    when,
)

from tillcast.functions.money import money_sum
from tillcast.operators.timeline import HORIZON_DAYS, aggregate_dated_lines
from tillcast.session import get_shuffle_partitions

LATE_AFTER_DAYS = 7
# The bit each dimension sets in the ``rolled_up`` grouping ID when it is aggregated over.
CUBE_DIMENSIONS = {"month_start": 4, "country": 2, "product_category": 1}

_GRAND_TOTAL_GROUPING_ID = sum(CUBE_DIMENSIONS.values())


def build_revenue_cube(purchases: DataFrame) -> DataFrame:
    """Build a cube of lines, exact distinct customers and revenue by month, country and category.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null dimension values.

    Spark's ``cube`` would shuffle each customer's cells once per grouping set for the distinct
    count. Instead, cells are partitioned by customer, giving at most one row per customer and cell,
    and one cell is flagged per customer and group. The flags are additive like line counts, so
    only totals across customers are exploded into the eight grouping sets.
    """
    grouping_id = col("rolled_up")
    grouping_ids = explode(sequence(lit(0), lit(_GRAND_TOTAL_GROUPING_ID)))
    group_cols = [
        when(grouping_id.bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in CUBE_DIMENSIONS.items()
    ]
    by_month = purchases.withColumn("month_start", trunc("date", "month"))
    is_known = col("customer_id").isNotNull()
    buyer_counts = [
        count_if(is_known & col(f"first_in_{k}"))
        for k in range(_GRAND_TOTAL_GROUPING_ID + 1)
    ]
    return (
        _mark_first_cells(
            aggregate_dated_lines(by_month, *CUBE_DIMENSIONS, "customer_id")
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.sum("lines").alias("lines"),
            array(*buyer_counts).alias("buyers"),
            money_sum("spend").alias("spend"),
        )
        .withColumn("rolled_up", grouping_ids)
        .groupBy(grouping_id, *group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(col("buyers")[grouping_id]).alias("customers"),
            money_sum("spend").alias("revenue"),
        )
    )


def _mark_first_cells(cells: DataFrame) -> DataFrame:
    """Add ``first_in_<k>``, which is true for one cell per customer and group in grouping set k.

    A cell starts a new group if its grouping columns differ from the previous row's. Three sort
    orders cover every dimension and every pair of dimensions once as a sort prefix.
    """
    dimensions = list(CUBE_DIMENSIONS)
    customer_window = Window.partitionBy("customer_id")
    # Pin the partition count: AQE would coalesce by compressed size until the sorts exceed memory.
    marked_df = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "customer_id"
    )
    marked_df = marked_df.withColumn("first_in_0", lit(True))
    for primary, secondary in zip(
        dimensions, [*dimensions[1:], dimensions[0]], strict=True
    ):
        ordered_window = customer_window.orderBy(primary, secondary)
        primary_id = _GRAND_TOTAL_GROUPING_ID - CUBE_DIMENSIONS[primary]
        pair_id = primary_id - CUBE_DIMENSIONS[secondary]
        is_group_start, flags = lit(False), {}
        for name, grouping_id in (
            ("customer_id", _GRAND_TOTAL_GROUPING_ID),
            (primary, primary_id),
            (secondary, pair_id),
        ):
            is_group_start |= ~lag(name).over(ordered_window).eqNullSafe(col(name))
            flags[f"first_in_{grouping_id}"] = is_group_start
        marked_df = marked_df.withColumns(flags)
    return marked_df


def compute_trailing_activity(
    purchases: DataFrame, window_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute lines, revenue, buyers and new buyers over each trading day's trailing window.

    Distinct buyer counts are exact without exploding lines into every window. Each purchase day
    represents its customer until their next purchase or until it leaves the window, so a window
    counts each customer once. Days are aggregated by that span, and only the totals are exploded.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("date")
    is_known = col("customer_id").isNotNull()
    days_to_next = datediff(lead("date").over(customer_window), "date")
    per_day_and_span = (
        aggregate_dated_lines(purchases, "customer_id", "date")
        .withColumns(
            {
                "span": least(days_to_next, lit(window_days)),
                "is_first": lag("date").over(customer_window).isNull(),
            }
        )
        .groupBy("date", "span")
        .agg(
            F.sum("lines").alias("lines"),
            money_sum("spend").alias("spend"),
            count_if(is_known).alias("buyers"),
            count_if(is_known & col("is_first")).alias("newcomers"),
        )
    )
    age = col("age")
    return (
        per_day_and_span.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("date", age).alias("end_date"))
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum("spend").alias("revenue"),
            F.sum(when(age < col("span"), col("buyers"))).alias("active_customers"),
            F.sum("newcomers").alias("new_customers"),
            bool_or(age == 0).alias("is_trading_day"),
        )
        .filter("is_trading_day")
        .drop("is_trading_day")
    )


def compute_daily_revenue(
    feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Aggregate lines and revenue per purchase day and country, counting late arrivals separately.

    Lateness depends only on a row's event and arrival times, so streaming and batch results match.
    """
    deadline = col("purchased_at") + make_dt_interval(lit(late_after_days))
    is_late = col("arrived_at") > deadline
    return (
        feed.filter(col("purchased_at").isNotNull())
        .groupBy(col("purchased_at").cast("date").alias("purchase_day"), "country")
        .agg(
            count_if(~is_late).alias("line_count"),
            money_sum("price", where=~is_late).alias("revenue"),
            count_if(is_late).alias("late_lines"),
            money_sum("price", where=is_late).alias("late_revenue"),
        )
    )
