"""Exact row numbers, running totals and quantiles without a single-partition sort.

A window over all customers, or over one large group, runs in a single task. These operators
range-partition the data instead, compute within each partition, and add an offset for the
preceding partitions. Range boundaries are sampled, so the partitioned data is checkpointed to keep
them consistent across downstream steps.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillcast.session import materialize

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Rows with a ``position`` from 1 to ``total``."""

    rows: DataFrame
    total: int


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def number_rows(df: DataFrame, *order_by: Column | str) -> NumberedRows:
    """Assign global row numbers by ``order_by``. Only interchangeable rows should tie."""
    partitioned_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_row": row_index_in_partition()}
        )
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    partition_ids = range(max(row_counts, default=0) + 1)
    offsets = list(
        accumulate((row_counts.get(index, 0) for index in partition_ids), initial=0)
    )
    offset = expr(f"array({', '.join(f'{n}L' for n in offsets)})")[col("_range")]
    numbered_df = partitioned_df.withColumn("position", offset + col("_row") + 1).drop(
        "_range", "_row"
    )
    return NumberedRows(numbered_df, offsets[-1])


def with_decile(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``decile`` (1 to 10), splitting the rows into equal-sized buckets by ``order_by``."""
    numbered_df, total = number_rows(df, *order_by)
    decile = expr(f"(position - 1) * 10 div {max(total, 1)} + 1").cast("int")
    return numbered_df.withColumn("decile", decile).drop("position")


def with_running_totals(
    df: DataFrame, group_col: str, order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running total) and ``<col>_total`` per group.

    ``order_col`` must be unique within a group. Groups may be of any size and may have a null key.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_range", spark_partition_id()
        )
        # Wrap the group key in a struct to make the join null-safe.
        .withColumn("_group", struct(group_col))
    )
    # These two windows process one row per range partition, regardless of group size.
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            "_group",
            "_range",
            *[
                zeroifnull(F.sum(c).over(preceding_window)).alias(f"{c}_so_far")
                for c in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ],
        )
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(local_window)
        for c in sum_cols
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumns(running_totals)
        .drop("_group", "_range")
    )


def compute_distribution(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute ``rows``, ``rows_so_far`` and ``rows_total`` per group and non-null value."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(count("*").alias("rows"))
    )
    return with_running_totals(counts, group_col, value_col, ["rows"])


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Return, per column, the smallest value whose empirical CDF reaches each probability."""

    def quantile(p: Fraction) -> Column:
        is_reached = (
            col("rows_so_far") * p.denominator >= col("rows_total") * p.numerator
        )
        return F.min(when(is_reached, col("value")))

    unpivoted_df = df.unpivot([], list(columns), "name", "value")
    quantiles_df = (
        compute_distribution(unpivoted_df, "name", "value")
        .groupBy("name")
        .agg(*map(quantile, probabilities))
    )
    defaults = {name: [None] * len(probabilities) for name in columns}
    return defaults | {name: quantiles for name, *quantiles in quantiles_df.collect()}


def median(value_col: str) -> Column:
    """Return an exact median aggregate over the output of ``compute_distribution``.

    For an even row count, the two middle values are averaged.
    """
    twice_running_count = col("rows_so_far") * 2
    total = col("rows_total")
    lower = F.min(when(twice_running_count >= total, col(value_col)))
    upper = F.min(when(twice_running_count > total, col(value_col)))
    return (lower + upper) / 2


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with their ``position``.

    Spark also applies limits of up to 1,000 rows before the shuffle, so each task shuffles only
    a few candidates even for a large group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def rank_by_count(df: DataFrame, label_col: str, count_col: str) -> DataFrame:
    """Count rows per non-null ``label_col`` value and rank the values, most frequent first."""
    counts = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(count("*").alias(count_col))
    )
    ranked_df = number_rows(counts, desc(count_col), label_col).rows
    return ranked_df.withColumn("position", col("position").cast("int"))
