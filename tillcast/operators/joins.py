"""Equi-joins that handle data skew by salting hot keys.

Purchase data has inherent hot keys: the walk-in account, the null key, and the key 0 that
zero-filling creates on both sides of a join. Adaptive query execution splits partitions with large
*input*, but cannot detect that a key with m left and n right rows fans out to m * n *output* rows.

The rows of a hot key are therefore split into salt buckets (stripes) on each side, and each pair
of left and right buckets is joined in its own task. Every pair of rows still matches exactly once,
so the result equals that of a plain join. All other keys are joined without replication.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillcast.session import get_shuffle_partitions

JoinType = Literal["inner", "left", "left_anti"]

ROWS_PER_TASK = 100_000
SKEW_SAMPLE_FRACTION = 0.01

_LEFT_STRIPE = "_left_stripe"
_RIGHT_STRIPE = "_right_stripe"
_MATCHED = "_matched"


class HotKey(NamedTuple):
    """A skewed join key and its salt bucket counts. ``multiplies`` marks a many-to-many key."""

    value: Any
    left_stripes: int
    right_stripes: int
    multiplies: bool


def find_hot_keys(
    left: DataFrame, right: DataFrame, on: str, rows_per_task: int = ROWS_PER_TASK
) -> list[HotKey]:
    """Estimate which join keys would exceed ``rows_per_task`` rows in a single task.

    Reads only the key column and counts a small sample of it. The estimate affects how work is
    distributed, never which rows the join returns.
    """

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        keys = df.select(col(on).alias("key"), lit(is_left).alias("is_left"))
        return keys.sample(SKEW_SAMPLE_FRACTION, seed=int(is_left))

    def estimate_row_count(side_filter: Column) -> Column:
        # Discount the first occurrence, since even a unique key can appear in the sample.
        return greatest((count_if(side_filter) - 1) / SKEW_SAMPLE_FRACTION, lit(1.0))

    # Any key outside the top max_tasks accounts for under a quarter of an average task's load.
    max_tasks = 4 * get_shuffle_partitions(left.sparkSession)
    top_keys = (
        sample_keys(left, True)
        .unionByName(sample_keys(right.filter(col(on).isNotNull()), False))
        .groupBy("key")
        .agg(
            estimate_row_count(col("is_left")).alias("left_rows"),
            estimate_row_count(~col("is_left")).alias("right_rows"),
        )
        .withColumn("pairs", col("left_rows") * col("right_rows"))
        .filter(col("pairs") > rows_per_task)
        .orderBy(desc("pairs"))
        .take(max_tasks)
    )
    hot_keys = []
    for key, left_rows, right_rows, output_rows in top_keys:
        num_tasks = _next_power_of_two(min(output_rows / rows_per_task, max_tasks))
        # Equal-sized buckets on both sides minimize replication.
        left_buckets = min(
            _next_power_of_two(math.sqrt(num_tasks * left_rows / right_rows)), num_tasks
        )
        right_buckets = num_tasks // left_buckets if right_rows > 1 else 1
        hot_keys.append(
            HotKey(key, left_buckets, right_buckets, min(left_rows, right_rows) > 1)
        )
    return hot_keys


def _next_power_of_two(value: float) -> int:
    """Round up to a power of two. Fewer distinct bucket counts mean fewer lookups per row."""
    return 1 << (math.ceil(value) - 1).bit_length()


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: JoinType = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting hot keys to spread them across tasks."""
    return salted_join(
        left, right, on, find_hot_keys(left, right, on, rows_per_task), how
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: JoinType = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join like ``skew_safe_join``, but skip sampling ``dimension``, which has one row per key."""
    hot_keys = find_hot_keys(facts, dimension.limit(0), on, rows_per_task)
    return salted_join(facts, dimension, on, hot_keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_keys: Sequence[HotKey],
    how: JoinType = "inner",
) -> DataFrame:
    """Join two DataFrames, salting the given ``hot_keys``.

    An inner join is correct for any list of keys. Other join types rely on a guarantee from
    ``find_hot_keys``: a key with multiple right buckets exists on the right side.
    """
    if not hot_keys:
        return left.join(right, on, how)

    left_buckets = _salt_count(on, {key.value: key.left_stripes for key in hot_keys})
    right_buckets = _salt_count(on, {key.value: key.right_stripes for key in hot_keys})
    join_keys = [on, _LEFT_STRIPE, _RIGHT_STRIPE]
    keyed_right = right.filter(col(on).isNotNull())
    left = _salt_and_replicate(
        left, _LEFT_STRIPE, left_buckets, _RIGHT_STRIPE, right_buckets
    )
    right = _salt_and_replicate(
        keyed_right, _RIGHT_STRIPE, right_buckets, _LEFT_STRIPE, left_buckets
    )
    if any(key.multiplies for key in hot_keys):
        # An explicit partition count stops AQE from coalescing partitions whose input looks small.
        num_partitions = get_shuffle_partitions(left.sparkSession)
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
    joined = left.join(right.withColumn(_MATCHED, lit(True)), join_keys, how)

    # Drop replicas that hit an empty right bucket, since the row has matches in other buckets.
    if how == "left":
        joined = joined.filter(col(_MATCHED).isNotNull() | (right_buckets == 1))
    elif how == "left_anti":
        joined = joined.filter(right_buckets == 1)
    return joined.drop(_LEFT_STRIPE, _RIGHT_STRIPE, _MATCHED)


def _salt_and_replicate(
    df: DataFrame,
    salt_col: str,
    num_buckets: Column,
    other_salt_col: str,
    other_num_buckets: Column,
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every bucket on the other side."""
    # Hashing the partition ID spreads duplicate rows. Unlike a random salt, it is stable across
    # task retries.
    salt = pmod(xxhash64("*", spark_partition_id()), num_buckets).cast("int")
    other_salts = explode(sequence(lit(0), other_num_buckets - 1))
    return df.withColumn(salt_col, salt).withColumn(other_salt_col, other_salts)


def _salt_count(on: str, buckets_by_key: Mapping[Any, int]) -> Column:
    key, keys_by_count = col(on), defaultdict(list)
    for value, count in buckets_by_key.items():
        if value is not None and count > 1:
            keys_by_count[count].append(value)
    counts = [when(key.isin(values), count) for count, values in keys_by_count.items()]
    return coalesce(
        *counts, when(key.isNull(), buckets_by_key.get(None, 1)).otherwise(1)
    )
