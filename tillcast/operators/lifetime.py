"""Estimate customer lifetime value from transitions between recency states.

This is the Markov chain model of Pfeifer and Carraway, "Modeling Customer Relationships as Markov
Chains" (2000). Time is divided into equal periods, the last ending on the latest date. A customer's
state is the number of periods since their last purchase, capped at a last state that covers all
longer inactivity. From any state they either purchase and return to state 0, or advance one state.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillcast.frames import small_frame
from tillcast.functions.money import money_sum
from tillcast.operators.retention import aggregate_customer_periods
from tillcast.operators.timeline import HORIZON_DAYS

LAST_STATE = 5
DISCOUNT_PER_PERIOD = 0.98


def compute_state_transitions(
    purchases: DataFrame, period_days: int, last_state: int
) -> DataFrame:
    """Aggregate ``observations``, repeat purchases (``returns``) and their spend per state.

    No rows are generated for inactive periods. The interval between consecutive active periods
    determines how many times each state was visited.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(desc("periods_ago"))
    next_period = lead("periods_ago", default=0).over(customer_window)
    intervals = (
        aggregate_customer_periods(purchases, period_days)
        .select(
            (col("periods_ago") - next_period).alias("length"),
            lead("spend").over(customer_window).alias("next_spend"),
        )
        .filter(col("length") > 0)
    )
    state, length = col("state"), col("length")
    end_state = least(length - 1, lit(last_state))
    periods_in_state = when(state == last_state, length - last_state).otherwise(1)
    repurchase_spend = when(state == end_state, col("next_spend"))
    return (
        intervals.withColumn("state", explode(sequence(lit(0), end_state)))
        .groupBy(state)
        .agg(
            F.sum(periods_in_state).alias("observations"),
            count(repurchase_spend).alias("returns"),
            money_sum(repurchase_spend).alias("spend"),
        )
    )


def compute_discounted_lifetime_value(
    purchases: DataFrame,
    period_days: int = HORIZON_DAYS,
    discount: float = DISCOUNT_PER_PERIOD,
    last_state: int = LAST_STATE,
) -> DataFrame:
    """Compute the mean next-period spend and the discounted lifetime value for each state.

    Spark aggregates to one row per state, then the value equation is solved exactly on the driver.
    """
    num_states = last_state + 1
    observations = [0] * num_states
    mean_spend = np.zeros(num_states)
    transition_matrix = np.zeros((num_states, num_states))
    for row in compute_state_transitions(purchases, period_days, last_state).collect():
        observations[row.state] = row.observations
        mean_spend[row.state] = row.spend / row.observations
        transition_matrix[row.state, 0] += row.returns / row.observations
        transition_matrix[row.state, min(row.state + 1, last_state)] += (
            1 - row.returns / row.observations
        )
    lifetime_values = np.linalg.solve(
        np.eye(num_states) - discount * transition_matrix, mean_spend
    )
    return small_frame(
        purchases.sparkSession,
        zip(
            range(num_states),
            observations,
            mean_spend.tolist(),
            lifetime_values.tolist(),
        ),
        "state int, observations long, mean_spend double, lifetime_value double",
    )
