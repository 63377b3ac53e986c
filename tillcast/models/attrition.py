"""Customer attrition: the BG/NBD model of Fader, Hardie and Lee (2005).

An active customer purchases according to a Poisson process and churns permanently with a fixed
probability after each repeat purchase. Across customers, purchase rates follow a gamma
distribution and churn probabilities follow a beta distribution.
"""

from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    datediff,
    exp,
    from_json,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    sqrt,
    when,
)

from tillcast.functions.money import money_sum
from tillcast.operators.cleaning import filter_known_customers
from tillcast.operators.timeline import aggregate_dated_lines
from tillcast.session import materialize

HORIZON_DAYS = 365
MAX_ITERATIONS = 60
# Stop fitting when a step improves the mean log-likelihood by less than this.
CONVERGENCE_TOLERANCE = 1e-6

# Parameters are optimised in log space and clipped to plus or minus this bound.
_LOG_PARAM_BOUND = 14
_FINITE_DIFFERENCE_STEP = 1e-3
_DAMPING_FACTORS = np.logspace(-7, 1, 17)
_MAX_STEP_SIZE = 3


class AttritionParams(NamedTuple):
    """BG/NBD parameters: gamma shape ``r`` and rate ``alpha``, beta shapes ``a`` and ``b``."""

    r: float
    alpha: float
    a: float
    b: float


def build_purchase_histories(purchases: DataFrame) -> DataFrame:
    """Return ``repeat_days``, ``last_age``, ``age`` and ``day_spend`` for each known customer.

    ``last_age`` is the number of days from the customer's first purchase to their last. ``age`` is
    the number of days from their first purchase to the latest date in the dataset.
    """
    summary = materialize(
        aggregate_dated_lines(purchases, "customer_id", "date")
        .groupBy("customer_id")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            money_sum("spend").alias("spend"),
        )
    )
    return filter_known_customers(summary).select(
        "customer_id",
        (col("days") - 1).alias("repeat_days"),
        datediff("last", "first").alias("last_age"),
        datediff(summary.agg(F.max("last")).scalar(), "first").alias("age"),
        (col("spend") / col("days")).alias("day_spend"),
    )


def fit_attrition(histories: DataFrame) -> AttritionParams:
    """Estimate the maximum-likelihood parameters using a damped Newton method.

    Each pass over the distinct histories evaluates a batch of candidates. After a coarse grid
    search, passes alternate between finite-difference estimates of the gradient and Hessian, and
    the Newton steps for all damping factors.
    """
    history_counts = materialize(
        histories.groupBy("repeat_days", "last_age", "age").count()
    )
    # Safe to collect: one row per purchase-day count, which is bounded by the date range.
    repeat_counts = history_counts.groupBy("repeat_days").agg(F.sum("count")).collect()
    if not repeat_counts:
        return AttritionParams(1.0, 1.0, 1.0, 1.0)

    def select_best(points: np.ndarray) -> tuple[np.ndarray, float]:
        log_likelihoods = _mean_log_likelihoods(history_counts, repeat_counts, points)
        return points[log_likelihoods.argmax()], log_likelihoods.max()

    point, log_likelihood = select_best(
        np.log(list(product((0.3, 2), (3, 30, 300), (0.3, 2), (2, 20))))
    )
    axes = np.eye(4)
    pairs = list(combinations(range(4), 2))
    directions = (
        np.vstack([axes, [axes[i] + axes[j] for i, j in pairs]])
        * _FINITE_DIFFERENCE_STEP
    )
    for _ in range(MAX_ITERATIONS):
        perturbed_points = np.vstack([point + directions, point - directions])
        forward, backward = _mean_log_likelihoods(
            history_counts, repeat_counts, perturbed_points
        ).reshape(2, -1)
        gradient = (forward - backward)[:4] / (2 * _FINITE_DIFFERENCE_STEP)
        curvatures = (
            forward + backward - 2 * log_likelihood
        ) / _FINITE_DIFFERENCE_STEP**2
        hessian = np.diag(curvatures[:4])
        for (i, j), curvature in zip(pairs, curvatures[4:]):
            hessian[i, j] = hessian[j, i] = (
                curvature - curvatures[i] - curvatures[j]
            ) / 2
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        eigenbasis_steps = (
            gradient @ eigenvectors / (abs(eigenvalues) + _DAMPING_FACTORS[:, None])
        )
        steps = (
            np.clip(eigenbasis_steps, -_MAX_STEP_SIZE, _MAX_STEP_SIZE) @ eigenvectors.T
        )
        next_point, next_log_likelihood = select_best(
            np.clip(point + steps, -_LOG_PARAM_BOUND, _LOG_PARAM_BOUND)
        )
        if next_log_likelihood - log_likelihood < CONVERGENCE_TOLERANCE:
            break
        point = next_point
        log_likelihood = next_log_likelihood
    return AttritionParams(*np.exp(point).tolist())


def with_attrition_predictions(
    histories: DataFrame, params: AttritionParams, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the parameters, ``p_alive``, and the forecast ``expected_days`` and ``expected_value``."""
    with_params = histories.withColumns(
        {name: lit(v) for name, v in params._asdict().items()}
    )
    return (
        with_params.withColumn("p_alive", exp(-_log1p_churn_odds()))
        .withColumn(
            "expected_days",
            col("p_alive") * _expected_purchase_days_if_active(horizon_days),
        )
        .withColumn("expected_value", col("expected_days") * col("day_spend"))
    )


def _log1p_churn_odds() -> Column:
    r, alpha, a, b, repeats = map(col, (*AttritionParams._fields, "repeat_days"))
    inactivity_term = log1p((col("age") - col("last_age")) / (alpha + col("last_age")))
    log_odds = (
        log(a / (b + greatest(repeats - 1, lit(0)))) + (r + repeats) * inactivity_term
    )
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return when(repeats > 0, softplus).otherwise(0.0)


def _mean_log_likelihoods(
    history_counts: DataFrame, repeat_counts: list, points: np.ndarray
) -> np.ndarray:
    """Return the mean log-likelihood for each log-parameter vector in ``points``.

    Spark sums the age-dependent terms; the rest are computed on the driver from ``repeat_counts``.
    """
    candidates = np.exp(points).tolist()
    candidates_col = from_json(lit(str(candidates)), "array<array<double>>")
    param_cols = {
        name: col("col")[index] for index, name in enumerate(AttritionParams._fields)
    }
    r = col("r")
    alpha = col("alpha")
    age = col("age")
    active_term = -r * log1p(age / alpha) - col("repeat_days") * log(alpha + age)
    age_terms = dict(
        history_counts.select("*", posexplode(candidates_col))
        .withColumns(param_cols)
        .groupBy("pos")
        .agg(F.sum(col("count") * (active_term + _log1p_churn_odds())))
        .collect()
    )
    repeats, customer_counts = np.array(repeat_counts).T
    k = np.arange(repeats.max())
    repeat_terms = [
        np.append(0, np.cumsum(np.log((r + k) * (b + k) / (a + b + k))))[repeats]
        @ customer_counts
        for r, _, a, b in candidates
    ]
    return (
        np.array([age_terms[index] for index in range(len(points))]) + repeat_terms
    ) / customer_counts.sum()


def _expected_purchase_days_if_active(horizon_days: int) -> Column:
    """Return the expected number of purchase days within the horizon for an active customer.

    Sums, over n, the probability of n purchase opportunities times the expected number that occur
    before churn. All terms are positive, so this is numerically stable where the usual
    hypergeometric form is not.
    """
    a, repeats = col("a"), col("repeat_days")
    shape = col("r") + repeats
    posterior_b = col("b") + repeats
    scale = horizon_days / (col("alpha") + col("age"))
    log_ratio = -log1p(1 / scale)
    # Terms beyond the mean plus ten standard deviations and a geometric tail margin are negligible.
    max_opportunities = (
        shape * scale + 10 * sqrt(shape * scale * (1 + scale)) - 25 / log_ratio
    )

    def pack_state(
        log_prob: Column,
        survival_prob: Column,
        expected_purchases: Column,
        total: Column,
    ) -> Column:
        return array(log_prob, survival_prob, expected_purchases, total)

    def update_state(acc: Column, n: Column) -> Column:
        log_prob, survival_prob, expected_purchases, total = (
            acc[index] for index in range(4)
        )
        return pack_state(
            log_prob + log((shape + n) / (n + 1)) + log_ratio,
            survival_prob * (posterior_b + n) / (a + posterior_b + n),
            expected_purchases + survival_prob,
            total + exp(log_prob) * expected_purchases,
        )

    return aggregate(
        sequence(lit(0), ceil(max_opportunities) + 1),
        pack_state(-shape * log1p(scale), lit(1.0), lit(0.0), lit(0.0)),
        update_state,
    )[3]
