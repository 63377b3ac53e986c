"""Forecast daily revenue from a linear trend with day-of-week and month-of-year effects.

All groups use the same date range, so they share the matrix of the normal equations. Each forecast
is a fixed linear combination of 19 per-group sums, so one aggregation fits any number of groups.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_from_unix_date,
    from_json,
    lit,
    pmod,
    posexplode,
    unix_date,
    zeroifnull,
    zip_with,
)

from tillcast.operators.timeline import HORIZON_DAYS, aggregate_dated_lines
from tillcast.session import materialize

MIN_HISTORY_DAYS = 365

# January is the reference month; the weekday effects act as the intercept.
_WEEKDAYS, _MONTHS = range(7), range(2, 13)
_DAYS_PER_CHUNK = 10_000


def forecast_revenue(
    purchases: DataFrame, group_col: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the least-squares ``pred_revenue`` for each group and future ``forecast_date``.

    Days without purchases count as 0. The result is empty if the history spans less than a year.
    """
    daily = materialize(aggregate_dated_lines(purchases, group_col, "date"))
    epoch_day = unix_date("date")
    first_day, last_day = daily.agg(
        zeroifnull(F.min(epoch_day)), zeroifnull(F.max(epoch_day))
    ).first()
    num_days = last_day - first_day + 1
    if num_days < MIN_HISTORY_DAYS:
        empty_df = daily.select(group_col, "date", "spend").limit(0)
        return empty_df.toDF(group_col, "forecast_date", "pred_revenue")

    def build_design_matrix(start: int, stop: int) -> np.ndarray:
        epoch_days = np.arange(start, stop)[:, None]
        months = (
            epoch_days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12
            + 1
        )
        return np.hstack(
            [
                (epoch_days - last_day) / num_days,
                epoch_days % 7 == _WEEKDAYS,
                months == _MONTHS,
            ]
        )

    chunk_starts = range(first_day, last_day + 1, _DAYS_PER_CHUNK)
    chunks = (
        build_design_matrix(start, min(start + _DAYS_PER_CHUNK, last_day + 1))
        for start in chunk_starts
    )
    forecast_design = build_design_matrix(last_day + 1, last_day + 1 + horizon_days)
    weights = np.linalg.solve(
        sum(chunk.T @ chunk for chunk in chunks), forecast_design.T
    ).T

    regressors = [
        (epoch_day - last_day) / num_days,
        *((pmod(epoch_day, lit(7)) == weekday).cast("int") for weekday in _WEEKDAYS),
        *((F.month("date") == month).cast("int") for month in _MONTHS),
    ]
    sums = array(*(F.sum(col("spend") * regressor) for regressor in regressors))
    weights_col = from_json(lit(str(weights.tolist())), "array<array<double>>")
    products = zip_with("sums", "mix", lambda total, weight: total * weight)
    return (
        daily.groupBy(group_col)
        .agg(sums.alias("sums"))
        .select(group_col, "sums", posexplode(weights_col).alias("step", "mix"))
        .select(
            group_col,
            date_from_unix_date(col("step") + last_day + 1).alias("forecast_date"),
            aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("pred_revenue"),
        )
    )
