"""Prediction intervals for spend, calibrated on holdout data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
)

from tillcast.errors import NoHistoryError
from tillcast.operators.rfm import Labels

COVERAGE = 0.8
# The upper quantile of each prediction band. Top customers are few and have the most stable spend,
# so they get separate, narrower bands.
BAND_UPPER_QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.96, 0.99)
MIN_BAND_CUSTOMERS = 50
# Approximate quantiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Lower bound on the spend ratio's denominator, as a fraction of the mean absolute prediction.
MIN_SCALE = 0.1


def with_prediction_interval(
    forecast_df: DataFrame, holdout_df: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Add ``spend_low`` and ``spend_high``, a prediction interval with the target ``coverage``.

    Both DataFrames need ``pred_spend``; ``holdout_df`` also needs labels not seen in training.
    Holdout customers are banded by prediction, and each band gives the central ``coverage``
    interval of the actual-to-predicted spend ratio. These ratios are scaled by each customer's
    forecast, and the interval is widened to include the forecast itself. Coverage exceeds the
    target in bands where most customers spend nothing.
    """
    num_customers, mean_abs_prediction, upper_bounds = holdout_df.agg(
        count("*"),
        avg(F.abs("pred_spend")),
        percentile_approx(
            "pred_spend", list(BAND_UPPER_QUANTILES), PERCENTILE_ACCURACY
        ),
    ).first()
    if not num_customers:
        raise NoHistoryError(
            "Too few customers have a history to hold some of them out"
        )
    boundaries = {
        bound
        for bound, quantile in zip(upper_bounds, BAND_UPPER_QUANTILES)
        if num_customers * (1 - quantile) >= MIN_BAND_CUSTOMERS
    }
    prediction = col("pred_spend")
    band = sum(
        ((prediction > boundary).cast("int") for boundary in sorted(boundaries)), lit(0)
    )
    scale = greatest(prediction, lit(MIN_SCALE * mean_abs_prediction or 1.0))

    tail_prob = (1 - coverage) / 2
    spend_ratio = col(Labels.of(holdout_df).spend) / scale
    ratio_quantiles = percentile_approx(
        spend_ratio, [tail_prob, 1 - tail_prob], PERCENTILE_ACCURACY
    )
    band_intervals = sorted(
        holdout_df.withColumn("band", band)
        .groupBy("band")
        .agg(ratio_quantiles)
        .collect()
    )

    def get_interval_bound(bound_index: int) -> Column:
        # Each boundary is an observed holdout prediction, so only the top band can be empty.
        band_index = least(band, lit(len(band_intervals) - 1))
        return (
            lit([ratios[bound_index] for _, ratios in band_intervals])[band_index]
            * scale
        )

    return forecast_df.withColumns(
        {
            "spend_low": least(get_interval_bound(0), prediction),
            "spend_high": greatest(get_interval_bound(1), prediction),
        }
    )
