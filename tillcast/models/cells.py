"""Aggregate customers with identical binned features to reduce the number of training rows.

Trees split only at bin boundaries, so customers who share all four bins (a *cell*) always reach
the same leaf. Under squared error, replacing them with one row holding their mean label, weighted
by customer count, preserves every split gain and leaf value.
"""

import math
import sys
from collections.abc import Iterable

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from tillcast.functions.money import money_mean, money_sum
from tillcast.operators.rfm import FEATURES

WEIGHT_COL = "_customers"
MIN_SAMPLE_SIZE = 10_000


def aggregate_into_cells(
    features: DataFrame, num_customers: int, label_cols: Iterable[str], max_bins: int
) -> DataFrame:
    """Return one row per non-empty cell with its feature levels, mean labels and ``WEIGHT_COL``.

    Each value is quantised to the nearest level, the representative value of its bin. Trees split
    midway between two levels, on the bin boundary, so raw and quantised features take the same path.

    As with MLlib's own binning, levels come from a sample of about ``max_bins`` squared customers,
    here selected by a hash of ``customer_id``. The aggregation itself includes every customer.
    ``num_customers`` is the row count of ``features``.
    """
    stride = max(num_customers // max(max_bins**2, MIN_SAMPLE_SIZE), 1)
    is_sampled = pmod(xxhash64("customer_id", lit("levels")), stride) == 0
    sample = features.filter(is_sampled).select(*FEATURES).toArrow()
    levels = {
        name: _quantile_levels(sample[name].to_numpy().astype(float), max_bins)
        for name in FEATURES
    }
    binned = Bucketizer(
        splitsArray=[_bin_lower_bounds(values) for values in levels.values()],
        inputCols=list(levels),
        outputCols=[f"_{name}_bin" for name in levels],
    ).transform(features)
    # Pass infinite values through unchanged so that training rejects them.
    quantised_cols = [
        when(
            F.abs(name) < sys.float_info.max,
            lit(values)[col(f"_{name}_bin").cast("int")],
        )
        .otherwise(col(name))
        .alias(name)
        for name, values in levels.items()
    ]
    label_means = [
        money_mean(money_sum(label), count("*")).alias(label) for label in label_cols
    ]
    return binned.groupBy(*quantised_cols).agg(
        *label_means, count("*").alias(WEIGHT_COL)
    )


def _quantile_levels(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return up to ``max_bins`` ascending sample values that give roughly equal-frequency bins."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    if len(values) > max_bins:
        bin_indices = np.arange(max_bins)
        quantile_indices = np.searchsorted(
            counts.cumsum(), (bin_indices + 0.5) * counts.sum() / max_bins
        )
        # A value spanning several quantiles gets one bin; the rest go to neighbouring values.
        offsets = np.maximum.accumulate(quantile_indices - bin_indices).clip(
            max=len(values) - max_bins
        )
        values = values[bin_indices + offsets]
    # Collapse adjacent doubles, which have no representable midpoint.
    return values[np.r_[True, np.nextafter(values[:-1], np.inf) < values[1:]]]


def _bin_lower_bounds(levels: np.ndarray) -> list[float]:
    """Return Bucketizer splits. Boundary values go to the lower bin, since trees send them left."""
    midpoints = (levels[:-1] + levels[1:]) / 2
    # A separate bin for infinity ensures a constant feature has the two bins Bucketizer requires.
    return [
        -math.inf,
        *np.nextafter(midpoints, np.inf).tolist(),
        sys.float_info.max,
        math.inf,
    ]
