"""Metrics that compare predictions with actual customer behaviour.

The functions are model-agnostic: they take labelled features with prediction columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    var_pop,
    when,
)

from tillcast.frames import union_all
from tillcast.functions.money import money_sum
from tillcast.models.boosting import BUY_THRESHOLD
from tillcast.operators.ranking import with_decile
from tillcast.operators.rfm import (
    Labels,
    build_labelled_features,
    recent_activity_aggregates,
)
from tillcast.operators.segments import with_cumulative_share
from tillcast.operators.timeline import Split

CALIBRATION_BINS = 10


def predicts_purchase(probability_col: str = "pred_prob") -> Column:
    """Return 1 if the purchase probability exceeds ``BUY_THRESHOLD``, else 0."""
    return (col(probability_col) > BUY_THRESHOLD).cast("int")


def mean_squared_error(prediction_col: str, label_col: str) -> Column:
    """Return an aggregate for the mean squared error between two columns."""
    return avg((col(prediction_col) - col(label_col)) ** 2)


def variance(label_col: str) -> Column:
    """Return an aggregate for the population variance, exactly 0 for a constant column."""
    return when(F.min(label_col) == F.max(label_col), 0.0).otherwise(var_pop(label_col))


def r_squared(prediction_col: str, label_col: str) -> Column:
    """Return an aggregate for R-squared, which is null if the label has zero variance."""
    return 1 - try_divide(
        mean_squared_error(prediction_col, label_col), variance(label_col)
    )


def accuracy(probability_col: str, flag_col: str) -> Column:
    """Return an aggregate for the fraction of purchase flags predicted correctly."""
    return avg((predicts_purchase(probability_col) == col(flag_col)).cast("int"))


def bounded_mean(col_name: str) -> Column:
    """Return an aggregate for the mean, clamped to [min, max] to guard against rounding error."""
    return greatest(F.min(col_name), least(avg(col_name), F.max(col_name)))


def compute_model_metrics(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute MSE, R-squared and accuracy of ``pred_spend`` and ``pred_prob``, overall or by group.

    The flag's MSE and R-squared use the unclamped ``pred_flag`` column if it is present.
    """
    spend_col, flag_col = Labels.of(scored)
    flag_prediction_col = "pred_flag" if "pred_flag" in scored.columns else "pred_prob"
    r2_spend = r_squared("pred_spend", spend_col)
    r2_flag = r_squared(flag_prediction_col, flag_col)
    return scored.groupBy(*group_cols).agg(
        count("*").alias("customers"),
        count_if(col(flag_col) == 1).alias("buyers"),
        variance(spend_col).alias("spend_variance"),
        variance(flag_col).alias("flag_variance"),
        mean_squared_error("pred_spend", spend_col).alias("spend_mse"),
        mean_squared_error(flag_prediction_col, flag_col).alias("flag_mse"),
        r2_spend.alias("r2_spend"),
        r2_flag.alias("r2_flag"),
        ((r2_spend + r2_flag) / 2).alias("r2_mean"),
        accuracy("pred_prob", flag_col).alias("accuracy"),
    )


def baseline_scores(purchases: DataFrame, split: Split) -> DataFrame:
    """Evaluate a naive baseline that predicts the holdout period will repeat the previous one."""
    spend_col, flag_col = Labels.for_horizon(split.horizon_days)
    r2_spend = r_squared("recent_spend", spend_col)
    r2_flag = r_squared("recent_flag", flag_col)
    return build_labelled_features(
        purchases, split, recent_activity_aggregates(split)
    ).agg(
        count("*").alias("customers"),
        r2_spend.alias("r2_spend"),
        r2_flag.alias("r2_flag"),
        ((r2_spend + r2_flag) / 2).alias("r2_mean"),
        avg(F.abs(col("recent_spend") - col(spend_col))).alias("spend_mae"),
        accuracy("recent_flag", flag_col).alias("accuracy"),
    )


def find_false_positives(scored: DataFrame) -> DataFrame:
    """Return customers who were predicted to buy in the holdout period but did not."""
    labels = Labels.of(scored)
    return scored.filter((predicts_purchase() == 1) & (col(labels.flag) == 0)).drop(
        *labels
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed purchase rates per ``pred_prob`` bin, including empty bins."""
    flag_col = Labels.of(scored).flag
    last_bin = lit(CALIBRATION_BINS - 1)
    bin_number = least(floor(col("pred_prob") * CALIBRATION_BINS), last_bin)
    binned = scored.select(bin_number.alias("bin"), "pred_prob", flag_col)
    all_bins = scored.sparkSession.range(0, CALIBRATION_BINS, 1, 1).toDF("bin")
    all_bins_window = Window.partitionBy()
    return (
        union_all([binned, all_bins])
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(
            count(flag_col).alias("customers"),
            count_if(col(flag_col) == 1).alias("buyers"),
            bounded_mean("pred_prob").alias("mean_prob"),
            avg(flag_col).alias("buy_rate"),
        )
        .withColumns(
            {
                "total_customers": F.sum("customers").over(all_bins_window),
                "total_buyers": F.sum("buyers").over(all_bins_window),
            }
        )
    )


def compute_spend_lift(scored: DataFrame) -> DataFrame:
    """Compute the cumulative share of actual spend by descending ``pred_spend`` decile."""
    spend_col = Labels.of(scored).spend
    predictions = scored.select("customer_id", "pred_spend", spend_col)
    deciles = (
        with_decile(predictions, desc("pred_spend"), "customer_id")
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            bounded_mean("pred_spend").alias("mean_pred"),
            money_sum(spend_col).alias("actual_spend"),
        )
    )
    return with_cumulative_share(deciles, "actual_spend")
