"""Queries that evaluate the models on held-out customers and time periods."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.frames import small_frame
from tillcast.models import evaluation, validation
from tillcast.models.boosting import materialize_training_set
from tillcast.operators.enrichment import with_home_country
from tillcast.operators.timeline import latest_split
from tillcast.plans.retraining import ModelRegistry, backfill
from tillcast.queries.features import BACKFILLED_CUTOFFS, customer_features
from tillcast.sources.dataset import Dataset
from tillcast.sources.workspace import Workspace


def _load_backtest_periods(
    spark: SparkSession, data_dir: str
) -> validation.BacktestPeriods:
    return validation.build_backtest_periods(Dataset(spark, data_dir).purchases())


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for a naive baseline that assumes the next 60 days repeat the last 60."""
    purchases = Dataset(spark, data_dir).purchases()
    return evaluation.baseline_scores(purchases, latest_split(purchases))


def unseen_customer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for every customer and report per-fold metrics."""
    predictions = validation.predict_out_of_fold(
        materialize_training_set(customer_features(spark, data_dir))
    )
    validation.report_metrics(
        predictions, Workspace(spark, "validation").table("fold_scores"), "fold"
    )
    return predictions


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 60 days with models trained 60 days earlier and report the metrics."""
    predictions = validation.backtest(_load_backtest_periods(spark, data_dir))
    validation.report_metrics(
        predictions, Workspace(spark, "validation").table("backtest_scores")
    )
    return predictions


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backtest's predicted purchase probabilities with observed purchase rates."""
    return evaluation.compute_calibration(
        validation.backtest(_load_backtest_periods(spark, data_dir))
    )


def spend_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual spend captured by targeting the backtest's predicted-spend deciles."""
    return evaluation.compute_spend_lift(
        validation.backtest(_load_backtest_periods(spark, data_dir))
    )


def missed_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backtest false positives: predicted buyers with no purchase in the last 60 days."""
    false_positives = evaluation.find_false_positives(
        validation.backtest(_load_backtest_periods(spark, data_dir))
    )
    return with_home_country(
        false_positives, Dataset(spark, data_dir).table("customer_countries")
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase model's training and out-of-time error after each of 20 trees."""
    return validation.compute_learning_curve(_load_backtest_periods(spark, data_dir))


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three tree depths for the purchase model, then refit and save the best."""
    tuning = validation.tune_depth(
        materialize_training_set(customer_features(spark, data_dir))
    )
    tuning.models.save(spark, Workspace(spark, "tuning").path("models"))
    return tuning.scores


def gated_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the spend model at five past cutoffs, promoting only better-performing versions."""
    registry = ModelRegistry(spark, Workspace(spark, "retraining").path("models"))
    runs = small_frame(
        spark,
        backfill(
            Dataset(spark, data_dir).purchases(), BACKFILLED_CUTOFFS - 1, registry
        ),
        "version int, train_cutoff string, train_rows long, test_rows long, actual_spend double, "
        "test_variance double, predicted_spend double, new_mse double, serving_mse double, "
        "promoted boolean, serving_version int",
    )
    return runs.withColumn("train_cutoff", runs.train_cutoff.cast("date"))
