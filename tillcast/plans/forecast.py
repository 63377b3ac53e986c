"""Forecast the next period and build reports from the forecast."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from tillcast.functions.money import money_sum
from tillcast.models.boosting import (
    DEFAULT_TREES,
    SPEND,
    TreeSettings,
    ValueModels,
    materialize_training_set,
)
from tillcast.models.ranges import with_prediction_interval
from tillcast.models.trees import build_tree_table
from tillcast.models.validation import predict_out_of_fold, report_metrics
from tillcast.operators.enrichment import with_home_country
from tillcast.operators.rfm import (
    Labels,
    build_current_features,
    build_training_and_scoring_features,
    build_labelled_features,
)
from tillcast.operators.timeline import HORIZON_DAYS, latest_split
from tillcast.session import materialize, run_concurrently
from tillcast.sources.catalog import Namespace, Table


def train_models(
    purchases: DataFrame,
    model_folder: str,
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> ValueModels:
    """Fit the spend and purchase models on the latest holdout split and save them."""
    features = materialize_training_set(
        build_labelled_features(purchases, latest_split(purchases, horizon_days))
    )
    models = ValueModels.fit(features, settings=settings)
    models.save(purchases.sparkSession, model_folder)
    return models


def train_and_publish(
    features: DataFrame,
    model_folder: str,
    namespace: Namespace,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Fit both models on labelled features, save them and return their trees as a DataFrame.

    Writes the ``predictions``, ``training_scores`` and ``trees`` tables to ``namespace``.
    """
    spark = features.sparkSession
    features = materialize_training_set(features)
    models = ValueModels.fit(features, settings=settings)
    version = models.save(spark, model_folder)
    namespace.create(spark)
    namespace.table("predictions").replace(models.score(features))
    report_metrics(
        namespace.table("predictions").read(spark), namespace.table("training_scores")
    )
    namespace.table("trees").replace(
        build_tree_table(spark, models, version, Labels.of(features))
    )
    return namespace.table("trees").read(spark)


def write_forecast(
    purchases: DataFrame, countries: DataFrame, model_folder: str, table: Table
) -> int:
    """Score all customers with the saved models, overwrite ``table`` and return the row count."""
    models = ValueModels.load(purchases.sparkSession, model_folder)
    return table.replace(
        with_home_country(models.score(build_current_features(purchases)), countries)
    )


def fit_and_forecast(
    purchases: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Train and score together, giving the same forecast as separate steps in half the scans."""
    train_df, scoring_df = build_training_and_scoring_features(purchases, horizon_days)
    return ValueModels.fit(materialize_training_set(train_df), settings=settings).score(
        scoring_df
    )


def forecast_with_intervals(
    purchases: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Forecast each customer's spend with a prediction interval.

    Point forecasts come from the model fitted on all customers. Intervals are estimated by
    comparing actual spend with out-of-fold predictions.
    """
    train_df, scoring_df = build_training_and_scoring_features(purchases, horizon_days)
    features = materialize_training_set(train_df)
    fit_jobs = [
        partial(ValueModels.fit, features, [SPEND], settings),
        partial(predict_out_of_fold, features, [SPEND], settings),
    ]
    models, oof_predictions = run_concurrently(purchases.sparkSession, fit_jobs)
    return with_prediction_interval(
        models.score(scoring_df), materialize(oof_predictions)
    )


def get_top_forecast_spenders(forecast: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` customers by forecast spend, with their rank in ``position``."""
    sort_cols = [desc("pred_spend"), "customer_id"]
    # Limit first: each task emits only its local top N, and the window sees at most ``top_n`` rows.
    top_df = forecast.orderBy(*sort_cols).limit(top_n)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )


def summarize_forecast_by_country(
    forecast: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate ``fit_and_forecast`` predictions and last-period actuals by home country."""
    return (
        with_home_country(forecast, countries)
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            money_sum("price_sum").alias("lifetime_revenue"),
            F.sum("recent_flag").alias("recent_buyers"),
            money_sum("recent_spend").alias("recent_revenue"),
            F.sum("pred_spend").alias("expected_revenue"),
            F.sum("pred_prob").alias("expected_buyers"),
        )
    )
