"""Tests for the models, using synthetic customers with known ground truth."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    desc,
    exp,
    lit,
    pmod,
    rand,
    randn,
    when,
    xxhash64,
)

from tests.support import assert_rows_equal
from tillcast.errors import MissingInputError
from tillcast.models import evaluation, validation
from tillcast.models.boosting import (
    PURCHASE,
    SPEND,
    TreeSettings,
    ValueModels,
    materialize_training_set,
)
from tillcast.models.clustering import cluster_customers
from tillcast.models.ranges import with_prediction_interval
from tillcast.operators.rfm import build_labelled_features
from tillcast.operators.timeline import latest_split
from tillcast.plans.forecast import forecast_with_intervals
from tillcast.sources import files
from tillcast.sources.dataset import Dataset

SMALL_TREES = TreeSettings(trees=3, max_depth=2)
SCORED_SCHEMA = "customer_id long, spend_60_day double, spend_60_flag int, pred_spend double, pred_prob double"


def make_synthetic_customers(spark, start: int, stop: int):
    """Build customers who repurchase if active in the last 30 days, spending 100 if frequent, else 20."""

    def uniform_hash(salt: str, num_buckets: int):
        return pmod(xxhash64("id", lit(salt)), num_buckets)

    will_purchase = uniform_hash("recency", 90) < 30
    return spark.range(start, stop, 1, 2).select(
        col("id").alias("customer_id"),
        (-uniform_hash("recency", 90)).cast("double").alias("recency"),
        (uniform_hash("frequency", 20) + 1).alias("frequency"),
        uniform_hash("price_sum", 500).cast("double").alias("price_sum"),
        lit(9.5).alias("price_mean"),
        when(~will_purchase, 0.0)
        .when(uniform_hash("frequency", 20) >= 14, 100.0)
        .otherwise(20.0)
        .alias("spend_60_day"),
        will_purchase.cast("int").alias("spend_60_flag"),
    )


@pytest.fixture(scope="module")
def known(spark):
    return materialize_training_set(make_synthetic_customers(spark, 0, 1500))


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_customers(spark, 5000, 5300)


@pytest.fixture(scope="module")
def models(known):
    return ValueModels.fit(known, settings=SMALL_TREES)


def test_models_generalize_synthetic_rule_to_unseen_customers(models, unseen):
    metrics = evaluation.compute_model_metrics(models.score(unseen)).first()
    assert metrics.r2_spend == pytest.approx(1)
    assert metrics.accuracy == 1


def test_loads_latest_complete_model_version(spark, models, unseen, workspace):
    model_dir = workspace.path("models")
    with pytest.raises(MissingInputError):
        ValueModels.load(spark, model_dir)
    ValueModels({PURCHASE: models.ensembles[PURCHASE]}).save(spark, model_dir)
    models.save(spark, model_dir)
    files.ManagedFolders(spark, model_dir).make("99990101T000000")
    assert (
        ValueModels.load(spark, model_dir).score(unseen).collect()
        == models.score(unseen).collect()
    )


def test_fit_is_deterministic_regardless_of_partitioning(spark, unseen):
    noise = pmod(xxhash64("customer_id"), 10_000) / 100
    noisy_df = make_synthetic_customers(spark, 0, 40_000).withColumns(
        {"price_sum": col("price_sum") + noise, "spend_60_day": col("price_sum")}
    )
    settings = TreeSettings(trees=2, max_depth=3, max_bins=32)
    original_predictions, repartitioned_predictions = (
        ValueModels.fit(materialize_training_set(df), [SPEND], settings)
        .score(unseen)
        .collect()
        for df in (noisy_df, noisy_df.repartition(5))
    )
    assert_rows_equal(original_predictions, repartitioned_predictions)


def test_out_of_fold_predictions_have_no_label_leakage(known):
    def collect_predictions(features):
        scored_df = validation.predict_out_of_fold(features, [SPEND], SMALL_TREES)
        return {
            row.customer_id: (row.fold, row.pred_spend) for row in scored_df.collect()
        }

    spend_with_outlier = when(col("customer_id") == 0, 1e6).otherwise(
        col("spend_60_day")
    )
    before = collect_predictions(known)
    after = collect_predictions(known.withColumn("spend_60_day", spend_with_outlier))
    changed_folds = {before[key][0] for key in before if before[key] != after[key]}
    assert changed_folds == {0, 1, 2} - {before[0][0]}


def test_holdout_period_does_not_leak_into_backtest_predictions(spark, awkward_dir):
    def collect_predictions(purchases):
        scored_df = validation.backtest(
            validation.build_backtest_periods(purchases), SMALL_TREES
        )
        return scored_df.select("customer_id", "pred_spend", "pred_prob").collect()

    purchases = Dataset(spark, awkward_dir).purchases()
    in_holdout = datediff(lit(purchases.agg(F.max("date")).first()[0]), "date") < 60
    reassigned_id = when(in_holdout, 11).otherwise(col("customer_id"))
    assert_rows_equal(
        collect_predictions(purchases.withColumn("customer_id", reassigned_id)),
        collect_predictions(purchases),
    )


def test_model_metrics_match_expected_values(frame):
    rows = [(1, 0.0, 0, 2.0, 0.5), (2, 0.0, 0, 0.0, 1.0)]
    rows += [(3, 8.0, 1, 6.0, 1.0), (4, 8.0, 1, 8.0, 0.5)]
    expected = (4, 2, 16.0, 0.25, 2.0, 0.375, 0.875, -0.5, 0.1875, 0.5)
    assert_rows_equal(
        evaluation.compute_model_metrics(frame(rows, SCORED_SCHEMA)), [expected]
    )


def test_calibration_includes_empty_bins_and_puts_probability_one_in_last_bin(frame):
    scored_df = frame(
        [(1, 0.0, 0, 0.0, 0.1), (2, 5.0, 1, 0.0, 1.0), (3, 0.0, 0, 0.0, 0.9)],
        SCORED_SCHEMA,
    )
    non_empty_bins = {1: (1, 0, 0.1, 0.0), 9: (2, 1, 0.95, 0.5)}
    expected = [
        (bin_id, *non_empty_bins.get(bin_id, (0, 0, None, None)), 3, 1)
        for bin_id in range(10)
    ]
    assert_rows_equal(evaluation.compute_calibration(scored_df), expected)


def test_lift_breaks_ties_by_customer_id_and_has_null_share_for_zero_total(frame):
    scored_df = frame(
        [(2, -0.3, 1, 5.0, 1.0), (1, 0.1, 1, 5.0, 1.0), (3, 0.2, 1, 9.0, 1.0)],
        SCORED_SCHEMA,
    )
    assert_rows_equal(
        evaluation.compute_spend_lift(scored_df),
        [
            (1, 1, 9.0, 0.2, 0.0, None),
            (4, 1, 5.0, 0.1, 0.0, None),
            (7, 1, 5.0, -0.3, 0.0, None),
        ],
    )


def test_intervals_have_80_percent_coverage_for_low_and_high_predictions(spark):
    def make_scored_customers(seed: int):
        df = spark.range(0, 20_000, 1, 2).withColumn("pred_spend", rand(seed) * 90 + 10)
        return df.withColumn("spend_60_day", col("pred_spend") * exp(randn(seed + 9)))

    is_covered = col("spend_60_day").between(col("spend_low"), col("spend_high"))
    segments = with_prediction_interval(
        make_scored_customers(100), make_scored_customers(200)
    ).groupBy(col("pred_spend") > 40)
    coverage_rates = [
        rate for _, rate in segments.agg(avg(is_covered.cast("int"))).collect()
    ]
    assert coverage_rates == pytest.approx([0.8, 0.8], abs=0.02)


def test_intervals_cover_holdout_spend_overall_and_for_top_customers(spark, sample_dir):
    purchases = Dataset(spark, sample_dir).purchases()
    split = latest_split(purchases)
    intervals = forecast_with_intervals(purchases.where(split.in_history))
    actuals = build_labelled_features(purchases, split)["customer_id", "spend_60_day"]
    pdf = intervals.join(actuals, "customer_id").orderBy(desc("pred_spend")).toPandas()
    is_covered = pdf.spend_60_day.between(pdf.spend_low, pdf.spend_high)
    assert 0.78 < is_covered.mean() < 0.93
    assert is_covered[:100].mean() > 0.7


def test_validation_metrics_are_stored_and_returned(spark, frame, workspace):
    rows = [(1, 0.0, 0, 2.0, 0.0), (3, 8.0, 1, 6.0, 1.0)]
    rows += [(2, 0.0, 0, 4.0, 1.0), (4, 8.0, 1, 4.0, 1.0)]
    scored_df = frame(rows, SCORED_SCHEMA).selectExpr("*", "customer_id % 2 AS fold")
    metrics_table = workspace.table("scores")
    metrics = validation.report_metrics(scored_df, metrics_table, "fold")
    assert [(row.fold, row.r2_spend, row.accuracy) for row in metrics] == [
        (0, 0, 0.5),
        (1, 0.75, 1),
    ]
    assert_rows_equal(metrics_table.read(spark), metrics)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_each_distinct_point_gets_its_own_cluster_in_imbalanced_data(frame, kinds):
    points = [(-10.0 * kind, 1, -5.0) for kind in [0] * 3000 + list(range(kinds))]
    clustered_df = cluster_customers(
        frame(points, "recency double, frequency long, price_sum double")
    )
    distinct_rows = clustered_df.distinct().collect()
    assert len(distinct_rows) == len({row.cluster for row in distinct_rows}) == kinds
    assert np.allclose([row.distance for row in distinct_rows], 0)
