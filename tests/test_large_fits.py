"""Tests for training on data that spans many tasks. The task size is reduced to keep them fast."""

import re
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from tests.support import assert_rows_equal, get_physical_plan
from tests.test_models import make_synthetic_customers
from tillcast.models import boosting, validation
from tillcast.models.boosting import (
    SPEND,
    TreeSettings,
    ValueModels,
    materialize_training_set,
)
from tillcast.plans.forecast import train_and_publish
from tillcast.plans.retraining import ModelRegistry, backfill

NUM_CUSTOMERS = 12_000
TREE_SETTINGS = TreeSettings(trees=3, max_depth=3)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session configured so that the training data spans 24 tasks."""
    monkeypatch.setattr(boosting, "CUSTOMERS_PER_TASK", NUM_CUSTOMERS // 24)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "24")
    return new_session


def make_noisy_customers(session, cardinality: int):
    """Build synthetic customers with noisy labels and the given ``price_sum`` cardinality."""
    noise = pmod(xxhash64("customer_id", lit("noise")), 5000) / 100
    price_sum = pmod(xxhash64("customer_id", lit("amount")), cardinality).cast("double")
    return make_synthetic_customers(session, 0, NUM_CUSTOMERS).withColumns(
        {
            "price_sum": price_sum,
            "spend_60_day": col("spend_60_day")
            + noise
            + floor(price_sum * 100 / cardinality),
            "spend_60_flag": (col("spend_60_day") + noise > 40).cast("int"),
        }
    )


def tasks_per_tree_level(session, action) -> int:
    """Run ``action`` and return the maximum task count used for one tree level's statistics."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return max(stage.numTasks for stage in stages if "RandomForest" in stage.name)


def test_large_fit_limits_tasks_per_tree_level(session):
    features = materialize_training_set(make_noisy_customers(session, 5))
    assert (
        tasks_per_tree_level(
            session, lambda: ValueModels.fit(features, [SPEND], TREE_SETTINGS)
        )
        <= 8
    )


def test_binned_fit_matches_row_level_fit(session, monkeypatch):
    features = materialize_training_set(make_noisy_customers(session, 5))
    binned_model = ValueModels.fit(features, [SPEND], TREE_SETTINGS)
    monkeypatch.undo()
    row_level_model = ValueModels.fit(
        materialize_training_set(features), [SPEND], TREE_SETTINGS
    )
    assert_rows_equal(
        binned_model.score(features), row_level_model.score(features).collect()
    )


def test_binned_fit_node_counts_and_leaf_values_match_row_level_data(
    session, workspace
):
    namespace = workspace.namespace("training")
    features = make_noisy_customers(session, 2000)
    nodes = train_and_publish(
        features, workspace.path("models"), namespace, TREE_SETTINGS
    ).toPandas()
    scored_pdf = namespace.table("predictions").read(session).toPandas()
    predictions = np.zeros(NUM_CUSTOMERS)
    for tree_id, tree in (
        nodes[nodes.target == "spend_60_day"].sort_values("node").groupby("tree")
    ):
        node_ids = np.ones(NUM_CUSTOMERS, int)
        residuals = scored_pdf.spend_60_day - predictions
        for node in tree.itertuples():
            in_node = node_ids == node.node
            assert in_node.sum() == node.customers
            if pd.isna(node.feature):
                tree_weight = 1 if tree_id == 1 else 0.3
                assert node.leaf_value == pytest.approx(
                    tree_weight * residuals[in_node].mean()
                )
                predictions[in_node] += node.leaf_value
            else:
                node_ids[in_node] = 2 * node.node + (
                    scored_pdf[node.feature][in_node] > node.threshold
                )
    assert "price_sum" in set(nodes.feature)
    assert np.allclose(predictions, scored_pdf.pred_spend)


def test_binned_fit_learning_curve_reports_row_level_metrics(session):
    features = materialize_training_set(make_noisy_customers(session, 5))
    periods = validation.BacktestPeriods(features, features)
    settings = TreeSettings(max_depth=0)
    (point,) = validation.compute_learning_curve(periods, 1, settings).collect()
    assert point.train_mse == pytest.approx(point.train_variance)
    assert point.train_rows == NUM_CUSTOMERS


def test_tuning_limits_tasks_for_every_fold_and_final_fit(session):
    features = materialize_training_set(make_noisy_customers(session, 5))
    assert (
        tasks_per_tree_level(
            session, lambda: validation.tune_depth(features, [2], TREE_SETTINGS)
        )
        <= 8
    )


def test_backfill_limits_tasks_for_every_model_version(session, workspace):
    purchases = session.range(0, 5 * NUM_CUSTOMERS, 1, 2).select(
        (col("id") % NUM_CUSTOMERS).alias("customer_id"),
        date_from_unix_date(pmod(xxhash64("id"), 360)).alias("date"),
        (col("id") % 7).cast("double").alias("price"),
    )
    registry = ModelRegistry(session, workspace.path())
    assert (
        tasks_per_tree_level(
            session, lambda: backfill(purchases, 2, registry, TREE_SETTINGS)
        )
        <= 8
    )
    assert registry.trials()[-1].test_rows > 0.99 * NUM_CUSTOMERS


def test_large_out_of_fold_fit_limits_tasks_and_has_no_label_leakage(session):
    features = materialize_training_set(make_noisy_customers(session, 5))
    runs = []

    def record_predictions(df):
        scored_df = validation.predict_out_of_fold(df, [SPEND], TREE_SETTINGS)
        runs.append(
            {row.customer_id: (row.fold, row.pred_spend) for row in scored_df.collect()}
        )

    assert tasks_per_tree_level(session, lambda: record_predictions(features)) <= 8
    spend_with_outlier = when(col("customer_id") == 0, 1e6).otherwise(
        col("spend_60_day")
    )
    record_predictions(features.withColumn("spend_60_day", spend_with_outlier))
    before, after = runs
    changed_folds = {before[key][0] for key in before if before[key] != after[key]}
    assert len(before) == NUM_CUSTOMERS and changed_folds == {0, 1, 2} - {before[0][0]}


def count_input_scans(features, action) -> float:
    """Return the number of times ``action`` scans ``features``."""
    rows_read = features.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    action(features.mapInArrow(count_rows, features.schema))
    return rows_read.value / NUM_CUSTOMERS


def test_tuning_more_depths_adds_no_input_scans(session):
    features = make_noisy_customers(session, 5)
    one_depth_scans = count_input_scans(
        features, lambda df: validation.tune_depth(df, [1], TREE_SETTINGS)
    )
    two_depth_scans = count_input_scans(
        features, lambda df: validation.tune_depth(df, [1, 2], TREE_SETTINGS)
    )
    assert two_depth_scans == one_depth_scans > 0


def test_fit_depths_matches_separate_fits(session):
    features = make_noisy_customers(session, 2000)
    for depth, model in zip(
        [1, 3], ValueModels.fit_depths(features, [1, 3], settings=TREE_SETTINGS)
    ):
        reference_model = ValueModels.fit(
            features, settings=TreeSettings(TREE_SETTINGS.trees, depth)
        )
        assert_rows_equal(
            model.score(features), reference_model.score(features).collect()
        )


def test_very_large_training_set_skips_repartition_and_yields_same_model(
    session, monkeypatch
):
    customers = make_noisy_customers(session, 2000)
    repartitioned_df = materialize_training_set(customers)
    monkeypatch.setattr(boosting, "CUSTOMERS_PER_TASK", NUM_CUSTOMERS // 30)
    unshuffled_df = materialize_training_set(customers)
    assert unshuffled_df.rdd.getNumPartitions() == customers.rdd.getNumPartitions()
    repartitioned_model, unshuffled_model = (
        ValueModels.fit(df, [SPEND], TREE_SETTINGS)
        for df in (repartitioned_df, unshuffled_df)
    )
    assert (
        repartitioned_model.score(customers).collect()
        == unshuffled_model.score(customers).collect()
    )


def test_candidate_and_serving_models_are_evaluated_in_one_scan(session, workspace):
    features = make_noisy_customers(session, 5)
    registry = ModelRegistry(session, workspace.path())
    model = ValueModels.fit(features, [SPEND], TREE_SETTINGS)
    first_trial = registry.offer(model, features, features, "2023-01-01")
    assert (
        count_input_scans(
            features, lambda test_df: registry.offer(model, features, test_df, "")
        )
        == 1
    )
    second_trial = registry.trials()[-1]
    assert (
        second_trial.new_mse
        == second_trial.serving_mse
        == pytest.approx(first_trial.new_mse)
    )


def test_large_backfill_prunes_columns_to_training_period(
    session, workspace, monkeypatch
):
    purchases = session.range(0, 8 * NUM_CUSTOMERS, 1, 2).select(
        (col("id") % (2 * NUM_CUSTOMERS)).alias("customer_id"),
        date_from_unix_date(pmod(xxhash64("id"), 360)).alias("date"),
        (col("id") % 7).cast("double").alias("price"),
    )
    original_fit, plans = ValueModels.fit, []

    def fit_spy(features, *args):
        plans.append(get_physical_plan(features))
        return original_fit(features, *args)

    monkeypatch.setattr(ValueModels, "fit", fit_spy)
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    backfill(purchases, 1, ModelRegistry(session, workspace.path()), TREE_SETTINGS)
    (plan,) = plans
    assert re.findall(r"_\d+(?=:struct)", plan.partition("ReadSchema")[2]) == ["_0"]


def test_large_fit_scans_input_only_to_count_sample_and_aggregate(session):
    features = make_noisy_customers(session, 5)
    assert (
        count_input_scans(
            features, lambda df: ValueModels.fit(df, settings=TREE_SETTINGS)
        )
        == 3
    )
