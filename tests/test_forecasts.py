"""Tests for the attrition and seasonal models, the tree node table, and gated retraining."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from tests.test_models import make_synthetic_customers
from tillcast.errors import ConfigurationError, MissingInputError
from tillcast.models.attrition import (
    AttritionParams,
    fit_attrition,
    with_attrition_predictions,
)
from tillcast.models.boosting import (
    SPEND,
    TreeSettings,
    ValueModels,
    materialize_training_set,
)
from tillcast.models.seasonal import forecast_revenue
from tillcast.operators.rfm import build_labelled_features
from tillcast.plans.retraining import ModelRegistry, retrain
from tillcast.queries import insights, validation
from tillcast.sources.dataset import Dataset

HISTORY_SCHEMA = "repeat_days long, last_age int, age int, day_spend double"


def mean_log_likelihood(
    pdf: pd.DataFrame, r: float, alpha: float, a: float, b: float
) -> float:
    def log_beta(p: float, q: float) -> float:
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    def customer_log_likelihood(x: int, last_age: int, age: int) -> float:
        active = log_beta(a, b + x) - (r + x) * math.log(alpha + age)
        churned = (
            log_beta(a + 1, b + x - 1) - (r + x) * math.log(alpha + last_age)
            if x
            else -math.inf
        )
        common = (
            math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - log_beta(a, b)
        )
        return common + np.logaddexp(active, churned)

    return np.mean(
        list(map(customer_log_likelihood, pdf.repeat_days, pdf.last_age, pdf.age))
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_attrition_fit_maximizes_log_likelihood(request, runner, dataset):
    pdf = runner.table(
        insights.probabilistic_customer_value, request.getfixturevalue(dataset)
    )
    log_params = np.log(pdf[list(AttritionParams._fields)].iloc[0].to_numpy())
    fitted_score = best_score = mean_log_likelihood(pdf, *np.exp(log_params))
    rng = np.random.default_rng(0)
    for scale in np.tile([0.01, 0.1, 0.5, 2], 60):
        candidate = log_params + rng.normal(0, scale, 4)
        if (score := mean_log_likelihood(pdf, *np.exp(candidate))) > best_score:
            log_params, best_score = candidate, score
    assert best_score - fitted_score < 1e-4
    assert (pdf.p_alive[pdf.repeat_days == 0] == 1).all()


def test_attrition_predictions_match_published_example(frame):
    # BG/NBD worked example: two repeat purchases by week 30.43 of 38.86, with a 39-week horizon.
    params = AttritionParams(0.2426, 7 * 4.4136, 0.7929, 2.4259)
    prediction = with_attrition_predictions(
        frame([(2, 213, 272, 10.0)], HISTORY_SCHEMA), params, 7 * 39
    ).first()
    assert prediction[-3:] == pytest.approx((0.7266, 1.226, 12.26), rel=1e-3)


@pytest.mark.parametrize(
    "history", [(0, 0, 0, 1.0), (0, 0, 90, 1.0), (700, 700, 700, 1.0)]
)
def test_attrition_predictions_are_finite_for_identical_customers(frame, history):
    histories = frame([history] * 3, HISTORY_SCHEMA)
    expected_days = (
        with_attrition_predictions(histories, fit_attrition(histories))
        .first()
        .expected_days
    )
    assert 0 <= expected_days < 366 and (expected_days > 360) == (history[0] == 700)


def test_seasonal_forecast_matches_least_squares_fit_per_category(spark, awkward_dir):
    purchases = Dataset(spark, awkward_dir).purchases()
    line_items = purchases.where("date IS NOT NULL").fillna("(none)").toPandas()
    daily_revenue = line_items.pivot_table(
        "price", pd.to_datetime(line_items.date), "product_category", "sum"
    )
    dates = pd.date_range(
        daily_revenue.index.min(), daily_revenue.index.max() + pd.Timedelta(days=60)
    )
    seasonal_dummies = [
        pd.get_dummies(values) for values in (dates.weekday, dates.month)
    ]
    design_matrix = np.column_stack([np.linspace(0, 1, len(dates)), *seasonal_dummies])
    coefficients = np.linalg.lstsq(
        design_matrix[:-60], daily_revenue.reindex(dates[:-60]).fillna(0)
    )[0]

    actual = forecast_revenue(purchases, "product_category").fillna("(none)").toPandas()
    actual = actual.pivot(
        index="forecast_date", columns="product_category", values="pred_revenue"
    )
    assert list(actual.index) == list(dates[-60:].date)
    assert np.allclose(
        actual[daily_revenue.columns], design_matrix[-60:] @ coefficients
    )
    assert forecast_revenue(purchases.where("date < '2023-12-31'"), "country").isEmpty()


def test_tied_worse_or_failed_candidate_is_not_promoted(spark, workspace, monkeypatch):
    train_df = materialize_training_set(make_synthetic_customers(spark, 0, 300))
    test_df = make_synthetic_customers(spark, 300, 400)
    weak_model, strong_model = (
        ValueModels.fit(train_df, [SPEND], TreeSettings(1, depth)) for depth in (0, 2)
    )

    def open_registry() -> ModelRegistry:
        return ModelRegistry(spark, workspace.path())

    with pytest.raises(MissingInputError):
        open_registry().serving()
    for model in (weak_model, strong_model, strong_model, weak_model):
        open_registry().offer(model, train_df, test_df, "2023-01-01")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ValueModels, "save", None)
        open_registry().offer(weak_model, train_df, test_df, "2023-01-01")
    outcomes = [
        (t.version, t.promoted, t.serving_version) for t in open_registry().trials()
    ]
    assert outcomes == [(1, True, 1), (2, True, 2), (3, False, 2), (4, False, 2)]
    assert (
        open_registry().serving().score(test_df).collect()
        == strong_model.score(test_df).collect()
    )


def test_single_retrain_matches_corresponding_backfill_step(
    spark, runner, awkward_dir, workspace
):
    trials = runner.rows(validation.gated_retraining, awkward_dir)
    assert [row.version for row in trials] == [1, 2, 3, 4, 5]
    assert [row.test_rows for row in trials[:-1]] == [
        row.train_rows for row in trials[1:]
    ]
    assert all(row.promoted == (row.new_mse < row.serving_mse) for row in trials[1:])

    purchases = Dataset(spark, awkward_dir).purchases()
    last_trial = trials[-1]
    registry = ModelRegistry(spark, workspace.path())
    assert retrain(purchases, last_trial.train_cutoff, registry)[2:8] == pytest.approx(
        last_trial[2:8]
    )
    with pytest.raises(ConfigurationError):
        retrain(
            purchases, last_trial.train_cutoff + datetime.timedelta(days=1), registry
        )
