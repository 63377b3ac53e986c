"""Tests for the model validation queries, with metrics recomputed in pandas."""

import numpy as np
import pandas as pd
import pytest
from tillcast.operators.rfm import FEATURES
from tillcast.queries import validation

LABEL_BY_PREDICTION = {
    "pred_spend": "spend_60_day",
    "pred_flag": "spend_60_flag",
    "pred_prob": "spend_60_flag",
}


@pytest.fixture
def sample_result(runner, sample_dir):
    """Run a query on the sample dataset, where purchase history strongly predicts future spend."""
    return lambda query: runner.table(query, sample_dir)


def squared_error(pdf: pd.DataFrame, prediction_col: str) -> float:
    return (
        (pdf[prediction_col] - pdf[LABEL_BY_PREDICTION[prediction_col]]) ** 2
    ).mean()


def sort_by_predicted_spend(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["pred_spend", "customer_id"], ascending=[False, True])


@pytest.mark.parametrize(
    "query", [validation.unseen_customer_validation, validation.out_of_time_backtest]
)
def test_model_beats_baseline_on_holdout_data(sample_result, query):
    pdf = sample_result(query)
    means = pdf.groupby("spend_60_flag")[["pred_spend", "pred_prob"]].mean()
    assert (means.loc[1] > 2 * means.loc[0]).all()
    r2_flag = 1 - squared_error(pdf, "pred_prob") / pdf.spend_60_flag.var(ddof=0)
    assert r2_flag > sample_result(validation.baseline_scores).r2_flag[0]


def test_fold_sizes_are_balanced(sample_result):
    shares = sample_result(validation.unseen_customer_validation).fold.value_counts(
        normalize=True
    )
    assert shares.to_dict() == pytest.approx({0: 1 / 3, 1: 1 / 3, 2: 1 / 3}, abs=0.04)


def test_top_five_deciles_capture_most_spend(sample_result):
    lift = sample_result(validation.spend_lift_deciles).sort_values("decile")
    assert lift.cumulative_share.iloc[4] > 0.8
