"""Out-of-sample model validation on held-out customers or periods."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from tillcast.errors import NoHistoryError
from tillcast.frames import small_frame, union_all
from tillcast.models import evaluation
from tillcast.models.boosting import (
    DEFAULT_TREES,
    PURCHASE,
    SPEND,
    Target,
    TreeSettings,
    ValueModels,
    materialize_training_set,
    with_feature_vector,
)
from tillcast.operators.rfm import Labels, build_feature_snapshots
from tillcast.operators.timeline import HORIZON_DAYS, find_rolling_splits
from tillcast.session import run_concurrently
from tillcast.sources.catalog import Table

log = logging.getLogger(__name__)

NUM_FOLDS = 3
CANDIDATE_DEPTHS = (2, 4, 6)
LEARNING_CURVE_TREES = 20


class BacktestPeriods(NamedTuple):
    """Labelled features at two cutoffs. ``earlier`` uses no data after the cutoff of ``later``."""

    earlier: DataFrame
    later: DataFrame


class TuningResult(NamedTuple):
    """Cross-validation scores per depth, and the best-depth model refitted on all customers."""

    scores: DataFrame
    models: ValueModels


def report_metrics(
    scored: DataFrame, report_table: Table, *group_cols: str
) -> list[Row]:
    """Write, log and return model metrics, overall or by low-cardinality groups such as folds."""
    report_table.replace(evaluation.compute_model_metrics(scored, *group_cols))
    scores = sorted(report_table.read(scored.sparkSession).collect())
    for row in scores:
        log.info("%s: %s", report_table, row.asDict())
    return scores


def build_backtest_periods(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> BacktestPeriods:
    """Build feature snapshots at the latest cutoff and one horizon earlier."""
    later, earlier = build_feature_snapshots(
        purchases, find_rolling_splits(purchases, 2, horizon_days)
    )
    return BacktestPeriods(materialize_training_set(earlier), later)


def backtest(
    periods: BacktestPeriods, settings: TreeSettings = DEFAULT_TREES
) -> DataFrame:
    """Score the later period with models trained only on the earlier one."""
    return ValueModels.fit(periods.earlier, settings=settings).score(periods.later)


def predict_out_of_fold(
    features: DataFrame,
    targets: Sequence[Target] = (SPEND, PURCHASE),
    settings: TreeSettings = DEFAULT_TREES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Assign a ``fold`` by customer id hash and score each fold with models trained on the rest."""

    def fit_predict(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        return ValueModels.fit(train_df, targets, settings).score(holdout_df)

    return _predict_folds(features, fit_predict, folds)


def _predict_folds(
    features: DataFrame,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
    folds: int,
) -> DataFrame:
    fold = col("fold")
    with_folds = features.withColumn(
        "fold", pmod(xxhash64("customer_id"), folds).cast("int")
    )
    non_empty_folds = sorted(
        fold_id for (fold_id,) in with_folds.select(fold).distinct().collect()
    )
    if len(non_empty_folds) < 2:
        raise NoHistoryError(
            "Too few customers have a history to hold some of them out"
        )
    fold_tasks = [
        partial(
            fit_predict,
            with_folds.filter(fold != fold_id),
            with_folds.filter(fold == fold_id),
        )
        for fold_id in non_empty_folds
    ]
    return union_all(run_concurrently(features.sparkSession, fold_tasks))


def tune_depth(
    features: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    settings: TreeSettings = DEFAULT_TREES,
) -> TuningResult:
    """Choose the purchase model's depth by cross-validated MSE; ties go to the smaller depth.

    Within a fold, all depths share the same training cells and one scoring pass over the holdout.
    """
    spark = features.sparkSession
    flag_col = Labels.of(features).flag
    output_cols = [f"_candidate_{index}" for index in range(len(depths))]

    def fit_predict(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        candidates = ValueModels.fit_depths(train_df, depths, [PURCHASE], settings)
        for output_col, models in zip(output_cols, candidates, strict=True):
            holdout_df = models.score(holdout_df).withColumnRenamed(
                PURCHASE.output, output_col
            )
        return holdout_df

    metric_exprs = [
        struct(
            lit(depth).alias("max_depth"),
            evaluation.mean_squared_error(output_col, flag_col).alias("cv_mse"),
            evaluation.accuracy(output_col, flag_col),
            count("*"),
            evaluation.variance(flag_col),
        )
        for depth, output_col in zip(depths, output_cols, strict=True)
    ]
    trials = _predict_folds(features, fit_predict, NUM_FOLDS).agg(*metric_exprs).first()
    best_trial = min(trials, key=lambda trial: (trial.cv_mse, trial.max_depth))
    scores = small_frame(
        spark,
        [(*trial, trial is best_trial) for trial in trials],
        "max_depth int, cv_mse double, cv_accuracy double, customers long, flag_variance double, "
        "chosen boolean",
    )
    best_models = ValueModels.fit(
        features, [PURCHASE], replace(settings, max_depth=best_trial.max_depth)
    )
    return TuningResult(scores, best_models)


def compute_learning_curve(
    periods: BacktestPeriods,
    max_trees: int = LEARNING_CURVE_TREES,
    settings: TreeSettings = DEFAULT_TREES,
) -> DataFrame:
    """Compute the purchase model's unclamped train and test MSE after each boosting iteration.

    A single model is trained on the earlier period and tested on the later one. One pass per period
    evaluates all iterations.
    """
    spark = periods.earlier.sparkSession
    flag_col = Labels.of(periods.earlier).flag
    models = ValueModels.fit(
        periods.earlier, [PURCHASE], replace(settings, trees=max_trees)
    )

    def evaluate_period(features: DataFrame) -> tuple[list[float], float, int]:
        vectors = with_feature_vector(features)
        errors = models.ensembles[PURCHASE].evaluateEachIteration(vectors, "squared")
        return errors, *features.agg(evaluation.variance(flag_col), count("*")).first()

    train_metrics, test_metrics = run_concurrently(
        spark, [partial(evaluate_period, features) for features in periods]
    )
    (train_errors, train_variance, train_rows), (test_errors, _, test_rows) = (
        train_metrics,
        test_metrics,
    )
    best_num_trees = test_errors.index(min(test_errors)) + 1
    return small_frame(
        spark,
        [
            (
                num_trees,
                train_mse,
                test_mse,
                train_variance,
                train_rows,
                test_rows,
                num_trees == best_num_trees,
            )
            for num_trees, (train_mse, test_mse) in enumerate(
                zip(train_errors, test_errors), start=1
            )
        ],
        "trees int, train_mse double, test_mse double, train_variance double, train_rows long, "
        "test_rows long, best boolean",
    )
