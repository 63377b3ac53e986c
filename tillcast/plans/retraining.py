"""Spend model retraining. A new version is promoted only if it outperforms the serving model."""

import datetime
import json
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tillcast.errors import MissingInputError, NoHistoryError
from tillcast.functions.money import money_sum
from tillcast.models import evaluation
from tillcast.models.boosting import (
    DEFAULT_TREES,
    SPEND,
    TreeSettings,
    ValueModels,
    repartition_for_training,
)
from tillcast.operators.rfm import FEATURES, Labels, build_feature_snapshots
from tillcast.operators.timeline import (
    HORIZON_DAYS,
    Split,
    find_splits,
    find_rolling_splits,
)
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.workspace import staged

_SCORES_FILE = "scores.json"


class ModelEvaluation(NamedTuple):
    """A version's metrics on the period after training, and the resulting serving version."""

    version: int
    train_cutoff: str
    train_rows: int
    test_rows: int
    actual_spend: float
    test_variance: float
    predicted_spend: float
    new_mse: float
    serving_mse: float | None
    promoted: bool
    serving_version: int


class ModelRegistry:
    """Stores every version of the spend model and its evaluation under ``folder``.

    Each evaluation is written atomically after its model, and the latest one identifies the serving
    version. A retraining run that fails at any point therefore leaves that version in place.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def trials(self) -> list[ModelEvaluation]:
        """Return all completed evaluations, oldest first."""
        paths = files.list_folder(self._spark, self._folder, f"*/{_SCORES_FILE}")
        uris = (files.join(self._folder, path) for path in paths)
        return [
            ModelEvaluation(**json.loads(files.read_text(self._spark, uri, "A trial")))
            for uri in uris
        ]

    def serving(self) -> ValueModels:
        """Load the current serving model."""
        if not (evaluations := self.trials()):
            raise MissingInputError(f"No model has been promoted in {self._folder}")
        return ValueModels.load(
            self._spark, self._path(evaluations[-1].serving_version, "model")
        )

    def offer(
        self,
        model: ValueModels,
        train_df: DataFrame,
        test_df: DataFrame,
        cutoff: str,
        version: int = 0,
    ) -> ModelEvaluation:
        """Register ``model``, and promote it if its MSE on ``test_df`` is below the serving model's.

        It is assigned the next version number, or ``version`` if that is higher.
        """
        latest = next(reversed(self.trials()), None)
        version = max(version, latest.version + 1 if latest else 1)
        metrics = _evaluate_model(model, self.serving() if latest else None, test_df)
        promoted = metrics.serving_mse is None or metrics.new_mse < metrics.serving_mse
        serving_version = version if promoted else latest.serving_version
        result = ModelEvaluation(
            version, cutoff, train_df.count(), *metrics, promoted, serving_version
        )
        model.save(self._spark, self._path(version, "model"))
        result_json = json.dumps(result._asdict())
        files.write_bytes(
            self._spark, self._path(version, _SCORES_FILE), result_json.encode()
        )
        return result

    def _path(self, version: int, name: str) -> str:
        return files.join(self._folder, f"version-{version:06d}", name)


def retrain(
    purchases: DataFrame,
    cutoff: datetime.date,
    registry: ModelRegistry,
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> ModelEvaluation:
    """Fit a model on the feature snapshot at ``cutoff`` and evaluate it one horizon later.

    The cutoff must be at least two horizons before the latest purchase.
    """
    days_back = purchases.agg(datediff(F.max("date"), lit(cutoff))).first()[0]
    if days_back is None:
        raise NoHistoryError("No purchase has a readable date")
    windows = [(days_back, horizon_days), (days_back - horizon_days, horizon_days)]
    with _stage_period_features(purchases, find_splits(purchases, windows)) as (
        train_df,
        test_df,
    ):
        model = _fit_spend_model(train_df, settings)
        return registry.offer(model, train_df, test_df, cutoff.isoformat())


def backfill(
    purchases: DataFrame,
    num_versions: int,
    registry: ModelRegistry,
    settings: TreeSettings = DEFAULT_TREES,
) -> list[ModelEvaluation]:
    """Backfill ``num_versions`` model versions, one horizon apart, skipping cutoffs with no history.

    Purchases are read once and the models are fitted concurrently, then evaluated sequentially.
    """
    splits = find_rolling_splits(purchases, num_versions + 1)[::-1]
    evaluations = []
    with _stage_period_features(purchases, splits) as periods:
        train_indices = [i for i in range(num_versions) if not periods[i].isEmpty()]
        fit_tasks = [
            partial(_fit_spend_model, periods[i], settings) for i in train_indices
        ]
        for i, model in zip(
            train_indices,
            run_concurrently(purchases.sparkSession, fit_tasks),
            strict=True,
        ):
            (cutoff,) = periods[i].select(splits[i].cutoff_day.cast("string")).first()
            evaluations.append(
                registry.offer(model, periods[i], periods[i + 1], cutoff, i + 1)
            )
    return evaluations


@contextmanager
def _stage_period_features(
    purchases: DataFrame, splits: Sequence[Split]
) -> Iterator[list[DataFrame]]:
    """Stage each split's features in separate columns, so scanning one period prunes the others."""
    with ExitStack() as stack:
        yield build_feature_snapshots(
            purchases, splits, store=lambda df: stack.enter_context(staged(df))
        )


def _fit_spend_model(period: DataFrame, settings: TreeSettings) -> ValueModels:
    return ValueModels.fit(repartition_for_training(period), [SPEND], settings)


def _evaluate_model(
    model: ValueModels, serving_model: ValueModels | None, test_df: DataFrame
) -> Row:
    spend_col = Labels.of(test_df).spend
    serving_mse = lit(None)
    if serving_model is not None:
        test_df = serving_model.score(test_df).select(
            *FEATURES, spend_col, col("pred_spend").alias("_serving")
        )
        serving_mse = evaluation.mean_squared_error("_serving", spend_col)
    return (
        model.score(test_df)
        .agg(
            count("*"),
            money_sum(spend_col),
            evaluation.variance(spend_col),
            F.sum("pred_spend"),
            evaluation.mean_squared_error("pred_spend", spend_col).alias("new_mse"),
            serving_mse.alias("serving_mse"),
        )
        .first()
    )
