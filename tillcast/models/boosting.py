"""Gradient-boosted trees that predict spend and purchases from the four RFM features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from tillcast.errors import ConfigurationError, MissingInputError, NoHistoryError
from tillcast.frames import require_columns
from tillcast.models.cells import WEIGHT_COL, aggregate_into_cells
from tillcast.operators.rfm import FEATURES, Labels
from tillcast.session import materialize, run_concurrently, get_shuffle_partitions
from tillcast.sources import files

BUY_THRESHOLD = 0.5
# Below this size, a task's scheduling overhead exceeds its compute time per tree level.
CUSTOMERS_PER_TASK = 30_000
# Each task adds shuffle and result overhead at every level of every tree. Above this task count,
# customers are aggregated into cells, and tasks grow to CELLS_PER_TASK before more are added.
SMALL_DATASET_TASKS = 8
CELLS_PER_TASK = 250_000

_FEATURE_VECTOR_COL = "_feature_vector"


@dataclass(frozen=True)
class Target:
    """A model's label, output column and seed, and whether predictions are clamped to [0, 1]."""

    label: Literal["spend", "flag"]
    output: str
    seed: int
    is_probability: bool = False


SPEND = Target("spend", "pred_spend", seed=42)
FLAG = Target("flag", "pred_flag", seed=42)
PURCHASE = Target("flag", "pred_prob", seed=123, is_probability=True)
_TARGETS = {target.output: target for target in (SPEND, FLAG, PURCHASE)}


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Each level of each tree takes one pass over the training data.

    Use the tuning and learning curve jobs to measure the benefit of more or deeper trees.
    """

    trees: int = 20
    max_depth: int = 6
    learning_rate: float = 0.3
    max_bins: int = 256

    def __post_init__(self):
        if (
            self.trees < 1
            or not 0 <= self.max_depth <= 30
            or not 0 < self.learning_rate <= 1
        ):
            raise ConfigurationError(f"These trees cannot be fitted: {self}")


DEFAULT_TREES = TreeSettings()


def materialize_training_set(features: DataFrame) -> DataFrame:
    """Materialize labelled features for iterative training; raise ``NoHistoryError`` if empty."""
    return repartition_for_training(materialize(features))


def repartition_for_training(features: DataFrame) -> DataFrame:
    """Repartition already materialized labelled features for deterministic training.

    Row order affects split-point sampling and how near ties between splits are resolved.
    Partitioning and sorting by customer gives the same trees for the same features, regardless of
    storage layout or upstream job. Cells do not depend on row order, so the input is returned
    unchanged if even a fold with a third of the customers would be aggregated into cells.
    """
    num_customers = features.count()
    if not num_customers:
        raise NoHistoryError("No customer has a dated purchase on or before the cutoff")
    if _should_bin_features(num_customers // 3):
        return features
    max_partitions = get_shuffle_partitions(features.sparkSession)
    num_partitions = min(math.ceil(num_customers / CUSTOMERS_PER_TASK), max_partitions)
    partitioned = features.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    return materialize(partitioned)


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the unscaled features into the models' input vector column."""
    require_columns(df, FEATURES, "the feature table")
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol=_FEATURE_VECTOR_COL
    ).transform(df)


def _should_bin_features(num_customers: int) -> bool:
    return num_customers > SMALL_DATASET_TASKS * CUSTOMERS_PER_TASK


def _prepare_training_input(
    features: DataFrame, label_cols: Sequence[str], max_bins: int
) -> tuple[DataFrame, dict]:
    """Return the training rows (customers or weighted cells) and matching estimator parameters."""
    num_customers = features.count()
    if not _should_bin_features(num_customers):
        return features, {"maxBins": max_bins}
    require_columns(features, FEATURES, "the feature table")
    cells = materialize(
        aggregate_into_cells(features, num_customers, label_cols, max_bins)
    )
    num_cells = cells.count()
    min_partitions = min(math.ceil(num_cells / CUSTOMERS_PER_TASK), SMALL_DATASET_TASKS)
    num_partitions = max(min_partitions, math.ceil(num_cells / CELLS_PER_TASK))
    partitioned = cells.repartition(
        min(num_partitions, get_shuffle_partitions(cells.sparkSession)), *FEATURES
    )
    # MLlib samples maxBins squared rows for split points and must see every feature level. Raising
    # maxBins is safe because it never creates more bins than there are levels.
    estimator_params = {
        "weightCol": WEIGHT_COL,
        "maxBins": max(max_bins, math.isqrt(num_cells) + 1),
    }
    return materialize(partitioned.sortWithinPartitions(*FEATURES)), estimator_params


@dataclass(frozen=True)
class ValueModels:
    """One fitted ensemble per target. All use squared-error loss, including the purchase model."""

    ensembles: Mapping[Target, GBTRegressionModel]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        targets: Sequence[Target] = (SPEND, PURCHASE),
        settings: TreeSettings = DEFAULT_TREES,
    ) -> "ValueModels":
        """Fit one model per target concurrently on the output of ``materialize_training_set``."""
        return cls.fit_depths(features, [settings.max_depth], targets, settings)[0]

    @classmethod
    def fit_depths(
        cls,
        features: DataFrame,
        depths: Sequence[int],
        targets: Sequence[Target] = (SPEND, PURCHASE),
        settings: TreeSettings = DEFAULT_TREES,
    ) -> list["ValueModels"]:
        """Fit models for each depth concurrently, preparing the training input only once."""
        candidates = [replace(settings, max_depth=depth) for depth in depths]
        label_cols = {
            target: getattr(Labels.of(features), target.label) for target in targets
        }
        train_df, estimator_params = _prepare_training_input(
            features, sorted(set(label_cols.values())), settings.max_bins
        )
        vectors = with_feature_vector(train_df)
        estimators = [
            GBTRegressor(
                featuresCol=_FEATURE_VECTOR_COL,
                labelCol=label_cols[target],
                predictionCol=target.output,
                lossType="squared",
                seed=target.seed,
                maxIter=settings.trees,
                maxDepth=candidate.max_depth,
                # MLlib's gradient of the squared error is twice the residual.
                stepSize=settings.learning_rate / 2,
                **estimator_params,
            )
            for candidate in candidates
            for target in targets
        ]
        fit_tasks = [partial(estimator.fit, vectors) for estimator in estimators]
        ensembles = run_concurrently(features.sparkSession, fit_tasks)
        # The models are evaluated on customer rows, which have no weight column.
        for ensemble in ensembles:
            ensemble.clear(ensemble.weightCol)
        fitted = iter(ensembles)
        return [cls({target: next(fitted) for target in targets}) for _ in candidates]

    def score(self, features: DataFrame) -> DataFrame:
        """Add each model's prediction column to a DataFrame containing the four features."""
        scored = with_feature_vector(features)
        for target, ensemble in self.ensembles.items():
            scored = ensemble.transform(scored)
            if target.is_probability:
                clamped = greatest(lit(0.0), least(col(target.output), lit(1.0)))
                scored = scored.withColumn(target.output, clamped)
        return scored.drop(_FEATURE_VECTOR_COL)

    def save(self, spark: SparkSession, folder: str) -> str:
        """Save the models as a new version in ``folder`` and return its URI.

        The version is marked complete only after all models have been written.
        """
        version_uri = files.join(folder, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        save_tasks = [
            partial(ensemble.save, files.join(version_uri, target.output))
            for target, ensemble in self.ensembles.items()
        ]
        run_concurrently(spark, save_tasks)
        files.write_success_marker(spark, version_uri)
        return version_uri

    @staticmethod
    def are_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a complete model version."""
        return bool(files.list_completed_folders(spark, folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ValueModels":
        """Load the latest complete model version from ``folder``."""
        versions = files.list_completed_folders(spark, folder)
        if not versions:
            raise MissingInputError(f"No models have been saved in {folder}")
        version_uri = files.join(folder, versions[-1])
        saved_outputs = files.list_folder(spark, version_uri)
        targets = [
            target for output, target in _TARGETS.items() if output in saved_outputs
        ]
        load_tasks = [
            partial(GBTRegressionModel.load, files.join(version_uri, t.output))
            for t in targets
        ]
        return cls(dict(zip(targets, run_concurrently(spark, load_tasks), strict=True)))
