"""Train models on an extract file and publish predictions for every customer."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tillcast import schemas
from tillcast.models.boosting import (
    DEFAULT_TREES,
    TreeSettings,
    ValueModels,
    materialize_training_set,
)
from tillcast.models.evaluation import compute_model_metrics
from tillcast.operators.cleaning import normalize_purchases, filter_undated_lines
from tillcast.operators.rfm import FEATURES, Labels, build_labelled_features
from tillcast.operators.timeline import HORIZON_DAYS, latest_split
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.catalog import Table
from tillcast.sources.csv import (
    validate_destination,
    read_fields,
    screen_csv,
    write_csv,
)
from tillcast.sources.reports import publish_report

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class ScoringOutputs(NamedTuple):
    """Output locations for the predictions CSV, the report and quarantined records."""

    predictions_uri: str
    report: Table
    set_aside_folder: str

    @classmethod
    def under(cls, folder: str, report: Table) -> "ScoringOutputs":
        """The usual layout: ``predictions.csv`` and ``set_aside`` in one folder."""
        return cls(
            files.join(folder, "predictions.csv"),
            report,
            files.join(folder, "set_aside"),
        )


class ScoringResult(NamedTuple):
    """Predictions, in-sample model metrics and a preview of the first rows."""

    predictions: DataFrame
    training_scores: Row
    preview: list[Row]


def preview(predictions: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` predictions, ordered by customer ID."""
    return predictions.orderBy("customer_id").limit(num_rows)


def score_extract(
    spark: SparkSession,
    extract_uri: str,
    outputs: ScoringOutputs,
    add_country: Callable[[DataFrame], DataFrame],
    horizon_days: int = HORIZON_DAYS,
    settings: TreeSettings = DEFAULT_TREES,
) -> ScoringResult:
    """Fit the spend and purchase models on an extract's customers and publish their predictions.

    The extract has no country column, so ``add_country`` supplies one per customer. Predictions are
    in-sample, covering the holdout period used for fitting; see ``plans.forecast`` for forecasts.
    """
    validate_destination(spark, outputs.predictions_uri)
    with screen_csv(read_fields(spark, extract_uri), schemas.EXTRACT) as records:
        quarantine_path = partial(files.join, outputs.set_aside_folder)
        purchases = normalize_purchases(records.accepted)
        split, *_ = run_concurrently(
            spark,
            [
                partial(latest_split, purchases, horizon_days),
                partial(
                    write_csv, records.rejected, quarantine_path("extract_records.csv")
                ),
                partial(
                    write_csv,
                    filter_undated_lines(records.accepted),
                    quarantine_path("undated_lines.csv"),
                ),
            ],
        )
        features = materialize_training_set(
            add_country(build_labelled_features(purchases, split))
        )

    labels = Labels.of(features)
    predictions = (
        ValueModels.fit(features, settings=settings)
        .score(features)
        .select("pred_spend", "pred_prob", "customer_id", *FEATURES, *labels, "country")
    )
    money_cols = ("pred_spend", "price_sum", "price_mean", labels.spend)
    metrics, preview_rows, *_ = run_concurrently(
        spark,
        [
            compute_model_metrics(predictions).first,
            preview(predictions).collect,
            partial(write_csv, predictions, outputs.predictions_uri),
            partial(publish_report, predictions, outputs.report, money_cols),
        ],
    )
    log.info("Training scores: %s", metrics.asDict())
    log.info("First predictions:\n%s", "\n".join(map(str, preview_rows)))
    return ScoringResult(predictions, metrics, preview_rows)
