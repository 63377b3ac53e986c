"""End-to-end refresh pipeline, from the raw purchase file to the published predictions."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from tillcast import schemas
from tillcast.frames import union_all
from tillcast.functions.money import money_sum
from tillcast.models.boosting import DEFAULT_TREES, TreeSettings
from tillcast.operators.enrichment import get_latest_sale_countries, with_home_country
from tillcast.operators.rfm import Labels
from tillcast.operators.timeline import HORIZON_DAYS
from tillcast.plans.exports import export_extract
from tillcast.plans.loading import Manifest, ManifestEntry, load_fields, load_task
from tillcast.plans.normalizing import split_purchase_file
from tillcast.plans.scoring import ScoringOutputs, score_extract
from tillcast.sources import files
from tillcast.sources.catalog import Namespace, Table
from tillcast.sources.csv import read_csv, read_fields

log = logging.getLogger(__name__)

REFINED_TASK = "load_refined"


def run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], object]], journal: str
) -> list[str]:
    """Run steps in order, skipping those completed in ``journal``; return the names of those run.

    A step is marked complete only after it succeeds, so partial output is never reused.
    A failed step is retried once; a second failure propagates and aborts the run.
    """
    completed_steps = files.list_completed_folders(spark, journal)
    pending_steps = [name for name in steps if name not in completed_steps]
    for name in pending_steps:
        log.info("Step %s", name)
        try:
            steps[name]()
        except Exception as error:
            log.warning("Step %s failed and is tried once more: %s", name, error)
            steps[name]()
        files.write_success_marker(spark, files.join(journal, name))
    return pending_steps


@dataclass(frozen=True)
class Refresh:
    """Rebuilds the raw and refined layers, extract and predictions from purchase file ``source``.

    Output files and the journal of completed steps are written to ``folder``. Every step fully
    overwrites its outputs, so it is idempotent.
    """

    spark: SparkSession
    source: str
    folder: str
    raw: Namespace = Namespace("raw")
    refined: Namespace = Namespace("refined")
    reports: Namespace = Namespace("reports")
    horizon_days: int = HORIZON_DAYS
    settings: TreeSettings = DEFAULT_TREES

    def run(self, run_name: str = "") -> list[str]:
        """Run the pipeline, or resume an incomplete run, and return the names of the steps run.

        The last run is resumed if it had the same name and settings and the source is unchanged.
        """
        steps = {
            "create_raw": partial(self.raw.create, self.spark, replace=True),
            "load_raw": self._load_raw,
            "split": self._split,
            "create_refined": partial(self.refined.create, self.spark, replace=True),
            "load_refined": self._load_refined,
            "extract": self._extract,
            "model": self._model,
        }
        # Fail fast on a missing source file, before the existing layers are dropped.
        files.require_existing(self.spark, self.source, "The purchase file")
        journal = self._journal(run_name, steps)
        for layer in (self.raw, self.refined):
            layer.reopen(self.spark)
        return run_steps(self.spark, steps, journal)

    def path(self, *parts: str) -> str:
        """Return the URI of a file in the pipeline's output folder."""
        return files.join(self.folder, *parts)

    @property
    def report(self) -> Table:
        """The table that predictions are published to."""
        return self.reports.table("predictions")

    @property
    def refined_manifest(self) -> Manifest:
        """The manifest of files loaded into the refined layer."""
        stems = enumerate(("sales", "products"), start=1)
        entries = [
            ManifestEntry(REFINED_TASK, number, "", stem, "csv")
            for number, stem in stems
        ]
        return Manifest(self.folder, entries)

    def predictions(self) -> DataFrame:
        """Read the predictions file from the last completed run."""
        spend_col, flag_col = Labels.for_horizon(self.horizon_days)
        schema = StructType.fromDDL(
            "pred_spend double, pred_prob double, customer_id long, recency double, "
            f"frequency long, price_sum double, price_mean double, {spend_col} double, {flag_col} int, "
            "country string"
        )
        return read_csv(self.spark, self.path("predictions.csv"), schema)

    def control_totals(self) -> DataFrame:
        """Read back each output's row count, customer count and price total to reconcile runs."""
        total_spend = col("price_sum") + col(
            Labels.for_horizon(self.horizon_days).spend
        )
        outputs = {
            "raw.original_data": self.raw.table("original_data").read(self.spark),
            "sales.csv": read_csv(self.spark, self.path("sales.csv"), schemas.SALES),
            "products.csv": read_csv(
                self.spark, self.path("products.csv"), schemas.PRODUCTS
            ),
            "refined.sales": self.refined.table("sales").read(self.spark),
            "refined.products": self.refined.table("products").read(self.spark),
            "clv_data": read_csv(
                self.spark, self.path("clv_data.csv"), schemas.EXTRACT
            ),
            "predictions": self.predictions().withColumn("price", total_spend),
        }
        return union_all(_totals(name, output) for name, output in outputs.items())

    def _journal(self, run_name: str, steps: Collection[str]) -> str:
        """Return the journal path to resume from, or create one. Journals are numbered by run."""
        source_fingerprint = files.compute_fingerprint(self.spark, self.source)
        inputs = repr(
            (
                run_name,
                source_fingerprint,
                self.raw,
                self.refined,
                self.horizon_days,
                self.settings,
            )
        )
        input_hash = hashlib.sha256(inputs.encode()).hexdigest()[:16]
        previous_runs = files.list_folder(self.spark, self.path("journal"), "run-*-*")
        last_run = max(previous_runs, default="run-0-")
        _, last_run_number, last_input_hash = last_run.split("-")
        journal = self.path("journal", last_run)
        completed_steps = files.list_completed_folders(self.spark, journal)
        if last_input_hash != input_hash or set(steps) <= set(completed_steps):
            journal = self.path(
                "journal", f"run-{int(last_run_number) + 1:09d}-{input_hash}"
            )
            files.ensure_folder(self.spark, journal)
        return journal

    def _load_raw(self) -> None:
        purchases = read_fields(self.spark, self.source)
        load_fields(purchases, self.raw.table("original_data"), schemas.PURCHASE_LINES)

    def _split(self) -> None:
        sales_path = self.path("sales.csv")
        products_path = self.path("products.csv")
        rejects_path = self.path("set_aside", "purchase_records.csv")
        table = self.raw.table("original_data")
        # Revalidate the raw layer's rejects: the split accepts strings too long for that layer.
        rejected_df = table.rejects.read(self.spark).drop(
            "reject_reason", "reject_column"
        )
        split_purchase_file(
            rejected_df,
            sales_path,
            products_path,
            rejects_path,
            loaded=table.read(self.spark),
        )

    def _load_refined(self) -> None:
        load_task(self.spark, self.refined_manifest, REFINED_TASK, self.refined)

    def _extract(self) -> None:
        export_extract(self.spark, self.refined, self.path("clv_data.csv"))

    def _model(self) -> None:
        countries = get_latest_sale_countries(
            self.refined.table("sales").read(self.spark)
        )
        score_extract(
            self.spark,
            self.path("clv_data.csv"),
            ScoringOutputs.under(self.folder, self.report),
            partial(with_home_country, countries=countries),
            self.horizon_days,
            self.settings,
        )


def _totals(name: str, output: DataFrame) -> DataFrame:
    aggregations = [lit(name).alias("output_name"), count("*").alias("row_count")]
    if "customer_id" in output.columns:
        aggregations.append(count_distinct("customer_id").alias("customers"))
    if "price" in output.columns:
        aggregations.append(money_sum("price").alias("price_total"))
    return output.agg(*aggregations)
