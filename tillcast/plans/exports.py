"""Export results to the data lake or to report tables."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.errors import (
    DestinationError,
    MissingNameError,
    UnknownHostError,
    UnknownTaskError,
)
from tillcast.frames import collect_settings, require_columns, small_frame
from tillcast.operators.extract import build_extract, sort_extract
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.catalog import Namespace, Table, to_catalog_name
from tillcast.sources.csv import validate_destination, read_csv, write_csv
from tillcast.sources.reports import publish_report, read_report
from tillcast.sources.workspace import staged

log = logging.getLogger(__name__)

OBJECT_STORE_HOST = "s3"
REPORT_HOST = "gsheet"

_REJECT_REASONS = {UnknownHostError: "unknown_host", MissingNameError: "missing_name"}


def build_refined_extract(spark: SparkSession, refined: Namespace) -> DataFrame:
    """Build the extract from a namespace's ``sales`` and ``products`` tables."""
    sales, products = (
        refined.table(name).read(spark) for name in ("sales", "products")
    )
    return build_extract(sales, products)


def export_extract(spark: SparkSession, refined: Namespace, uri: str | None) -> int:
    """Overwrite the CSV at ``uri`` with the extract and return the row count.

    Rows are sorted by customer and date.
    """
    validate_destination(spark, uri)
    row_count = write_csv(sort_extract(build_refined_extract(spark, refined)), uri)
    log.info("Exported %d row(s) from %s to %s", row_count, refined.name, uri)
    return row_count


class ExportTarget(NamedTuple):
    """Destination config for an export task. ``host`` selects which pair of name fields is used."""

    task: str
    entry_no: int
    host: str | None
    bucket_name: str | None = None
    object_name: str | None = None
    spread_sheet_id: str | None = None
    worksheet_name: str | None = None

    def names(self) -> tuple[str, str]:
        """Return (bucket, object) or (workbook, sheet). Raise if the target is invalid."""
        if self.host == OBJECT_STORE_HOST:
            names = self.bucket_name, self.object_name
        elif self.host == REPORT_HOST:
            names = self.spread_sheet_id, self.worksheet_name
        else:
            raise UnknownHostError(
                f"Task {self.task} has the unknown host {self.host!r}"
            )
        if not all(names):
            raise MissingNameError(
                f"Task {self.task} needs two names for {self.host}: {names}"
            )
        return names


def read_export_targets(config_df: DataFrame) -> dict[str, ExportTarget]:
    """Map each task to its export target, using the row with the lowest ``entry_no``."""
    require_columns(config_df, ("task", "entry_no", "host"), "the export targets")
    target_cols = [name for name in config_df.columns if name in ExportTarget._fields]
    rows = collect_settings(config_df.select(target_cols), "The list of export targets")
    rows_desc = sorted(rows, key=lambda row: row.entry_no, reverse=True)
    return {row.task: ExportTarget(**row.asDict()) for row in rows_desc}


def _warehouse_namespace(workbook: str) -> Namespace:
    return Namespace(to_catalog_name(workbook))


def _object_path(bucket: str, object_name: str) -> str:
    """Build an object's path, escaping empty, ``.`` and ``..`` segments with a tilde."""
    parts = f"{bucket}/{object_name}".split("/")
    return "/".join(
        f"~{part}" if part.lstrip("~") in ("", ".", "..") else part for part in parts
    )


def _has_nested_path(uri: str, destinations: Iterable[str | Table]) -> bool:
    """Return whether ``uri`` contains or is nested under another destination.

    Overwriting the parent path would delete the nested output.
    """
    uris = (other for other in destinations if isinstance(other, str))
    return any(
        other.startswith(f"{uri}/") or uri.startswith(f"{other}/") for other in uris
    )


@dataclass(frozen=True)
class Exporter:
    """Routes a DataFrame to its export destination by task name.

    Buckets are resolved directly under ``object_store``, which can also be a directory.
    ``workbook_namespace`` maps a workbook to the namespace that holds its reports.
    """

    targets: dict[str, ExportTarget]
    object_store: str = "s3a://"
    workbook_namespace: Callable[[str], Namespace] = _warehouse_namespace

    def destination(self, task: str) -> str | Table:
        """Return a task's URI or report table. Raise for an unknown task or invalid target."""
        if task not in self.targets:
            known_tasks = sorted(self.targets)
            raise UnknownTaskError(
                f"There is no export task {task!r}; the tasks are {known_tasks}"
            )
        container, name = self.targets[task].names()
        if self.targets[task].host == REPORT_HOST:
            return self.workbook_namespace(container).table(name)
        return files.safe_join(self.object_store, _object_path(container, name))

    def export(self, task: str, df: DataFrame) -> int:
        """Overwrite the task's destination with ``df`` and return the row count."""
        destination = self.destination(task)
        if isinstance(destination, Table):
            return publish_report(df, destination).rows
        return write_csv(df, destination)

    def read_back(
        self, spark: SparkSession, task: str, schema: StructType
    ) -> DataFrame:
        """Read the task's destination. ``schema`` is the schema of the exported DataFrame."""
        destination = self.destination(task)
        if isinstance(destination, Table):
            return read_report(spark, destination)
        return read_csv(spark, destination, schema)

    def export_all(self, df: DataFrame) -> DataFrame:
        """Run all export tasks and return a status report. Rejected tasks do not block others."""
        spark = df.sparkSession
        status_rows = []
        destinations = {}
        for task in sorted(self.targets):
            try:
                destination = self.destination(task)
                if isinstance(destination, str):
                    validate_destination(spark, destination)
                    if _has_nested_path(destination, destinations.values()):
                        raise DestinationError(
                            f"{destination} overlaps another task's object"
                        )
                destinations[task] = destination
            except DestinationError as error:
                log.warning("Task %s is refused: %s", task, error)
                status = _REJECT_REASONS.get(type(error), "refused")
                status_rows.append((task, self.targets[task].host, status, None, None))

        def export_and_count(task: str, export_df: DataFrame) -> int:
            self.export(task, export_df)
            return self.read_back(spark, task, export_df.schema).count()

        # Deduplicate tasks by destination to avoid concurrent writes to the same location.
        writers = {destination: task for task, destination in destinations.items()}
        with staged(df) as staged_df:
            export_jobs = [
                partial(export_and_count, task, staged_df) for task in writers.values()
            ]
            row_counts = dict(
                zip(writers, run_concurrently(spark, export_jobs), strict=True)
            )
        for task, destination in destinations.items():
            host = self.targets[task].host
            names = self.targets[task].names()
            status_rows.append(
                (task, host, "written", "/".join(names), row_counts[destination])
            )
        return small_frame(
            spark,
            status_rows,
            "task string, host string, status string, destination string, rows_written long",
        )
