"""Load the CSV files listed in a manifest into a namespace's tables."""

import logging
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.errors import MissingInputError, UnknownTaskError
from tillcast.frames import collect_settings, require_columns, small_frame
from tillcast.operators.cleaning import zero_fill
from tillcast.operators.csv_checks import schema_to_ddl
from tillcast.schemas import FILE_SCHEMAS, MAX_TEXT_LENGTH
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.catalog import Namespace, Table
from tillcast.sources.csv import (
    REJECT_REASON_COL,
    parse_and_validate_fields,
    read_fields,
    get_rejected_records,
)

log = logging.getLogger(__name__)


class ManifestEntry(NamedTuple):
    """One file in a load task. The file stem, ``prefix_filename``, is the target table name."""

    task: str
    entry_no: int
    dirpath: str
    prefix_filename: str
    file_extension: str

    @property
    def path(self) -> str:
        """The file path, relative to the manifest root."""
        return f"{self.dirpath}{self.prefix_filename}.{self.file_extension}"


class Manifest:
    """The ordered input files under ``root`` for each load task.

    If ``delivered`` is given, an entry is treated as missing unless its exact path is listed there.
    """

    def __init__(
        self,
        root: str,
        entries: Iterable[ManifestEntry],
        delivered: Container[str] | None = None,
    ):
        self.root = root
        self.entries = sorted(set(entries))
        self._delivered = delivered

    @classmethod
    def from_table(
        cls, root: str, config_df: DataFrame, delivered: Container[str] | None = None
    ) -> "Manifest":
        """Build a manifest from a DataFrame with a column for each ``ManifestEntry`` field."""
        require_columns(config_df, ManifestEntry._fields, "the load manifest")
        rows = collect_settings(
            config_df.select(*ManifestEntry._fields), "The load manifest"
        )
        return cls(root, map(ManifestEntry._make, rows), delivered)

    def has_file(self, spark: SparkSession, entry: ManifestEntry) -> bool:
        """Return whether an entry's file has been delivered and exists."""
        is_delivered = self._delivered is None or entry.path in self._delivered
        return is_delivered and files.exists(spark, files.join(self.root, entry.path))

    def locate(self, spark: SparkSession, entry: ManifestEntry) -> str:
        """Return the URI of an entry's file. Raise ``MissingInputError`` if it is missing."""
        uri = files.join(self.root, entry.path)
        if not self.has_file(spark, entry):
            raise MissingInputError(f"The CSV file does not exist: {uri}")
        return uri

    @property
    def tasks(self) -> list[str]:
        """The names of all tasks."""
        return sorted({entry.task for entry in self.entries})

    def entries_of(self, task: str) -> list[ManifestEntry]:
        """Return a task's entries. Raise ``UnknownTaskError`` if it has none."""
        if task not in self.tasks:
            raise UnknownTaskError(
                f"There is no load task {task!r}; the tasks are {self.tasks}"
            )
        return [entry for entry in self.entries if entry.task == task]


class TableLoadResult(NamedTuple):
    """The result of loading one file. Stored and rejected rows sum to the input record count."""

    table: Table
    schema: StructType
    stored_rows: int
    rejected_rows: int


def load_fields(
    raw_df: DataFrame, table: Table, schema: StructType | None = None
) -> TableLoadResult:
    """Overwrite ``table`` with CSV records, cast to ``schema`` or to an inferred schema.

    Missing fields are filled with zero. Records that are malformed, have type mismatches or exceed
    the text length limit are written to ``table.rejects`` with a reject reason.
    """
    validated_df = zero_fill(parse_and_validate_fields(raw_df, schema, MAX_TEXT_LENGTH))
    counts = table.replace_unmarked(
        validated_df,
        REJECT_REASON_COL,
        lambda df: table.rejects.replace(get_rejected_records(df)),
    )
    log.info("Loaded %s: %d row(s) stored, %d rejected", table, *counts)
    return TableLoadResult(table, validated_df.drop(REJECT_REASON_COL).schema, *counts)


def _load_entries(
    spark: SparkSession,
    manifest: Manifest,
    task: str,
    namespace: Namespace,
    schemas: Mapping[str, StructType],
) -> Iterator[TableLoadResult]:
    """Load a task's files concurrently. If one is missing, load those before it and then raise."""

    def load_file(table_name: str, uri: str) -> TableLoadResult:
        return load_fields(
            read_fields(spark, uri),
            namespace.table(table_name),
            schemas.get(table_name),
        )

    pending_loads = {}
    for entry in manifest.entries_of(task):
        table_name = entry.prefix_filename
        # Files that target the same table are loaded sequentially.
        if table_name in pending_loads or not manifest.has_file(spark, entry):
            yield from run_concurrently(spark, pending_loads.values())
            pending_loads = {}
        pending_loads[table_name] = partial(
            load_file, table_name, manifest.locate(spark, entry)
        )
    yield from run_concurrently(spark, pending_loads.values())


def load_task(
    spark: SparkSession,
    manifest: Manifest,
    task: str,
    namespace: Namespace,
    replace: bool = False,
    schemas: Mapping[str, StructType] = FILE_SCHEMAS,
) -> list[TableLoadResult]:
    """Load a task's files in order, raising ``MissingInputError`` at the first missing file.

    With ``replace``, the namespace is dropped first to remove stale tables, but only after checking
    that all files exist. The schema is inferred for files whose stem is not in ``schemas``.
    """
    entries = manifest.entries_of(task)
    for entry in entries if replace else ():
        manifest.locate(spark, entry)
    namespace.create(spark, replace)
    return list(_load_entries(spark, manifest, task, namespace, schemas))


def load_all_tasks(
    spark: SparkSession, manifest: Manifest, get_namespace: Callable[[str], Namespace]
) -> DataFrame:
    """Load each task into its own namespace with inferred schemas and return per-entry statuses.

    A missing file stops only its own task: tables already loaded are kept, and later entries are
    marked 'skipped'. Stored row counts are read back from the target tables.
    """

    def run_task(task: str) -> list[tuple]:
        namespace, entries, outcomes = (
            get_namespace(task),
            manifest.entries_of(task),
            [],
        )
        namespace.create(spark)
        try:
            for result in _load_entries(spark, manifest, task, namespace, {}):
                stored_count = result.table.read(spark).count()
                outcomes.append(
                    (
                        "loaded",
                        schema_to_ddl(result.schema),
                        stored_count,
                        result.rejected_rows,
                    )
                )
        except MissingInputError as error:
            log.warning("Task %s stopped: %s", task, error)
            outcomes.append(("missing", None, None, None))
        outcomes += [("skipped", None, None, None)] * (len(entries) - len(outcomes))
        return [
            (task, e.entry_no, e.prefix_filename, *o) for e, o in zip(entries, outcomes)
        ]

    reports = run_concurrently(
        spark, [partial(run_task, task) for task in manifest.tasks]
    )
    return small_frame(
        spark,
        [row for report in reports for row in report],
        "task string, entry_no long, table_name string, status string, ddl string, "
        "stored_rows long, rejected_rows long",
    )
