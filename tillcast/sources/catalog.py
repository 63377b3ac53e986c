"""Namespace and table management for the Spark session catalog."""

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nvl2
from pyspark.sql.types import StructType

from tillcast.errors import ConfigurationError, IncompleteWriteError
from tillcast.frames import column, observe_row_count, quote_identifier, require_columns
from tillcast.operators.screening import build_narrowing_rules, validate_rows
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.slots import SlotStore, SlotVersion

_PARTITION_COL = "_part"
# The unsuffixed directory is the managed table location, which the catalog deletes on drop.
_VERSIONS = ".versions"


class LoadCounts(NamedTuple):
    """Counts of the rows written and rejected by a load."""

    stored: int
    rejected: int


def to_catalog_name(text: str) -> str:
    """Convert ``text`` to a valid catalog name, adding a hash if altered to avoid collisions."""
    name = re.sub(r"[^a-z0-9_]", "_", text.lower())
    if name and name == text:
        return name
    return f"{name}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"


@dataclass(frozen=True)
class Namespace:
    """A catalog database, such as the raw layer, stored in the warehouse or at ``location``."""

    name: str
    location: str | None = None

    def table(self, name: str) -> "Table":
        """Return a reference to a table in this namespace. The table need not exist yet."""
        return Table(self, to_catalog_name(name))

    def create(self, spark: SparkSession, replace: bool = False) -> None:
        """Create the database if missing. With ``replace``, drop it and its tables first."""
        quoted_name = quote_identifier(self.name)
        if replace:
            spark.sql(f"DROP DATABASE IF EXISTS {quoted_name} CASCADE")
        if self.location is None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name}")
        else:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION :at",
                {"at": self.location},
            )
        if not spark.catalog.databaseExists(quoted_name):
            raise IncompleteWriteError(
                f"The catalog does not list the new namespace {self.name}"
            )

    def folder(self, spark: SparkSession) -> str:
        """Return the database's location URI."""
        return spark.catalog.getDatabase(quote_identifier(self.name)).locationUri

    def replace_tables(
        self,
        df: DataFrame,
        table_name: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace the tables in ``table_columns`` with one write partitioned by ``table_name``."""
        spark = df.sparkSession
        slots = SlotStore(
            spark, files.join(self.folder(spark), "-".join(table_columns) + ".shared")
        )
        slot_dir = slots.free(slots.versions()[-1:])
        uris = _write_partitions(df, slot_dir, table_name, table_columns)

        def register_table(name: str, uri: str) -> None:
            self.table(name).point_at(
                spark, uri, df.select(*map(column, table_columns[name])).schema
            )

        run_concurrently(
            spark, [partial(register_table, *args) for args in zip(table_columns, uris)]
        )
        slots.commit(slot_dir)

    def reopen(self, spark: SparkSession) -> None:
        """Re-register committed tables, as the default catalog does not persist across sessions."""
        self.create(spark)
        for dir_name in files.list_folder(spark, self.folder(spark), f"*{_VERSIONS}"):
            table = self.table(dir_name.removesuffix(_VERSIONS))
            if not table.exists(spark) and (versions := table.slots(spark).versions()):
                table.switch_to(spark, versions[-1])


@dataclass(frozen=True)
class Table:
    """A table in a namespace. ``str(table)`` returns its quoted, fully qualified name."""

    namespace: Namespace
    name: str

    def __str__(self) -> str:
        return f"{quote_identifier(self.namespace.name)}.{quote_identifier(self.name)}"

    @property
    def rejects(self) -> "Table":
        """The quarantine table for records rejected while loading this table."""
        return Table(self.namespace, f"{self.name}__rejected")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists in the catalog."""
        return spark.catalog.tableExists(str(self))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        return spark.table(str(self))

    def slots(self, spark: SparkSession) -> SlotStore:
        """Return the slot store holding the table's current and previous versions."""
        return SlotStore(
            spark, files.join(self.namespace.folder(spark), self.name + _VERSIONS)
        )

    def replace(
        self, df: DataFrame, file_format: str = "parquet", **options: object
    ) -> int:
        """Overwrite the table's data and schema with ``df`` and return the row count.

        The previous version stays readable until the new one is committed, even if the write fails.
        """
        spark, (observed_df, get_row_count) = df.sparkSession, observe_row_count(df)
        slot_dir = self._free_slot(spark)
        observed_df.write.save(slot_dir, file_format, "overwrite", **options)
        self._commit(spark, slot_dir, df.schema, source=file_format, options=options)
        return get_row_count()

    def replace_unmarked(
        self, df: DataFrame, reject_col: str, write_rejects: Callable[[DataFrame], int]
    ) -> LoadCounts:
        """Like ``replace``, but keep only the rows where ``reject_col`` is null.

        ``df`` is computed and written once; rejected rows are read back for ``write_rejects``.
        """
        spark, (observed_df, get_row_count) = df.sparkSession, observe_row_count(df)
        slot_dir = self._free_slot(spark)
        partition_expr = nvl2(reject_col, lit("aside"), lit("kept"))
        valid_uri, rejected_uri = _write_partitions(
            observed_df, slot_dir, partition_expr, ["kept", "aside"]
        )
        rejected_count = write_rejects(
            spark.read.schema(df.schema).parquet(rejected_uri)
        )
        self._commit(spark, slot_dir, df.drop(reject_col).schema, uri=valid_uri)
        return LoadCounts(get_row_count() - rejected_count, rejected_count)

    def _free_slot(self, spark: SparkSession) -> str:
        slots = self.slots(spark)
        return slots.free(slots.versions()[-1:])

    def _emptied_slot(self, spark: SparkSession) -> str:
        slot_dir = self._free_slot(spark)
        spark.range(0).write.parquet(slot_dir, "overwrite")
        return slot_dir

    def _commit(
        self, spark: SparkSession, slot_dir: str, schema: StructType, **metadata
    ) -> None:
        defaults = {
            "uri": slot_dir,
            "source": "parquet",
            "columns": schema.jsonValue(),
            "options": {},
        }
        self.switch_to(spark, self.slots(spark).commit(slot_dir, **defaults | metadata))

    def switch_to(self, spark: SparkSession, version: SlotVersion) -> None:
        """Recreate the table's catalog entry to point at ``version``."""
        metadata = version.facts
        spark.sql(f"DROP TABLE IF EXISTS {self}")
        spark.catalog.createTable(
            str(self),
            metadata["uri"],
            metadata["source"],
            StructType.fromJson(metadata["columns"]),
            **{name: str(value) for name, value in metadata["options"].items()},
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` by column name, creating the table if needed, and return the row count."""
        if not self.exists(df.sparkSession):
            return self.replace(df)
        observed_df, get_row_count = observe_row_count(df)
        column_names = self.read(df.sparkSession).columns
        observed_df.select([column(name) for name in column_names]).write.insertInto(
            str(self)
        )
        return get_row_count()

    def create(self, spark: SparkSession, schema_ddl: str) -> None:
        """Create or replace it as an empty table, from DDL such as 'id INT, name VARCHAR(20)'."""
        self._commit(spark, self._emptied_slot(spark), StructType.fromDDL(schema_ddl))

    def point_at(self, spark: SparkSession, uri: str, schema: StructType) -> None:
        """Replace the table with an external table reading ``schema`` from Parquet at ``uri``."""
        self._commit(spark, self._emptied_slot(spark), schema, uri=uri)

    def register(self, spark: SparkSession, uri: str) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        spark.catalog.createTable(str(self), path=uri, source="parquet")

    def declared_schema(self, spark: SparkSession) -> StructType:
        """Return the table schema with CHAR/VARCHAR lengths, which a DataFrame's schema drops."""
        column_types = {
            name: sql_type
            for name, sql_type, _ in spark.sql(f"DESCRIBE {self}").collect()
        }
        column_names = self.read(spark).columns
        return StructType.fromDDL(
            ", ".join(
                f"{quote_identifier(name)} {column_types[name]}"
                for name in column_names
            )
        )


def _write_partitions(
    df: DataFrame, output_dir: str, partition_expr: Column, values: Iterable[str]
) -> list[str]:
    """Write ``df`` partitioned by ``partition_expr`` and return partition URIs for ``values``."""
    writer = df.withColumn(_PARTITION_COL, partition_expr).write.partitionBy(
        _PARTITION_COL
    )
    writer.option("partitionOverwriteMode", "static").parquet(output_dir, "overwrite")
    uris = [files.join(output_dir, f"{_PARTITION_COL}={value}") for value in values]
    for uri in uris:
        files.ensure_folder(df.sparkSession, uri)
    return uris


def append_rows(df: DataFrame, table: Table, batch_name: str) -> LoadCounts:
    """Append the table's columns from ``df`` by name, without truncation or overflow.

    Rows that do not fit the table's column types are appended to ``table.rejects`` instead, with
    the rejection reason and ``batch_name``.
    """
    spark = df.sparkSession
    if not table.exists(spark):
        raise ConfigurationError(f"There is no table {table} to append to")
    target_schema = table.declared_schema(spark)
    require_columns(df, target_schema.names, f"the rows for {table}")
    df = df.select([column(name) for name in target_schema.names])
    valid_df, rejected_df = validate_rows(
        df, build_narrowing_rules(df.schema, target_schema)
    )
    cast_columns = [
        column(field.name).cast(field.dataType) for field in table.read(spark).schema
    ]
    append_actions = [
        partial(table.append, valid_df.select(cast_columns)),
        partial(table.rejects.append, rejected_df.withColumn("batch", lit(batch_name))),
    ]
    return LoadCounts(*run_concurrently(spark, append_actions))
