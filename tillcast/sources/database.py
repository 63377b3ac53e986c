"""JDBC access to relational database tables."""

import os
import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import ConfigurationError, IncompleteWriteError
from tillcast.session import is_local_mode

# Under this prefix, ``url`` is the JDBC URL and ``numPartitions`` is the connection limit.
# All other keys become connection properties.
SETTINGS_PREFIX = "spark.tillcast.jdbc."
MAX_CONNECTIONS = 16
JDBC_FETCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS

    @classmethod
    def from_session(cls, spark: SparkSession, name: str = "refined") -> "Database":
        """Create a ``Database`` from the session's ``spark.tillcast.jdbc.*`` settings.

        ``name`` replaces ``{database}`` in the URL. If no URL is set, a local session falls back
        to an in-memory Derby database with that name, isolated from other sessions.
        """
        if not re.fullmatch(r"\w+", name):
            raise ConfigurationError(f"{name!r} is no name for a database")
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        max_connections = int(settings.pop("numPartitions", MAX_CONNECTIONS))
        if "url" in settings:
            url = settings.pop("url").replace("{database}", name)
            return cls(spark, url, settings, max_connections)
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"Set {SETTINGS_PREFIX}url to a database that executors reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", os.devnull
        )
        url = (
            f"jdbc:derby:memory:{spark._jsparkSession.sessionUUID()}_{name};create=true"
        )
        return cls(
            spark,
            url,
            settings,
            min(max_connections, spark.sparkContext.defaultParallelism),
        )

    def quote(self, name: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(self._stored_name(name))

    def replace_table(self, df: DataFrame, table: str) -> int:
        """Drop and recreate ``table``, insert ``df`` in batches, and return the row count.

        Each task inserts in one transaction, but losing an executor just after a commit retries the
        task and duplicates its rows. The row count is therefore checked, and a mismatch triggers
        a full reload.
        """
        expected_count = df.count()
        df = df.toDF(*map(self._stored_name, df.columns))
        writer = df.write.options(
            batchsize=JDBC_FETCH_SIZE, numPartitions=self.max_connections
        )
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            actual_count = self.count(table)
            if actual_count == expected_count:
                return actual_count
        raise IncompleteWriteError(
            f"The table {table} holds {actual_count} rows instead of {expected_count}"
        )

    def count(self, table: str) -> int:
        """Return the row count of ``table``, computed in the database."""
        return self.query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0]

    def create_index(self, table: str, column: str) -> None:
        """Index one column. Spark's JDBC source runs only queries, so this connects directly."""
        with self._connect() as connection:
            statement = (
                f"CREATE INDEX {table}_{column} ON {table} ({self.quote(column)})"
            )
            connection.createStatement().executeUpdate(statement)

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Run a query in the database and return its full result.

        Given a zero-based ``partition_column`` in the result, each connection reads one partition.
        """
        partition_args = (
            ()
            if partition_column is None
            else (partition_column, 0, self.max_connections, self.max_connections)
        )
        # The newline keeps a trailing SQL comment from commenting out the closing parenthesis.
        result = self.spark.read.option("fetchsize", JDBC_FETCH_SIZE).jdbc(
            self.url,
            f"({sql}\n) query_result",
            *partition_args,
            properties=dict(self.properties),
        )
        if self._folds_to_upper_case:
            column_names = [
                name.lower() if name.isupper() else name for name in result.columns
            ]
            return result.toDF(*column_names)
        return result

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @cached_property
    def _folds_to_upper_case(self) -> bool:
        with self._connect() as connection:
            return connection.getMetaData().storesUpperCaseIdentifiers()

    def _stored_name(self, name: str) -> str:
        """Normalize a column name's case so that SQL can reference it unquoted."""
        return name.upper() if self._folds_to_upper_case else name
