"""Helpers for running queries and comparing their results."""

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from tillcast.queries.listing import Query

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-8
CONCURRENT_QUERIES = 5


class QueryRunner:
    """Run each query once per data directory, concurrently since small queries are mostly idle."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
        self._results: dict[tuple[Query, str], Future] = {}

    def start(self, queries: Iterable[Query], data_dir: str) -> None:
        """Submit queries in the background to prefetch their results."""
        for query in queries:
            if (query, data_dir) not in self._results:
                self._results[query, data_dir] = self._pool.submit(
                    self._run, query, data_dir
                )

    def rows(self, query: Query, data_dir: str) -> list[Row]:
        """Wait for the query to finish and return all result rows."""
        self.start([query], data_dir)
        return self._results[query, data_dir].result()

    def table(self, query: Query, data_dir: str) -> pd.DataFrame:
        """Return the full query result as a pandas DataFrame for column arithmetic."""
        return pd.DataFrame([row.asDict() for row in self.rows(query, data_dir)])

    def close(self) -> None:
        """Shut down the thread pool, cancelling queries that have not started."""
        self._pool.shutdown(cancel_futures=True)

    def _run(self, query: Query, data_dir: str) -> list[Row]:
        return query(self._spark.newSession(), data_dir).collect()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_parts(uri: str | Path) -> list[str]:
    """Return the contents of each CSV part file, sorted by file name."""
    parts = sorted(Path(str(uri).removeprefix("file:")).glob("part-*"))
    return [part.read_bytes().decode() for part in parts]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(expected, float):
        is_close = math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert rows_match, f"{tuple(row)} != {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(rows: Sequence[Row], sql: str, data_dir: str) -> None:
    """Assert that ``rows`` match the result of ``sql``, comparing only the columns it returns."""
    columns, expected = run_sql(sql, data_dir)
    records = map(Row.asDict, rows)
    assert_rows_equal(
        [[record[column] for column in columns] for record in records], expected
    )
