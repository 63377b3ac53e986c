"""Test namespaces, tables, reports, SQL files and staging."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, read_csv_parts
from tillcast.errors import (
    ConfigurationError,
    DestinationError,
    MissingColumnError,
)
from tillcast.sources import files
from tillcast.sources.catalog import Namespace, append_rows, to_catalog_name
from tillcast.sources.reports import publish_report, read_report
from tillcast.sources.workspace import staged


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    temp_namespace = Namespace(
        to_catalog_name(tmp_path.name), str(tmp_path / "layer.db")
    )
    temp_namespace.create(spark)
    return temp_namespace


def test_distinct_inputs_get_unique_valid_catalog_names():
    names = [
        to_catalog_name(text)
        for text in ("sales", "Sales", "a-b", "a.b", "a_b", "", "`; DROP")
    ]
    assert names[0] == "sales"
    assert len(set(names)) == len(names)
    assert all(name.replace("_", "").isalnum() for name in names)


def test_create_drops_existing_namespace_only_with_replace(spark, namespace):
    table = namespace.table("old")
    table.replace(spark.range(3))
    namespace.create(spark)
    assert table.read(spark).count() == 3
    namespace.create(spark, replace=True)
    namespace.reopen(spark)
    assert not table.exists(spark)


def test_replace_overwrites_partial_output_of_killed_run(spark, namespace):
    partial_dir = Path(namespace.location, "sales.versions", "slot-0")
    partial_dir.mkdir(parents=True)
    # Simulate a truncated Parquet file.
    (partial_dir / "part-00000.parquet").write_text("PAR1")
    assert namespace.table("sales").replace(spark.range(2)) == 2
    assert_rows_equal(namespace.table("sales").read(spark), [(0,), (1,)])


def test_failed_replace_preserves_data_and_version_count_is_bounded(spark, namespace):
    table = namespace.table("sales")
    for row_count in range(1, 5):
        table.replace(spark.range(row_count))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(spark.range(9).selectExpr("int(raise_error('stopped')) AS other"))
    assert table.read(spark).count() == 4
    spark.sql(f"DROP TABLE {table}")
    namespace.reopen(spark)
    assert table.read(spark).count() == 4
    assert len(list(Path(namespace.location, "sales.versions").iterdir())) == 2


def test_replaces_table_created_with_sql(spark, namespace):
    table = namespace.table("sales")
    spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT 'old' AS note")
    table.replace(spark.range(2))
    assert_rows_equal(table.read(spark), [(0,), (1,)])


def test_multi_table_write_is_recoverable_after_catalog_drop(spark, namespace):
    columns_by_table = {"even": ["id"], "odd": ["id", "kind"], "none": ["id"]}
    for row_count in (9, 5, 3):
        df = spark.range(row_count).selectExpr(
            "id", "if(id % 2 = 0, 'even', 'odd') AS kind"
        )
        namespace.replace_tables(df, df.kind, columns_by_table)
    spark.sql(f"DROP TABLE {namespace.table('odd')}")
    namespace.reopen(spark)
    actual = [
        sorted(namespace.table(name).read(spark).collect()) for name in columns_by_table
    ]
    assert actual == [[(0,), (2,)], [(1, "odd")], []]


def test_reopen_registers_only_complete_tables(spark, namespace):
    namespace.table("whole").replace(spark.range(2))
    spark.sql(f"DROP TABLE {namespace.table('whole')}")
    Path(namespace.location, "half.versions", "slot-0", "_temporary").mkdir(
        parents=True
    )
    namespace.reopen(spark)
    assert namespace.table("whole").read(spark).count() == 2
    assert not namespace.table("half").exists(spark)


def test_append_matches_columns_by_name_and_quarantines_invalid_rows(
    spark, frame, namespace
):
    table = namespace.table("narrow")
    table.create(spark, "qty INT, note VARCHAR(3)")
    multibyte_text = "\U0001f34e" * 3
    first_batch_df = frame(
        [
            (multibyte_text, 2**31 - 1, "x"),
            (None, None, "x"),
            ("long", 2**31, "x"),
            ("ab  ", 1, "x"),
        ],
        "note string, qty long, unused string",
    )
    assert append_rows(first_batch_df, table, "first") == (2, 2)
    assert append_rows(
        frame([(-(2**31), "b")], "qty long, note string"), table, "next"
    ) == (1, 0)
    assert_rows_equal(
        table.read(spark), [(2**31 - 1, multibyte_text), (None, None), (-(2**31), "b")]
    )
    assert_rows_equal(
        table.rejects.read(spark),
        [
            (2**31, "long", "out_of_range", "qty", "first"),
            (1, "ab  ", "too_long", "note", "first"),
        ],
    )


def test_append_rejects_lossy_casts_and_non_numeric_strings(spark, frame, namespace):
    table = namespace.table("narrow")
    table.create(spark, "qty INT, card BIGINT")
    df = frame(
        [(2.0, "7"), (2.5, "7"), (2.0, "seven"), (None, None)],
        "qty double, card string",
    )
    append_rows(df, table, "batch")
    assert_rows_equal(table.read(spark), [(2, 7), (None, None)])
    rejects_df = table.rejects.read(spark)["reject_reason", "reject_column"]
    assert_rows_equal(rejects_df, [("out_of_range", "qty"), ("wrong_type", "card")])


def test_append_requires_existing_table_and_all_columns(spark, namespace):
    table = namespace.table("narrow")
    with pytest.raises(ConfigurationError, match="narrow"):
        append_rows(spark.range(1), table, "batch")
    table.create(spark, "id INT, qty INT")
    with pytest.raises(MissingColumnError, match="qty"):
        append_rows(spark.range(1), table, "batch")


def test_publish_report_overwrites_data_and_schema(spark, frame, namespace):
    report = namespace.table("board")
    publish_report(spark.range(5), report)
    df = frame(
        [(-3.0, 1234.5, None, " N/A")], "days double, spend double, n int, home string"
    )
    assert publish_report(df, report, money=["spend"]) == (report, 1)
    assert_rows_equal(read_report(spark, report), [("-3", "1234.50", "", " N/A")])
    (part,) = read_csv_parts(report.slots(spark).versions()[-1].folder)
    assert part.startswith("days,spend,n,home\n")


def test_staged_files_are_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), staged(spark.range(3)) as staged_df:
        part_file = staged_df.inputFiles()[0]
        assert staged_df.count() == 3
        raise KeyError
    assert not files.exists(spark, part_file)


def test_release_deletes_only_managed_folders(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    folders = files.ManagedFolders(spark, str(tmp_path))
    managed_dir = Path(folders.make("own"))
    folders.release(["foreign", managed_dir.name, "", ".."])
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


@pytest.mark.parametrize("relative", ["../out", "a/../../out", "/absolute", ""])
def test_safe_join_rejects_path_traversal(relative):
    with pytest.raises(DestinationError):
        files.safe_join("/lake", relative)
