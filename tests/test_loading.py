"""Tests for the file and database load jobs. All malformed records are synthetic."""

from dataclasses import replace

import pytest

from tests.support import assert_rows_equal, read_csv_parts
from tillcast import schemas
from tillcast.errors import MissingColumnError, MissingInputError, UnknownTaskError
from tillcast.plans.loading import Manifest, ManifestEntry, load_task
from tillcast.plans.normalizing import split_purchase_file
from tillcast.sources.csv import read_fields
from tillcast.sources.database import SETTINGS_PREFIX, Database

LONG_STRING = "x" * 256


@pytest.fixture
def manifest(tmp_path) -> Manifest:
    (tmp_path / "sales.csv").write_text(
        "product_id,date,country,customer_id\n"
        f"1,19980101,FR,7.0\n2,,NA\n3,x,{LONG_STRING},7\nfour,x,FR,7\n"
    )
    (tmp_path / "cards.csv").write_text("card,amount\n")
    stems_by_task = {"daily": ["sales"], "archive": ["cards", "lost", "sales"]}
    entries = [
        ManifestEntry(task, index, "./", stem, "csv")
        for task, stems in stems_by_task.items()
        for index, stem in enumerate(stems)
    ]
    return Manifest(str(tmp_path), entries)


def test_load_is_idempotent_for_valid_and_rejected_rows(spark, manifest, workspace):
    namespace = workspace.namespace("refined")
    for _ in range(2):
        (result,) = load_task(spark, manifest, "daily", namespace)
        assert (result.stored_rows, result.rejected_rows) == (2, 2)
    assert_rows_equal(
        result.table.read(spark), [(7, "FR", "19980101", 1), (0, "0", "0", 2)]
    )
    assert_rows_equal(
        result.table.rejects.read(spark)["product_id", "reject_reason"],
        [("3", "too_long"), ("four", "bad_number")],
    )


def test_missing_file_aborts_task_and_unknown_task_drops_no_tables(
    spark, manifest, workspace
):
    namespace = workspace.namespace("archive")
    with pytest.raises(MissingInputError, match="lost.csv"):
        load_task(spark, manifest, "archive", namespace)
    with pytest.raises(UnknownTaskError, match="dialy"):
        load_task(spark, manifest, "dialy", namespace, replace=True)
    assert namespace.table("cards").read(spark).columns == ["card", "amount"]
    assert not namespace.table("sales").exists(spark)


def test_replace_with_missing_file_preserves_existing_tables(
    spark, manifest, workspace
):
    namespace = workspace.namespace("refined")
    load_task(spark, manifest, "daily", namespace)
    with pytest.raises(MissingInputError, match="lost.csv"):
        load_task(spark, manifest, "archive", namespace, replace=True)
    assert namespace.table("sales").read(spark).count() == 2


def test_split_writes_sales_and_products_and_quarantines_invalid_records(
    spark, tmp_path
):
    source = tmp_path / "original_data.csv"
    outputs = [
        str(tmp_path / name) for name in ("sales.csv", "products.csv", "rejects.csv")
    ]
    source.write_text(",customer_id,country\n")
    with pytest.raises(MissingColumnError, match="price"):
        split_purchase_file(read_fields(spark, str(source)), *outputs)

    header = ",".join(["", *schemas.PURCHASE_LINES.names])
    source.write_text(
        f"{header}\n0,7,{LONG_STRING},19980101,1,,2.5,tea\n1,7,FR,19980101,2,two,1,tea\n"
    )
    assert split_purchase_file(read_fields(spark, str(source)), *outputs) == (1, 1)
    assert read_csv_parts(outputs[0]) == [
        f"customer_id,country,date,product_id\n7,{LONG_STRING},19980101,1\n"
    ]
    assert read_csv_parts(outputs[1]) == [
        "product_id,quantity,price,category\n1,0,2.5,tea\n"
    ]
    assert "two" in "".join(read_csv_parts(outputs[2]))


def test_database_reads_session_config_and_hides_password_in_repr(spark):
    session = spark.newSession()
    # Dummy URL and password; no connection is opened.
    settings = {
        "url": "jdbc:mysql://db.invalid/shop",
        "password": "made-up",
        "numPartitions": "3",
    }
    for key, value in settings.items():
        session.conf.set(SETTINGS_PREFIX + key, value)
    database = Database.from_session(session)
    assert (database.url, database.max_connections) == (settings["url"], 3)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)
