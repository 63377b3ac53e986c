"""Tests for the sorted CSV extract and task-based export routing."""

import datetime
import random

import pytest

from tests.support import assert_rows_equal, read_csv_parts
from tillcast import schemas
from tillcast.errors import MissingNameError, UnknownHostError, UnknownTaskError
from tillcast.frames import small_frame
from tillcast.plans.exports import Exporter, ExportTarget, export_extract
from tillcast.sources import files


def test_extract_is_sorted_by_customer_and_date_and_splits_skewed_key(
    cluster_like, workspace
):
    rng = random.Random(5)
    dates = ["2023-01-09", "20230102", "2023-11-30", "20221231", "pending", None]
    sales = [
        (rng.choice([None, *range(-2, 12)]), rng.choice(dates)) for _ in range(500)
    ]
    sales += [(7, "2023-01-09")] * 1500
    refined = workspace.namespace("refined")
    refined.create(cluster_like)
    tables = {
        "sales": (
            [(c, "FR", d, key) for key, (c, d) in enumerate(sales)],
            schemas.SALES,
        ),
        "products": (
            [(key, 1, 2.5, "tea") for key in range(len(sales))],
            schemas.PRODUCTS,
        ),
    }
    for name, (rows, schema) in tables.items():
        refined.table(name).replace(small_frame(cluster_like, rows, schema.toDDL()))

    assert export_extract(cluster_like, refined, workspace.path("extract.csv")) == len(
        sales
    )
    parts = [
        part.splitlines() for part in read_csv_parts(workspace.path("extract.csv"))
    ]
    assert {part[0] for part in parts} == {"customer_id,date,quantity,price"}
    assert max(map(len, parts)) < 1000

    def parse_sort_key(record: str) -> tuple:
        customer_id, date_str, *_ = record.split(",")
        date = (
            datetime.date.fromisoformat(date_str)
            if date_str[:1] == "2"
            else datetime.date.min
        )
        return float(customer_id or "-inf"), date

    sort_keys = [parse_sort_key(record) for part in parts for record in part[1:]]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(sales)


def test_destination_is_validated_before_reading_tables(spark, workspace):
    with pytest.raises(MissingNameError):
        export_extract(spark, workspace.namespace("absent"), "s3a://bucket/")


def test_bucket_destination_defaults_to_s3a():
    exporter = Exporter(
        {"lake": ExportTarget("lake", 1, "s3", "bucket", "in/extract.csv")}
    )
    assert exporter.destination("lake") == "s3a://bucket/in/extract.csv"


def test_export_format_depends_on_host(spark, frame, workspace):
    targets = {
        "lake": ExportTarget("lake", 1, "s3", "bucket", "extract.csv"),
        "board": ExportTarget(
            "board", 1, "gsheet", spread_sheet_id="Book", worksheet_name="Q1"
        ),
    }
    exporter = Exporter(targets, workspace.path("store"), workspace.namespace)
    df = frame([(1, None)], "id long, price double")
    assert [exporter.export(task, df) for task in targets] == [1, 1]
    assert read_csv_parts(workspace.path("store", "bucket", "extract.csv")) == [
        "id,price\n1,\n"
    ]
    assert_rows_equal(exporter.read_back(spark, "board", df.schema), [("1", "")])


@pytest.mark.parametrize(
    ("task", "target", "error"),
    [
        ("other", ("s3", "bucket", "a.csv"), UnknownTaskError),
        ("task", ("ftp", "bucket", "a.csv"), UnknownHostError),
        ("task", ("gsheet", "bucket", "a.csv"), MissingNameError),
    ],
)
def test_invalid_task_raises_and_writes_nothing(spark, workspace, task, target, error):
    exporter = Exporter(
        {"task": ExportTarget("task", 1, *target)}, workspace.path("store")
    )
    with pytest.raises(error):
        exporter.export(task, spark.range(1))
    assert not files.exists(spark, workspace.path())


def test_export_all_prevents_path_traversal_and_isolates_rejected_tasks(
    spark, tmp_path
):
    (tmp_path / "bucket" / "taken").mkdir(parents=True)
    (tmp_path / "bucket" / "taken" / "keep.txt").touch()
    names = ["../../a.csv", "/a.csv", "~/a.csv", "a.csv", "a.csv/inner", "taken"]
    targets = {name: ExportTarget(name, 1, "s3", "bucket", name) for name in names}
    report = Exporter(targets, str(tmp_path)).export_all(spark.range(2))
    expected = [(name, "written", 2) for name in names[:4]]
    expected += [(name, "refused", None) for name in names[4:]]
    assert_rows_equal(report["task", "status", "rows_written"], expected)
    assert len(list((tmp_path / "bucket").rglob("_SUCCESS"))) == 4
    assert (tmp_path / "bucket" / "taken" / "keep.txt").exists()
