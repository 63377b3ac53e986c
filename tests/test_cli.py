"""Test CLI commands end to end, chained as in typical user workflows."""

import csv
import json

import pytest

from tests.support import read_csv_parts
from tillcast.cli import COMMANDS, main
from tillcast.models.boosting import ValueModels
from tillcast.queries.listing import discover_queries
from tillcast.sources.dataset import PURCHASE_FILE, Dataset


def run(*args: object) -> None:
    main([str(arg) for arg in args])


def records(uri) -> list[list[str]]:
    return [
        row
        for part in read_csv_parts(uri)
        for row in csv.reader(part.splitlines(True)[1:])
    ]


def test_all_commands_and_queries_have_docstrings():
    assert all(job.__doc__ for job in [*COMMANDS, *discover_queries().values()])


def test_pipeline_from_purchase_file_to_report(spark, awkward_dir, tmp_path):
    source = Dataset(spark, awkward_dir).csv_file(PURCHASE_FILE, str(tmp_path / "in"))
    manifest, targets, pairs_sql = (
        tmp_path / n for n in ("loads.json", "targets.json", "pairs.sql")
    )
    entry = {"task": "refine", "dirpath": "./", "file_extension": "csv"}
    manifest.write_text(
        "\n".join(
            json.dumps(entry | {"entry_no": entry_no, "prefix_filename": stem})
            for entry_no, stem in enumerate(["sales", "products"])
        )
    )
    target = {
        "task": "lake",
        "entry_no": 1,
        "host": "s3",
        "bucket_name": "b",
        "object_name": "o",
    }
    targets.write_text(json.dumps(target))
    pairs_sql.write_text("SELECT count(*) FROM sales JOIN products USING (product_id)")
    extract = tmp_path / "extract.csv"
    namespace_args = ("--namespace", "shop")

    run(
        "split",
        source,
        tmp_path / "sales.csv",
        tmp_path / "products.csv",
        tmp_path / "bad.csv",
    )
    run("load", manifest, tmp_path, "refine", "shop", "--replace")
    run("extract", extract, *namespace_args)
    run("export", targets, "lake", "--store", tmp_path, *namespace_args)
    run("database", tmp_path / "from_database.csv", *namespace_args)
    totals_sql = tmp_path / "totals.sql"
    totals_sql.write_text(
        'SELECT COUNT(customer_id) AS known, 1 AS "One"\nFROM sales -- all\n;'
    )
    run("fetch", totals_sql, "board.totals", "--database", "shop")
    run("sql", pairs_sql, tmp_path / "pairs.csv", *namespace_args)
    run(
        "score",
        extract,
        f"{awkward_dir}/label_weights.parquet",
        tmp_path,
        "--report",
        "board.clv",
    )

    assert sorted(records(tmp_path / "b" / "o")) == sorted(records(extract))
    assert len(records(tmp_path / "from_database.csv")) == len(records(extract))
    sales_count = spark.table("shop.sales").count()
    assert spark.table("board.totals").first().asDict() == {
        "known": sales_count,
        "One": 1,
    }
    assert records(tmp_path / "pairs.csv") == [[str(len(records(extract)))]]
    assert (
        spark.table("board.clv").count()
        == len(records(tmp_path / "predictions.csv"))
        > 0
    )


def test_training_and_forecasting_are_separate_commands(spark, awkward_dir, tmp_path):
    lines_path, countries_path = (
        f"{awkward_dir}/{n}.parquet" for n in ("purchase_lines", "customer_countries")
    )
    run(
        "train",
        lines_path,
        tmp_path / "models",
        "--horizon-days",
        30,
        "--trees",
        3,
        "--max-depth",
        2,
    )
    for ensemble in ValueModels.load(
        spark, str(tmp_path / "models")
    ).ensembles.values():
        assert (ensemble.getNumTrees, ensemble.getMaxDepth()) == (3, 2)
    run(
        "forecast",
        lines_path,
        countries_path,
        tmp_path / "models",
        "outlook.next_month",
    )
    run("query", "current_rfm", awkward_dir, "--output", tmp_path / "rfm.csv")
    assert spark.table("outlook.next_month").count() == len(
        records(tmp_path / "rfm.csv")
    )


def test_ingests_feed_and_rebuilds_features(spark, awkward_dir, tmp_path):
    run("follow", "ingest", f"{awkward_dir}/purchase_feed.parquet", tmp_path)
    run("rebuild", tmp_path / "raw", "2024-12-31", "daily.features")
    assert spark.table("daily.features").count() > 0


def test_job_error_prints_message_and_exits_nonzero(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("refresh", tmp_path / "absent.csv", tmp_path)
    assert exc_info.value.code == 1
    assert "tillcast: The purchase file does not exist" in capsys.readouterr().err
