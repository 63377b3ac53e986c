"""Tests for the full refresh pipeline: journaling, retries and resuming after a failure."""

import pytest

from tests.support import assert_rows_equal, read_csv_parts
from tillcast.errors import MissingInputError
from tillcast.models.boosting import TreeSettings
from tillcast.plans import refresh
from tillcast.plans.normalizing import split_purchase_file
from tillcast.plans.refresh import Refresh, run_steps
from tillcast.plans.scoring import ScoringOutputs, score_extract
from tillcast.sources import files
from tillcast.sources.csv import read_fields
from tillcast.sources.reports import read_report

# Synthetic data, including one record with a non-numeric quantity and one with an invalid date.
PURCHASE_CSV = """\
customer_id,country,date,product_id,quantity,price,product_category
1,FR,1998-01-01,101,1,10.0,tea
1,BE,1998-06-30,102,3,25.0,tea
2,DE,19980401,103,1,5.0,tea
2,AT,1998-04-01,104,4,15.0,tea
2,DE,1998-04-02,105,two,15.0,tea
3,US,someday,106,1,8.0,tea
"""
LONG_STRING = "x" * 256
# Synthetic edge cases: duplicate, empty, truncated, malformed, oversized and multiline records.
EDGE_CASE_RECORDS = f"""\
1,FR,1998-01-01,101,1,10.0,tea
,,,,,,
NA,None
4,"FR"x,1998-01-01,107,1,1.0,tea
4,FR,1998-01-01,107,1,1.0,tea,extra
5,{LONG_STRING},1998-01-01,,2.0,1e3,
5,{LONG_STRING},1998-01-01,108,1,free,tea
6,FR,1998-01-01,109,1,0.1,"green
tea"
"""


class FlakySteps:
    """Three stub pipeline steps; the second fails a configurable number of times."""

    def __init__(self, failures: int):
        self.failures = failures
        self.calls = []

    def by_name(self) -> dict:
        return {
            name: lambda name=name: self._run(name)
            for name in ("first", "second", "third")
        }

    def _run(self, name: str) -> None:
        self.calls.append(name)
        if name == "second" and self.calls.count(name) <= self.failures:
            raise OSError("The disk is away")


def test_failed_step_is_retried_once(spark, tmp_path):
    steps = FlakySteps(failures=1)
    run_steps(spark, steps.by_name(), str(tmp_path))
    assert steps.calls == ["first", "second", "second", "third"]


def test_second_failure_aborts_run_and_restart_resumes_at_failed_step(spark, tmp_path):
    steps = FlakySteps(failures=2)
    with pytest.raises(OSError, match="disk"):
        run_steps(spark, steps.by_name(), str(tmp_path))
    assert steps.calls == ["first", "second", "second"]
    assert run_steps(spark, steps.by_name(), str(tmp_path)) == ["second", "third"]
    assert run_steps(spark, steps.by_name(), str(tmp_path)) == []


def test_missing_purchase_file_leaves_raw_layer_unchanged(spark, workspace):
    namespaces = map(workspace.namespace, ("raw", "refined", "reports"))
    job = Refresh(
        spark, workspace.path("absent.csv"), workspace.path("lake"), *namespaces
    )
    job.raw.create(spark)
    job.raw.table("original_data").replace(spark.range(3))
    with pytest.raises(MissingInputError, match="absent.csv"):
        job.run("monday")
    assert job.raw.table("original_data").read(spark).count() == 3


def test_refresh_resumes_after_catalog_entries_are_lost(
    spark, workspace, tmp_path, monkeypatch
):
    source = tmp_path / "original_data.csv"
    source.write_text(PURCHASE_CSV)
    namespaces = map(workspace.namespace, ("raw", "refined", "reports"))
    job = Refresh(spark, str(source), workspace.path("lake"), *namespaces)

    def fail_export(*_):
        raise OSError("The lake is away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lake"):
        patch.setattr(refresh, "export_extract", fail_export)
        job.run("monday")
    assert not job.report.exists(spark)
    for name in ("sales", "products"):
        spark.sql(f"DROP TABLE {job.refined.table(name)}")

    assert job.run("monday") == ["extract", "model"]
    assert_rows_equal(
        read_report(spark, job.report),
        [
            ("25.00", "1", "1", "-90", "1", "10.00", "10.00", "25.00", "1", "BE"),
            ("0.00", "0", "2", "0", "2", "20.00", "10.00", "0.00", "0", "AT"),
        ],
    )
    assert_rows_equal(
        job.control_totals(),
        [
            ("raw.original_data", 5, 3, 63.0),
            ("sales.csv", 5, 3, None),
            ("products.csv", 5, None, 63.0),
            ("refined.sales", 5, 3, None),
            ("refined.products", 5, None, 63.0),
            ("clv_data", 5, 3, 63.0),
            ("predictions", 2, 2, 55.0),
        ],
    )
    assert "two" in "".join(
        read_csv_parts(job.path("set_aside", "purchase_records.csv"))
    )
    assert "someday" in "".join(
        read_csv_parts(job.path("set_aside", "undated_lines.csv"))
    )


@pytest.mark.parametrize(
    "content",
    [PURCHASE_CSV + EDGE_CASE_RECORDS, PURCHASE_CSV.splitlines()[0]],
    ids=["odd", "empty"],
)
def test_split_step_matches_direct_split_without_rereading_source(
    spark, workspace, tmp_path, monkeypatch, content
):
    source = tmp_path / "original_data.csv"
    source.write_text(content)
    outputs = ["sales.csv", "products.csv", "set_aside/purchase_records.csv"]
    split_purchase_file(read_fields(spark, str(source)), *map(workspace.path, outputs))

    namespaces = map(workspace.namespace, ("raw", "refined", "reports"))
    job = Refresh(spark, str(source), workspace.path("lake"), *namespaces)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "split_purchase_file", None)
        job.run("monday")
    raw_table = job.raw.table("original_data")
    for table in (raw_table, raw_table.rejects):
        spark.sql(f"DROP TABLE {table}")

    monkeypatch.setattr(
        refresh, "read_fields", lambda *_: pytest.fail("The file is read again")
    )
    for downstream_step in ("_load_refined", "_extract", "_model"):
        monkeypatch.setattr(Refresh, downstream_step, lambda _: None)
    assert job.run("monday")[0] == "split"
    for name in outputs:
        actual_df, expected_df = (
            read_fields(spark, root.path(name)) for root in (job, workspace)
        )
        assert actual_df.columns == expected_df.columns
        assert_rows_equal(actual_df, expected_df.collect())


def test_resumes_only_incomplete_run_with_unchanged_source(
    spark, workspace, tmp_path, monkeypatch
):
    source = tmp_path / "original_data.csv"
    source.write_text(PURCHASE_CSV)
    namespaces = map(workspace.namespace, ("raw", "refined", "reports"))
    settings = TreeSettings(trees=1, max_depth=0)
    job = Refresh(
        spark, str(source), workspace.path("lake"), *namespaces, settings=settings
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "split_purchase_file", None)
        job.run("monday")

    source.write_text(PURCHASE_CSV.replace("25.0", "125.0"))
    assert len(job.run("monday")) == 7
    # A single-leaf tree predicts the mean, which confirms the settings were passed to the models.
    assert_rows_equal(
        job.predictions()["customer_id", "pred_spend"], [(1, 62.5), (2, 62.5)]
    )

    journals = []
    monkeypatch.setattr(
        refresh, "run_steps", lambda _, __, journal: journals.append(journal)
    )
    job.run("monday")
    assert files.list_completed_folders(spark, journals[0]) == []


def test_preview_shows_five_lowest_customer_ids(spark, workspace, tmp_path):
    lines = [
        f"{customer},1998-01-01,1,{customer}" for customer in (30, 4, 100, 7, 9, 12, 8)
    ]
    source = tmp_path / "extract.csv"
    source.write_text(
        "\n".join(["customer_id,date,quantity,price", *lines, "4,1998-06-30,1,14"])
    )
    outputs = ScoringOutputs.under(workspace.path(), workspace.table("predictions"))
    result = score_extract(
        spark,
        str(source),
        outputs,
        lambda features_df: features_df.selectExpr("*", "'FR' AS country"),
        settings=TreeSettings(trees=1, max_depth=0),
    )
    preview_rows = [(row.customer_id, row.pred_spend) for row in result.preview]
    assert preview_rows == [(customer, 2.0) for customer in (4, 7, 8, 9, 12)]
