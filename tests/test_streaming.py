"""Tests that streaming jobs recover from failures when restarted as a new job instance."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from tests.support import assert_matches_sql, assert_rows_equal
from tillcast import schemas
from tillcast.models.boosting import ValueModels
from tillcast.queries.definitions import load_sql_definition
from tillcast.sources.batch_table import BatchTable
from tillcast.sources.dataset import Dataset
from tillcast.streaming.ingest import ExtractJoin, RawIngest, RedeliveryFilter
from tillcast.streaming.live_tables import LiveRevenue, LiveRfm, LiveScoring
from tillcast.streaming.replay import split_by_arrival_time, split_by_row_hash
from tillcast.streaming.runtime import STATE_STORE_SETTINGS, Inbox


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"), schemas.PURCHASE_FEED)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def delete_first_commit(job_dir: str) -> None:
    """Simulate a crash between writing the first batch and committing it to the checkpoint."""
    commits = list(Path(job_dir).glob("checkpoints/*/commits/*0*"))
    assert commits
    for commit in commits:
        commit.unlink()


def test_arrival_time_batches_are_ordered_and_complete(data):
    feed_df = data.table("purchase_feed")
    batches = [
        sorted(row.arrived_at for row in b.collect())
        for b in split_by_arrival_time(feed_df, 4)
    ]
    assert all(batches)
    assert sum(batches, []) == sorted(row.arrived_at for row in feed_df.collect())


@pytest.mark.parametrize(
    ("job_type", "result", "definition"),
    [
        (RawIngest, RawIngest.accepted, "stream_raw_ingest"),
        (RedeliveryFilter, RedeliveryFilter.lines, "stream_drop_redeliveries"),
        (LiveRfm, LiveRfm.features, "stream_customer_rfm"),
        (LiveRevenue, LiveRevenue.report, "stream_daily_revenue"),
    ],
)
def test_batch_replay_is_idempotent(data, inbox, folder, job_type, result, definition):
    first_df, second_df = split_by_row_hash(data.table("purchase_feed"), 2)
    inbox.deliver(first_df)
    job_type(inbox, folder).run()
    delete_first_commit(folder)
    inbox.deliver(second_df)
    job = job_type(inbox, folder)
    job.run()
    assert_matches_sql(
        result(job).collect(), load_sql_definition(definition), data.folder
    )


def test_running_ingest_processes_new_files_without_data_loss(
    spark, data, inbox, folder
):
    feed_df = data.table("purchase_feed")
    job = RawIngest(inbox, folder)
    active_queries = job.start(every="100 milliseconds")
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)
    inbox.deliver(feed_df)
    for query in active_queries:
        query.processAllAvailable()
        query.stop()
    ingested_df = job.accepted()[["feed_id"]].union(job.rejected()[["feed_id"]])
    assert_rows_equal(ingested_df, feed_df[["feed_id"]].collect())
    reasons = {row.reject_reason for row in job.rejected().collect()}
    assert reasons == {"no_purchase_time", "too_long"}


def test_late_file_with_old_modification_time_is_processed(data, inbox, folder):
    job = RedeliveryFilter(inbox, folder)
    on_time_df, late_df = split_by_row_hash(data.table("purchase_feed"), 2)
    inbox.deliver(on_time_df)
    job.run()
    processed_paths = set(Path(inbox.folder).iterdir())
    inbox.deliver(late_df)
    for path in set(Path(inbox.folder).iterdir()) - processed_paths:
        os.utime(path, (10**9, 10**9))
    job.run()
    reference_sql = load_sql_definition("stream_drop_redeliveries")
    assert_matches_sql(job.lines().collect(), reference_sql, data.folder)


def test_join_is_complete_and_balanced_when_key_becomes_skewed(spark, tmp_path, folder):
    sales_df = spark.range(0, 1500, 1, 4).selectExpr(
        "id AS customer_id",
        "'FR' AS country",
        "'20240101' AS date",
        "least(id, 7) AS product_id",
    )
    products_df = spark.range(0, 1000, 1, 4).selectExpr(
        "greatest(7, 16 - id) % 10 AS product_id",
        "id AS quantity",
        "1D AS price",
        "'' AS category",
    )
    sales_source = Inbox(spark, str(tmp_path / "sales"), schemas.SALES)
    products_source = Inbox(spark, str(tmp_path / "products"), schemas.PRODUCTS)
    make_job = partial(
        ExtractJoin, sales_source, products_source, folder, rows_per_task=10_000
    )
    make_job().run()
    sales_source.deliver(sales_df.filter("customer_id < 8"))
    products_source.deliver(products_df.filter("quantity < 3"))
    make_job().run()
    delete_first_commit(folder)

    sales_source.deliver(sales_df.filter("customer_id >= 8"))
    products_source.deliver(products_df.filter("quantity >= 3"))
    make_job().run()
    actual_df = make_job().extract()
    expected_df = sales_df.join(products_df, "product_id")[schemas.EXTRACT.names]
    assert (
        actual_df.count() == expected_df.count() > 10**6
        and expected_df.exceptAll(actual_df).isEmpty()
    )
    # Each task writes one file.
    task_row_counts = [
        n for _, n in actual_df.groupBy(input_file_name()).count().collect()
    ]
    assert max(task_row_counts) < 0.3 * sum(task_row_counts)


def test_scoring_resumes_without_refitting_or_double_counting(
    data, inbox, folder, monkeypatch
):
    job = LiveScoring(inbox, folder)
    job.open_with(data.purchases())
    inbox.deliver(data.table("purchase_feed"))
    original_replace = BatchTable.replace

    def fail_after_write(table, batch_id, rows):
        original_replace(table, batch_id, rows)
        raise OSError("The machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(BatchTable, "replace", fail_after_write)
        job.run()

    monkeypatch.delattr(ValueModels, "fit")
    restarted_job = LiveScoring(inbox, folder)
    restarted_job.open_with(data.purchases())
    restarted_job.run()
    scored_df = restarted_job.predictions()
    assert_matches_sql(
        scored_df.collect(), load_sql_definition("stream_customer_scoring"), data.folder
    )
    assert_rows_equal(
        scored_df, job.models.score(scored_df.drop("pred_spend", "pred_prob")).collect()
    )
