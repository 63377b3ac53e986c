"""Tests for incremental tables: batch replays, interrupted writes and batch boundaries."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan
from tillcast.errors import MissingInputError
from tillcast.operators.feed import feed_to_purchases
from tillcast.plans.incremental import CustomerSummary
from tillcast.queries.definitions import load_sql_definition
from tillcast.sources import files
from tillcast.sources.batch_table import BatchTable, upsert_by_key
from tillcast.sources.dataset import Dataset
from tillcast.streaming.replay import split_by_row_hash

ENTRY_SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, workspace) -> BatchTable:
    return BatchTable(spark, workspace.path(), upsert_by_key(["key"]), max_pending=2)


def test_read_raises_before_first_batch(table):
    with pytest.raises(MissingInputError):
        table.read()


def test_replayed_batch_is_ignored(frame, table):
    table.upsert(0, frame([(1, "a"), (None, "b")], ENTRY_SCHEMA))
    table.upsert(1, frame([(None, "c"), (2, "d")], ENTRY_SCHEMA))
    table.upsert(1, frame([(1, "again")], ENTRY_SCHEMA))
    table.replace(0, frame([], ENTRY_SCHEMA))
    assert_rows_equal(table.read(), [(1, "a"), (None, "c"), (2, "d")])


@pytest.mark.parametrize("write", [BatchTable.upsert, BatchTable.replace])
def test_failed_write_preserves_last_committed_state(frame, table, write):
    table.upsert(0, frame([(1, "old")], ENTRY_SCHEMA))
    batch = frame([(1, "new")], ENTRY_SCHEMA)
    failing_batch = batch.repartition(2).withColumn(
        "key", raise_error("stopped").cast("int")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write(table, 1, failing_batch)
    assert_rows_equal(table.read(), [(1, "old")])
    write(table, 1, batch)
    assert_rows_equal(table.read(), [(1, "new")])


@pytest.mark.parametrize("self_compacting", [True, False])
def test_compaction_bounds_directory_count_across_separate_runs(
    spark, frame, workspace, self_compacting
):
    def open_table() -> BatchTable:
        return BatchTable(
            spark, workspace.path(), upsert_by_key(["key"]), 3, self_compacting
        )

    open_table().replace(-1, frame([(9, "base"), (0, "base")], ENTRY_SCHEMA))
    base_files = set(open_table().read().inputFiles())
    for batch_id in range(20):
        open_table().upsert(
            batch_id, frame([(batch_id % 4, str(batch_id))], ENTRY_SCHEMA)
        )
    expected = [(0, "16"), (1, "17"), (2, "18"), (3, "19"), (9, "base")]
    assert_rows_equal(open_table().read(), expected)
    assert len(files.list_folder(spark, workspace.path())) == 5
    assert (base_files <= set(open_table().read().inputFiles())) != self_compacting

    open_table().compact()
    assert_rows_equal(open_table().read(), expected)
    assert open_table().has_batch(19) and "Union" not in get_physical_plan(
        open_table().read()
    )


def test_summary_merge_is_idempotent_and_does_not_rescan_source(
    spark, awkward_dir, workspace
):
    dataset = Dataset(spark, awkward_dir)
    batches = split_by_row_hash(dataset.table("purchase_feed"), 2)
    for batch_id in (0, 0, 1, 1):
        summary = CustomerSummary(spark, workspace.path())
        summary.open_with(dataset.purchases())
        summary.merge(feed_to_purchases(batches[batch_id]), batch_id)
    features = summary.features()
    assert_matches_sql(
        features.collect(), load_sql_definition("incremental_rfm_merge"), awkward_dir
    )
    assert not any(awkward_dir in path for path in features.inputFiles())
