"""Tests for session configuration, the shared directory and concurrent actions."""

from types import SimpleNamespace

import pytest

from tillcast.errors import ConfigurationError
from tillcast.frames import MAX_SETTINGS_ROWS, collect_settings
from tillcast.session import default_settings, run_concurrently, get_shared_dir
from tillcast.sources.database import Database


def stub_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a minimal stub of a cluster SparkSession that supports config lookups."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=settings.get, getAll=settings)
    )


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    assert (
        get_shared_dir(stub_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_cluster_session({}))
    with pytest.raises(ConfigurationError, match="jdbc.url"):
        Database.from_session(stub_cluster_session({}))


def test_default_settings_preserve_user_values_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("shop.chosen", "user")
    defaults = {"shop.chosen": "default", "shop.open": "default"}
    with default_settings(session, defaults):
        assert [session.conf.get(key) for key in defaults] == ["user", "default"]
    assert [session.conf.get(key, None) for key in defaults] == ["user", None]


def test_all_concurrent_actions_finish_before_error_is_raised(spark):
    counts = []
    actions = [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions)
    assert counts == [5]


def test_collect_settings_rejects_table_over_row_limit(spark):
    with pytest.raises(ConfigurationError, match="more than"):
        collect_settings(spark.range(MAX_SETTINGS_ROWS + 1), "The manifest")
