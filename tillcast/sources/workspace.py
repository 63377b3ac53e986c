"""Per-run output and staging locations in the cluster's shared directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import get_shared_dir
from tillcast.sources import files
from tillcast.sources.catalog import Namespace, Table, to_catalog_name


class Workspace:
    """A directory in shared storage, with namespaces unique to one job run."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._run = uuid.uuid4().hex[:12]
        self._root = files.qualify_uri(
            spark, files.join(get_shared_dir(spark), f"{job_name}-{self._run}")
        )

    def path(self, *parts: str) -> str:
        """Return the URI of a file or directory in the workspace."""
        return files.join(self._root, *parts)

    def namespace(self, name: str) -> Namespace:
        """Return a namespace located in the workspace, without creating it."""
        name = to_catalog_name(name)
        return Namespace(f"{name}_{self._run}", self.path(f"{name}.db"))

    def table(self, name: str) -> Table:
        """Return a workspace table, creating its namespace if needed."""
        namespace = self.namespace("results")
        namespace.create(self._spark)
        return namespace.table(name)

    def stored(self, name: str, frame: DataFrame) -> DataFrame:
        """Overwrite a workspace table with ``frame`` and read it back."""
        table = self.table(name)
        table.replace(frame)
        return table.read(self._spark)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` as temporary Parquet in the shared directory for reuse in the block.

    Intended for DataFrames as large as the input. Unlike caching, this needs no executor storage
    and survives executor loss. Unlike checkpointing, it supports column pruning.
    """
    spark = frame.sparkSession
    managed_folders = files.ManagedFolders(spark, get_shared_dir(spark))
    try:
        folder = managed_folders.make("staged")
        frame.write.parquet(folder, mode="append")
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        managed_folders.release_all()
