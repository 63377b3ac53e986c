"""Utilities for any file system that Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tillcast.errors import DestinationError, IncompleteWriteError, MissingInputError

# Spark creates this file in the output directory once a write has completed.
SUCCESS_MARKER = "_SUCCESS"


def join(root: str, *parts: str) -> str:
    """Join ``parts`` onto the ``root`` URI."""
    return "/".join([root.removesuffix("/"), *parts])


def safe_join(root: str, relative_path: str) -> str:
    """Join an untrusted relative path onto ``root``, rejecting path traversal."""
    if any(part in ("", ".", "..") for part in relative_path.split("/")):
        raise DestinationError(f"{relative_path!r} does not name a place inside {root}")
    return join(root, relative_path)


def _get_filesystem_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` with its scheme and absolute path."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    return file_system.exists(path)


def require_existing(spark: SparkSession, uri: str, description: str) -> None:
    """Raise ``MissingInputError`` if ``uri`` does not exist; ``description`` names the input."""
    if not exists(spark, uri):
        raise MissingInputError(f"{description} does not exist: {uri}")


def list_folder(spark: SparkSession, uri: str, pattern: str = "*") -> list[str]:
    """Return sorted relative paths matching a glob, or an empty list if ``uri`` does not exist."""
    file_system, path = _get_filesystem_and_path(spark, join(uri, pattern))
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
    return sorted("/".join(name.split("/")[-depth:]) for name in matches)


def count_entries(spark: SparkSession, uri: str, pattern: str = "*") -> int:
    """Count the paths matching a glob. Faster than ``list_folder`` for large directories."""
    file_system, path = _get_filesystem_and_path(spark, join(uri, pattern))
    return len(file_system.globStatus(path) or [])


def compute_fingerprint(spark: SparkSession, uri: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``uri`` to detect changes."""
    files_df = spark.read.format("binaryFile").load(uri)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def ensure_folder(spark: SparkSession, uri: str) -> None:
    """Create the directory at ``uri`` if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    file_system.mkdirs(path)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` as complete, creating it if needed."""
    file_system, marker = _get_filesystem_and_path(spark, join(folder, SUCCESS_MARKER))
    file_system.create(marker).close()


def list_completed_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of the directories in ``root`` that have a success marker."""
    return [
        path.split("/")[0] for path in list_folder(spark, root, f"*/{SUCCESS_MARKER}")
    ]


def read_text(spark: SparkSession, uri: str, description: str) -> str:
    """Read a small text file, such as a SQL script."""
    require_existing(spark, uri, description)
    file_system, path = _get_filesystem_and_path(spark, uri)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode("utf-8-sig")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, path = _get_filesystem_and_path(spark, uri)
    temp_path = path.suffix(f".{uuid.uuid4().hex[:12]}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise IncompleteWriteError(f"{uri} could not be created")


class ManagedFolders:
    """Creates and tracks directories under a root. The package deletes directories only here."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._made: set[str] = set()

    def make(self, prefix: str) -> str:
        """Create a uniquely named directory starting with ``prefix`` and return its URI."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        ensure_folder(self._spark, join(self._root, name))
        self._made.add(name)
        return join(self._root, name)

    def release(self, names: Iterable[str]) -> None:
        """Delete the named directories, ignoring any that this instance did not create."""
        for name in self._made.intersection(names):
            file_system, path = _get_filesystem_and_path(
                self._spark, join(self._root, name)
            )
            file_system.delete(path, True)
            self._made.remove(name)

    def release_all(self) -> None:
        """Delete every directory that this instance created."""
        self.release(self._made)
