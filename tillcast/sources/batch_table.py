"""A Parquet table with atomic, idempotent updates tracked by batch ID."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from tillcast.errors import MissingInputError
from tillcast.frames import union_all
from tillcast.operators.ranking import top_n_per_group
from tillcast.sources.slots import SlotStore, SlotVersion

BATCH_COL = "_batch"
MAX_PENDING_CHANGES = 8

# Takes a snapshot and later changes (tagged with ``BATCH_COL``) and returns the current rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key, with null-safe key matching."""

    def merge(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_group(
            union_all([snapshot_df, changes_df]), keys, [desc_nulls_last(BATCH_COL)], 1
        )
        return latest_df.select(snapshot_df.columns)

    return merge


class BatchTable:
    """A merge-on-read table that writes each batch to a ``SlotStore`` slot under ``root``.

    An interrupted write leaves the last committed state readable, and replayed batches are
    detected by ID. Each slot holds a full snapshot or a delta covering one or more batches. Deltas
    write only the changed rows, and readers apply them with ``merge``. When the delta count would
    exceed ``max_pending``, the most recent deltas are compacted into one. With ``self_compacting``,
    a new snapshot is written instead, which suits tables whose batches update most rows.

    The previous table state is retained for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: MergeFunction | None = None,
        max_pending: int = MAX_PENDING_CHANGES,
        self_compacting: bool = True,
    ):
        self._spark = spark
        self._root = root
        self._merge = merge
        self._max_pending = max_pending
        self._self_compacting = self_compacting
        self._slots = SlotStore(spark, root)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return any(version.facts["batch_id"] >= batch_id for version in self._current())

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        versions = self._current()
        if not versions:
            raise MissingInputError(f"No batch has been stored at {self._root}")
        snapshot_df = self._rows(versions[:1])
        return (
            self._merge(snapshot_df, self._rows(versions[1:]))
            if versions[1:]
            else snapshot_df
        )

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, unless the batch is already committed."""
        if not self.has_batch(batch_id):
            self._write(batch_id, rows)

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Merge ``changes_df`` into the table, unless the batch is already committed."""
        if self.has_batch(batch_id):
            return
        base_versions = self._current()
        delta_df = changes_df.withColumn(BATCH_COL, lit(batch_id).cast("long"))
        if not base_versions:
            self._write(batch_id, changes_df)
        elif len(base_versions) <= self._max_pending:
            self._write(batch_id, delta_df, base_versions)
        elif self._self_compacting:
            self._write(batch_id, self._merge(self.read(), delta_df))
        else:
            # Limit write amplification: add an older delta only if its batch count at least doubles.
            to_compact = [base_versions.pop()]
            while base_versions[1:] and _batches(base_versions[-1:]) <= 1 + _batches(
                to_compact
            ):
                to_compact.append(base_versions.pop())
            compacted_df = self._rows(to_compact).unionByName(delta_df)
            self._write(batch_id, compacted_df, base_versions, 1 + _batches(to_compact))

    def compact(self) -> None:
        """Compact all pending deltas into a new snapshot so that reads need no merge."""
        versions = self._current()
        if versions[1:]:
            self._write(versions[-1].facts["batch_id"], self.read())

    def _write(
        self,
        batch_id: int,
        rows: DataFrame,
        base_versions: Sequence[SlotVersion] = (),
        batch_count: int = 1,
    ) -> None:
        slot_dir = self._slots.free(self._current())
        rows.write.parquet(slot_dir, mode="overwrite")
        base_version_numbers = [version.number for version in base_versions]
        self._slots.commit(
            slot_dir,
            batch_id=batch_id,
            batches=batch_count,
            beneath=base_version_numbers,
        )

    def _current(self) -> list[SlotVersion]:
        """Return the latest snapshot version followed by its delta versions."""
        versions = self._slots.versions()
        base_version_numbers = versions[-1].facts["beneath"] if versions else []
        return [
            version for version in versions if version.number in base_version_numbers
        ] + versions[-1:]

    def _rows(self, versions: Sequence[SlotVersion]) -> DataFrame:
        return self._spark.read.parquet(*(version.folder for version in versions))


def _batches(versions: Sequence[SlotVersion]) -> int:
    return sum(version.facts["batches"] for version in versions)
