"""Table versioning in reusable directories, so a failed write preserves the last good version.

Each version is written to an unused slot and is committed once its manifest exists.
Slots are overwritten and never deleted, so their number stays bounded across runs.
Concurrent writers are not supported.
"""

import json
from collections.abc import Collection
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillcast.sources import files

_MANIFEST_FILE = "_receipt.json"


class SlotVersion(NamedTuple):
    """A committed slot. Later versions have higher numbers; ``facts`` holds writer metadata."""

    number: int
    folder: str
    facts: dict


class SlotStore:
    """Manages the version slots under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def versions(self) -> list[SlotVersion]:
        """Return the committed versions, oldest first."""
        committed_versions = []
        for path in files.list_folder(
            self._spark, self._root, f"slot-*/{_MANIFEST_FILE}"
        ):
            uri = files.join(self._root, path)
            manifest = json.loads(files.read_text(self._spark, uri, "The receipt"))
            committed_versions.append(
                SlotVersion(
                    manifest["number"], uri.rpartition("/")[0], manifest["facts"]
                )
            )
        return sorted(committed_versions)

    def free(self, active_versions: Collection[SlotVersion]) -> str:
        """Return an unused slot directory. Overwriting it also removes its old manifest."""
        active_folders = {version.folder for version in active_versions}
        folders = (files.join(self._root, f"slot-{index}") for index in count())
        return next(folder for folder in folders if folder not in active_folders)

    def commit(self, folder: str, **facts: object) -> SlotVersion:
        """Commit the contents of ``folder`` as the latest version."""
        version_number = 1 + max(
            (version.number for version in self.versions()), default=0
        )
        manifest = json.dumps({"number": version_number, "facts": facts})
        files.write_bytes(
            self._spark, files.join(folder, _MANIFEST_FILE), manifest.encode()
        )
        return SlotVersion(version_number, folder, facts)
