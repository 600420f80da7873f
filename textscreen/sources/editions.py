"""Versioned exports in which a rerun supersedes earlier partitions without deleting files."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from textscreen.sources.artifacts import COMPLETION_MARKER
from textscreen.sources.storage import create_file, exists, list_dir, read_file

CURRENT_VERSION_FILE = "current.json"


def next_numbered_path(spark: SparkSession, base_dir: str, prefix: str) -> str:
    """Return ``<base_dir>/<prefix>-NNNN`` with the next sequence number."""
    return f"{base_dir}/{prefix}-{max(_numbers(spark, base_dir, prefix), default=0) + 1:04}"


def _numbers(spark: SparkSession, base_dir: str, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name) for name in list_dir(spark, base_dir)
    )
    return sorted(int(match[1]) for match in matches if match)


@dataclass(frozen=True)
class VersionedTableStore:
    """Stores each run's partitions as a new version: ``edition-NNNN/<table>/<key>=<value>/``.

    A partition resolves to the latest version that contains it in any table. A rerun therefore
    replaces that partition atomically across all tables, including those it wrote no rows to, and
    leaves other partitions unchanged. A version is committed by listing the active partition paths
    in its ``current.json`` and writing a completion marker. Uncommitted versions are ignored.
    """

    spark: SparkSession
    folder: str

    def publish(self, write: Callable[[str], object]) -> str:
        """Call ``write`` with a new version directory, commit the version and return its path."""
        version_dir = next_numbered_path(self.spark, self.folder, "edition")
        updates = {}
        write(version_dir)
        for table in list_dir(self.spark, version_dir):
            for partition in list_dir(self.spark, f"{version_dir}/{table}"):
                if "=" in partition:
                    rel_path = f"{version_dir}/{table}/{partition}".removeprefix(
                        f"{self.folder}/"
                    )
                    updates.setdefault(partition, {})[table] = rel_path
        manifest = json.dumps(self._in_force() | updates, indent=2)
        create_file(
            self.spark, f"{version_dir}/{CURRENT_VERSION_FILE}", manifest.encode()
        )
        create_file(self.spark, f"{version_dir}/{COMPLETION_MARKER}")
        return version_dir

    def current(self, table: str) -> dict[str, str]:
        """Return the active partition paths of ``table``, keyed by ``<key>=<value>``."""
        entries = self._in_force().items()
        return {
            name: f"{self.folder}/{paths[table]}"
            for name, paths in entries
            if table in paths
        }

    def _in_force(self) -> dict[str, dict[str, str]]:
        for version in reversed(_numbers(self.spark, self.folder, "edition")):
            version_dir = f"{self.folder}/edition-{version:04}"
            if exists(self.spark, f"{version_dir}/{COMPLETION_MARKER}"):
                return json.loads(
                    read_file(self.spark, f"{version_dir}/{CURRENT_VERSION_FILE}")
                )
        return {}
