"""An artifact store that lets a restarted job safely reuse committed results."""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, isnull, struct, transform, xxhash64
from pyspark.sql.types import ArrayType

from textscreen.sources.storage import create_file, exists, list_dir

MANIFEST_FILE = "_manifest.json"
COMPLETION_MARKER = "_COMPLETE"


def compute_fingerprints(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> list[str]:
    """Compute a fingerprint per column set in a single scan, independent of row order."""
    totals = [
        F.sum(row_hash(df, columns).cast("decimal(38,0)")) for columns in column_sets
    ]
    n_rows, *totals = df.agg(count("*"), *totals).first()
    return [
        digest([columns, n_rows, str(total)])
        for columns, total in zip(column_sets, totals)
    ]


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an expression that hashes each row's values in ``columns``."""
    # xxhash64 skips nulls, so add null flags to distinguish rows that differ only in null position.
    return xxhash64(*columns, *(_null_flags(df, name) for name in columns))


def _null_flags(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, ArrayType):
        return struct(
            isnull(name), array_size(name), transform(name, lambda x: x.isNull())
        )
    return isnull(name)


def compute_fingerprint(df: DataFrame) -> str:
    """Compute a content fingerprint over all columns of ``df``."""
    return compute_fingerprints(df, [df.columns])[0]


def digest(value: Any) -> str:
    """Return a truncated SHA-256 digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:20]


@dataclass(frozen=True)
class Artifact:
    """The path of a committed artifact and whether it was reused rather than newly written."""

    path: str
    reused: bool


@dataclass(frozen=True)
class ArtifactStore:
    """Stores named artifacts under a cache key that identifies their inputs and configuration.

    Each write goes to a unique directory and is committed with an empty completion marker.
    Directories without the marker are never read. Nothing is renamed, overwritten or deleted, so
    this is also safe on object stores.
    """

    spark: SparkSession
    root: str

    def find(self, name: str, cache_key: Mapping[str, Any]) -> Artifact | None:
        """Return the committed artifact for ``name`` and ``cache_key``, or ``None`` if absent."""
        prefix = digest(cache_key)
        for dir_name in list_dir(self.spark, f"{self.root}/{name}"):
            path = f"{self.root}/{name}/{dir_name}"
            if dir_name.startswith(prefix) and exists(
                self.spark, f"{path}/{COMPLETION_MARKER}"
            ):
                return Artifact(path, reused=True)
        return None

    def put(
        self, name: str, cache_key: Mapping[str, Any], write: Callable[[str], None]
    ) -> Artifact:
        """Call ``write`` with a new artifact directory, then commit it."""
        path = f"{self.root}/{name}/{digest(cache_key)}-{uuid.uuid4().hex[:12]}"
        create_file(
            self.spark,
            f"{path}/{MANIFEST_FILE}",
            json.dumps(cache_key, indent=2).encode(),
        )
        write(path)
        self.commit(name, path)
        return Artifact(path, reused=False)

    def commit(self, name: str, path: str) -> None:
        """Commit artifact ``name`` by writing the completion marker under ``path``."""
        create_file(self.spark, f"{path}/{COMPLETION_MARKER}")
