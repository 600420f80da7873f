"""A merge-on-read Parquet table that applies each batch of changes exactly once, by batch ID."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textscreen.schemas import Schema, schema_to_ddl
from textscreen.sources.artifacts import COMPLETION_MARKER
from textscreen.sources.storage import create_file, exists, list_dir, get_size_bytes

# Compaction threshold that limits the number of parts a read has to merge.
MAX_PARTS = 256


class _TablePart(NamedTuple):
    batch_id: int
    path: str


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that is read by merging the latest snapshot in ``path`` with subsequent deltas.

    ``merge`` reduces rows to one per key, for example by keeping the latest version or summing
    counts, and must be independent of batch boundaries. Without it, the table is append-only. Each
    part is partitioned by the ``folders`` columns.

    A batch is normally written as a delta. Compaction writes a new snapshot only when the deltas
    reach the size of the previous one or the table reaches ``MAX_PARTS``, which avoids rewriting a
    large table for every small change. Parts are immutable, and partial writes are never read.
    """

    spark: SparkSession
    path: str
    schema: Schema
    merge: Callable[[DataFrame], DataFrame] | None = None
    folders: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        parts = list(self._newest_first())
        df = self._rows(parts)
        return (
            self.merge(df).select(*self.schema) if self.merge and len(parts) > 1 else df
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write ``changes``, which must already be merged within the batch.

        Batch IDs must increase. An already committed batch is evaluated but not written, because
        a stream that replays it still needs to rebuild its state.
        """
        part_type = "changes"
        df = changes.select(*self.schema)
        latest = next(self._newest_first(), None)
        if latest and batch_id <= latest.batch_id:
            df.write.format("noop").mode("append").save()
            return
        if (
            latest
            and self.merge
            and self._needs_snapshot(parts := list(self._newest_first()))
        ):
            part_type = "snapshot"
            df = self.merge(df.unionByName(self._rows(parts)))
        path = f"{self.path}/part={batch_id:012}-{part_type}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*self.folders).parquet(path)
        create_file(self.spark, f"{path}/{COMPLETION_MARKER}")

    def _newest_first(self) -> Iterator[_TablePart]:
        """Yield committed parts, newest first, up to and including the latest snapshot."""
        for name in reversed(list_dir(self.spark, self.path)):
            if exists(self.spark, f"{self.path}/{name}/{COMPLETION_MARKER}"):
                batch_id, part_type, _ = name.removeprefix("part=").split("-")
                yield _TablePart(int(batch_id), f"{self.path}/{name}")
                if part_type == "snapshot":
                    return

    def _needs_snapshot(self, parts: list[_TablePart]) -> bool:
        *delta_sizes, base_size = (
            get_size_bytes(self.spark, part.path) for part in parts
        )
        return sum(delta_sizes) >= base_size or len(parts) >= MAX_PARTS

    def _rows(self, parts: list[_TablePart]) -> DataFrame:
        reader = self.spark.read.schema(schema_to_ddl(self.schema))
        if parts:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(part.path for part in parts)).select(*self.schema)


def create_counter_table(
    spark: SparkSession, path: str, keys: Schema, count_cols: Sequence[str]
) -> MergeOnReadTable:
    """Create a table that sums ``count_cols`` per key across batches."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))

    return MergeOnReadTable(
        spark, path, {**keys, **dict.fromkeys(count_cols, "bigint")}, sum_counts
    )
