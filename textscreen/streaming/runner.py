"""Run streaming jobs on a Parquet file source and backfill them from stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from textscreen.operators.arrivals import split_by_arrival
from textscreen.schemas import Schema, schema_to_ddl
from textscreen.sources.storage import spread

REPLAY_BATCHES = 3
# Use RocksDB to keep state on disk, since unbounded state would exhaust the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` as a stream."""
    reader = spark.readStream.schema(schema_to_ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def create_foreach_batch_writer(
    stream: DataFrame, job_dir: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``job_dir``. ``batch_fn`` must be idempotent."""
    return stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", f"{job_dir}/progress"
    )


@contextmanager
def use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``STATE_STORE_CONF`` entries that the session hasn't already set."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the defaults applied by ``use_state_store_conf``."""
    with use_state_store_conf(SparkSession.active()):
        return writer.start()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(writer.trigger(availableNow=True)).awaitTermination()


def backfill_stream(
    tables: Sequence[tuple[DataFrame, Schema]],
    arrival_col: Column,
    writer_factory: Callable[..., DataStreamWriter],
    staging_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job from stored tables in arrival order.

    ``writer_factory`` takes one stream per table. The query is restarted for each batch and resumes
    from its checkpoint, as it would in scheduled runs.
    """
    spark = tables[0][0].sparkSession
    input_dirs = [f"{staging_dir}/inbox-{i}" for i in range(len(tables))]
    for batch in zip(
        *(split_by_arrival(table, arrival_col, n_batches) for table, _ in tables)
    ):
        streams = []
        for df, input_dir, (_, schema) in zip(batch, input_dirs, tables):
            spread(df).write.mode("append").parquet(input_dir)
            streams.append(read_parquet_stream(spark, input_dir, schema))
        run_available_now(writer_factory(*streams))
