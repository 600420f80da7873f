"""Shared storage utilities built on the Hadoop FileSystem API, so any cluster URI works."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet's default row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20

_FAST_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set in ``spark.checkpoint.dir``.

    The checkpoint directory may be unset only in local mode, which falls back to a temporary
    directory that Spark creates for the session and removes on shutdown.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = f"file:{SparkFiles.getRootDirectory()}/shared"
    fs, hadoop_path = _get_fs_and_path(spark, shared_dir)
    shared_dir = fs.makeQualified(hadoop_path).toString()
    if not (sc.getCheckpointDir() or "").startswith(shared_dir):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its input files would leave at least half idle.

    Large tables and streams are returned unchanged to avoid the shuffle.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) <= cores / 2:
        return df
    row_groups = sum(
        1 + get_size_bytes(spark, unquote(path)) // ROW_GROUP_BYTES for path in files
    )
    return df.repartition(cores) if row_groups <= cores / 2 else df


def write_table(
    table: DataFrame, path: str, *folders: str, repetitive: bool = True
) -> DataFrame:
    """Write a new Parquet table, partitioned by the ``folders`` columns, and read it back.

    Use ``repetitive=False`` for high-cardinality data such as feature values, which are written
    twice as fast without dictionary encoding. This also switches to Zstandard: Snappy finds no
    repeated sequences in such data, while Zstandard still compresses the floating-point exponents.
    """
    writer = table.write.option("parquet.enable.dictionary", repetitive).partitionBy(
        *folders
    )
    writer.options(**({} if repetitive else _FAST_ZSTD_OPTIONS)).parquet(path)
    stored_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return stored_df.select(*table.columns) if folders else stored_df


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared directory so it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Persist ``tables`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    for table in tables:
        table.persist()
    try:
        yield
    finally:
        for table in tables:
            table.unpersist()
