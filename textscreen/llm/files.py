"""Direct file I/O from Spark tasks, on any filesystem that PyArrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from textscreen.operators.lookups import BROADCAST_BYTES
from textscreen.sources.storage import as_uri, exists, read_file, get_size_bytes


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def new_folder_uri(spark: SparkSession, output_dir: str) -> str:
    """Return the output directory's URI for use in tasks, raising if the directory exists."""
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    return as_uri(spark, output_dir)


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    This prevents failed or duplicate task attempts from exposing a partially written file.
    """
    file_system, path = _resolve_filesystem(uri)
    directory, filename = posixpath.split(path)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast."""
    if (size := get_size_bytes(spark, path)) > BROADCAST_BYTES:
        raise ValueError(
            f"{path} has {size:,} bytes; at most {BROADCAST_BYTES:,} can be broadcast"
        )
    return read_file(spark, path)
