"""On-disk storage for a tokenised corpus: shards of compressed id planes, plus index tables.

A store is a folder with ``shard-N.planes`` files (see ``planes``) and two Parquet tables:
``documents`` (``doc_id``, ``shard``, ``offset``, ``n_tokens``) and ``shards`` (``shard``,
``first_id``). The ``shards`` table is written last, so a store without it is incomplete.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, xxhash64

from textscreen.llm.batches import SLICE_BYTES, slice_by_size, iter_text_slices
from textscreen.llm.files import new_folder_uri, open_file, publish
from textscreen.llm.planes import CHUNK_IDS, PlaneLayout, PlaneReader, PlaneWriter
from textscreen.operators.lookups import broadcast_if_small
from textscreen.operators.ranking import add_running_totals
from textscreen.session import broadcast, ship_package
from textscreen.sources.storage import as_uri, write_table

SHARD_TEXT_BYTES = 64 << 20
_INDEX_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"


class TextEncoder(Protocol):
    """A tokenizer such as ``JsonTokenizer`` or ``PieceCodec``."""

    @property
    def vocab_size(self) -> int:
        """The largest token id plus one."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes a tokenised corpus in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: TextEncoder,
        eos_id: int,
        plane_bits: int = 8,
        chunk_ids: int = CHUNK_IDS,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> "TokenStore":
        """Encode every ``text``, append ``eos_id``, and store the ids by ascending ``doc_id``.

        Null or empty text is stored as just the EOS id, and long texts span multiple chunks. Null
        document ids sort first. Rows with duplicate ids are all stored, ordered by text hash.
        Other columns are ignored, and empty input produces a store with no shards.

        Texts are range-partitioned by id in one shuffle, and each partition is streamed to a shard.
        """
        if not 0 <= eos_id < 2**31:
            raise ValueError(f"{eos_id} can't be a token id")
        spark = docs.sparkSession
        uri = new_folder_uri(docs.sparkSession, folder)
        id_bytes = math.ceil(max(encoder.vocab_size - 1, eos_id, 1).bit_length() / 8)
        layout = PlaneLayout(chunk_ids, id_bytes, plane_bits)
        texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_shards = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_bytes / shard_text_bytes)
        )
        sort_keys = "doc_id", xxhash64("text")
        ordered = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write = partial(_write_shard, uri, broadcast(encoder), eos_id, layout)
        documents = write_table(
            ordered.mapInArrow(write, _INDEX_SCHEMA), f"{folder}/documents"
        )
        shard_sizes = documents.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
        totals = add_running_totals(
            shard_sizes, [], ["shard"], ["n"], largest_group=n_shards
        )
        write_table(
            totals.selectExpr("shard", "running_n - n AS first_id"), f"{folder}/shards"
        )
        return cls(spark, folder)

    def read(self, where: Column | None = None, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``.

        ``where`` filters on the first three columns, and only the matching documents' chunks are
        read. ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set.
        """
        ship_package(self.spark)
        documents = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.folder}/documents"
        )
        shards = broadcast_if_small(self.spark.read.parquet(f"{self.folder}/shards"))
        index = documents.join(shards, "shard").withColumn(
            "start", expr("first_id + offset")
        )
        filtered_index = index if where is None else index.filter(where)
        ids_type = "binary" if packed else "array<int>"
        return filtered_index.sortWithinPartitions("shard", "offset").mapInArrow(
            partial(_read_documents, as_uri(self.spark, self.folder), packed),
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )


def _shard_uri(uri: str, shard: int) -> str:
    return f"{uri}/shard-{shard:07d}.planes"


def _write_shard(
    uri: str,
    encoder: Broadcast[TextEncoder],
    eos_id: int,
    layout: PlaneLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    text_slices = iter_text_slices(batches)
    if (first_slice := next(text_slices, None)) is None:
        return
    with publish(_shard_uri(uri, shard)) as sink:
        writer = PlaneWriter(sink, layout)
        for doc_ids, texts in chain([first_slice], text_slices):
            token_ids = encoder.value.encode(texts)
            lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            offsets = writer.n_ids + np.cumsum(lengths + 1) - (lengths + 1)
            writer.append(
                np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), eos_id)
            )
            columns = [doc_ids, np.full(len(token_ids), shard), offsets, lengths + 1]
            yield pa.record_batch(columns, ["doc_id", "shard", "offset", "n_tokens"])
        writer.finish()


def _read_documents(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["shard"].unique().to_pylist():
            shard_rows = batch.filter(pc.equal(batch["shard"], shard))
            with open_file(_shard_uri(uri, shard)) as file:
                reader = PlaneReader(file)
                for row_slice in slice_by_size(
                    shard_rows["n_tokens"], SLICE_BYTES // 4
                ):
                    yield _with_ids(shard_rows[row_slice], reader, packed)


def _with_ids(
    index: pa.RecordBatch, reader: PlaneReader, packed: bool
) -> pa.RecordBatch:
    ids_per_doc = map(
        reader.read, index["offset"].to_pylist(), index["n_tokens"].to_pylist()
    )
    if packed:
        column = pa.array([ids.tobytes() for ids in ids_per_doc], pa.binary())
    else:
        column = pa.array(
            [ids.astype(np.int32) for ids in ids_per_doc], pa.list_(pa.int32())
        )
    return index.select(["doc_id", "start", "n_tokens"]).append_column("ids", column)
