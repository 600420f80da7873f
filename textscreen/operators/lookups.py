"""Skew-aware joins to lookup tables, with size checks before broadcasting."""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

BROADCAST_BYTES = 64 << 20
SALTS = 64
# Maximum row size for a hot-key broadcast, which bounds the total broadcast size.
HOT_ROW_BYTES = 4096
# Fact rows per salt bucket. Only the SALTED_KEYS most frequent keys are salted.
FACTS_PER_SALT = 200
SALTED_KEYS = 1_000_000


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of scalars, strings and numeric arrays."""
    size = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += 8 * coalesce(array_size(field.name), lit(0))
    return size


def measure_table_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in bytes. Runs a job, so materialize expensive inputs first."""
    return df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0


def collect_bounded(
    df: DataFrame, description: str, limit: int = BROADCAST_BYTES
) -> pa.Table:
    """Collect a model table that every task needs in full; raise if it exceeds ``limit`` bytes."""
    size = measure_table_bytes(df)
    if size > limit:
        raise ValueError(
            f"{description} takes {size:,} bytes; at most {limit:,} can go to every task"
        )
    return df.toArrow()


def collect_in_chunks(
    df: DataFrame, key: Sequence[str], limit: int = BROADCAST_BYTES
) -> Iterator[pa.Table]:
    """Lazily collect a model table of any size in chunks of up to roughly ``limit`` bytes."""
    n_chunks = max(1, math.ceil(measure_table_bytes(df) / limit))
    for chunk_id in range(n_chunks):
        yield df.filter(pmod(xxhash64(*key), lit(n_chunks)) == chunk_id).toArrow()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to the narrow side of an unskewed join, or a merge hint if too large.

    Without a hint, Spark sizes an array as a single element and may broadcast the wide side.
    """
    return (
        broadcast(lookup)
        if measure_table_bytes(lookup) <= BROADCAST_BYTES
        else lookup.hint("merge")
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str = "id"
) -> DataFrame:
    """Inner-join per-record ``facts`` to a ``lookup`` with a row per run, view or experiment.

    The facts may be heavily skewed toward one key. A small lookup is broadcast. A large one is
    replicated once per salt, and the facts are salted by a hash of the ``salt_by`` column.
    """
    if measure_table_bytes(lookup) <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(keys))
    salted_facts = facts.withColumn("_salt", pmod(F.hash(salt_by), lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``facts`` to ``lookup``, salting hot keys in proportion to their frequency.

    ``frequency_col`` is the lookup column holding each key's fact count. Lookup rows are replicated
    once per salt, and facts are salted by a hash of all their columns. Only hashes of the hot keys
    are broadcast, so keys may have any length.
    """
    required_salts = ceil(col(frequency_col) / FACTS_PER_SALT)
    max_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = broadcast(
        lookup.filter(required_salts > 1)
        .groupBy(xxhash64(*keys).alias("_hot"))
        .agg(F.max(required_salts).alias("_salts"))
        .orderBy(desc("_salts"), "_hot")
        .limit(SALTED_KEYS)
    )
    n_salts = least(coalesce("_salts", lit(1)), lit(max_salts))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_hot", xxhash64(*keys)).join(
            hot_keys, "_hot", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted_facts = add_salt(facts, pmod(xxhash64(lit(1), *facts.columns), n_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and ``join_salted`` otherwise."""
    if measure_table_bytes(lookup) <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, frequency_col, how)


def join_long_tail(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Inner-join ``facts`` to a ``lookup`` that has a few hot keys and a long tail of rare ones.

    A small lookup is broadcast in full. Otherwise, only the top rows by ``frequency_col`` are
    broadcast, so hot keys still avoid a shuffle, and the remaining keys use a salted join.
    """
    keys = list(keys)
    if measure_table_bytes(lookup) <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), keys)
    hot_lookup = broadcast(
        lookup.filter(_estimate_row_bytes(lookup) <= HOT_ROW_BYTES)
        .orderBy(desc(frequency_col), *keys)
        .limit(BROADCAST_BYTES // HOT_ROW_BYTES)
    )
    tail_joined = join_salted(
        facts.join(hot_lookup, keys, "left_anti"), lookup, keys, frequency_col
    )
    return facts.join(hot_lookup, keys).unionByName(tail_joined)
