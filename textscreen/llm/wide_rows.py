"""Join narrow results to wide rows that contain full texts, while minimizing shuffled text."""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    isnotnull,
    lit,
    pmod,
    sha2,
    shiftright,
    unhex,
    when,
    xxhash64,
)

from textscreen.operators import lookups
from textscreen.sources.storage import materialize

# Maximum number of 64-bit words in the Bloom filter table, which bounds its broadcast size.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 3
# Above this many keys, the filter's false positive rate would be about 50% or more.
FILTER_KEYS = 32 * FILTER_WORDS


def join_wide(
    wide_df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequency_col: str | None = None,
) -> DataFrame:
    """Join ``wide_df`` to a narrow ``lookup`` with an ``inner``, ``left`` or ``left_anti`` join.

    The lookup is broadcast if its measured size is small enough. Otherwise, a Bloom filter of its
    keys is broadcast and only candidate matches are shuffled. Above ``FILTER_KEYS`` keys, all rows
    are shuffled. Every strategy gives the same result. If keys may be skewed, pass
    ``frequency_col`` to use ``join_salted``.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"Wide rows can't take part in a join of the kind {how!r}")
    if lookups.measure_table_bytes(lookup) <= lookups.BROADCAST_BYTES:
        return wide_df.join(broadcast(lookup), list(keys), how)

    def shuffle_join(df: DataFrame) -> DataFrame:
        if frequency_col:
            return lookups.join_salted(df, lookup, keys, frequency_col, how)
        return df.join(lookup.hint("merge"), list(keys), how)

    if lookup.count() > FILTER_KEYS:
        return shuffle_join(wide_df)
    candidates, unmatched = split_by_bloom_filter(wide_df, lookup, keys)
    joined = shuffle_join(candidates)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that cannot (e.g. null keys)."""
    cast_keys = [col(key).try_cast(lookup.schema[key].dataType) for key in keys]
    key_hash = xxhash64(*cast_keys)
    one = lit(1).cast("bigint")
    word_index = when(
        reduce(operator.and_, map(isnotnull, cast_keys)),
        pmod(key_hash, lit(FILTER_WORDS)),
    )
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.join(broadcast(bloom), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom.columns), probed.filter(
        ~may_match
    ).drop(*bloom.columns)


def search_model_shards(
    df: DataFrame,
    query: Column,
    shard_searches: Iterator[Column],
    is_hit: Callable[[Column], Column],
    combine: Callable[[Column], Column],
) -> DataFrame:
    """Add a ``found`` column by searching a model that is sharded to fit in task memory.

    Each of ``shard_searches`` searches one shard and must depend only on the string ``query``. The
    first is evaluated inline. Each remaining search scans the queries and materializes only its
    hits, deduplicated by query, so no shard requires a copy of the rows. ``combine`` merges an
    array of shard results into a single result.
    """
    first_search = next(shard_searches)
    keyed = df.withColumn("_subject", unhex(sha2(query, 256)))
    shard_hits = [
        materialize(
            keyed.select("_subject", search.alias("hit"))
            .filter(is_hit(col("hit")))
            .groupBy("_subject")
            .agg(first("hit").alias("hit"), count("*").alias("n_rows"))
        )
        for search in shard_searches
    ]
    if not shard_hits:
        return df.withColumn("found", first_search)
    merged_hits = materialize(
        reduce(DataFrame.union, shard_hits)
        .groupBy("_subject")
        .agg(collect_list("hit").alias("_hits"), F.max("n_rows").alias("_n_rows"))
    )
    results = concat(array(first_search), coalesce("_hits", array()))
    joined = join_wide(keyed, merged_hits, ["_subject"], "left", "_n_rows")
    return joined.select(*df.columns, combine(results).alias("found"))
