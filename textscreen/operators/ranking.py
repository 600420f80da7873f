"""Running totals and row numbers over groups that are too large for one task.

A standard window sorts an entire group in one task. To keep windows small, each group is
range-partitioned by its sort order, and each range gets an offset row holding the sum of all
preceding ranges.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    first,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from textscreen.sources.storage import materialize

# Maximum group size to sort in a single task.
ROWS_PER_TASK = 1_000_000

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Order = Sequence[Column | str]


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_cols: Sequence[str],
    largest_group: float = math.inf,
) -> DataFrame:
    """Add ``running_X`` (including the current row) and ``total_X`` for each value column ``X``.

    Rows are grouped by ``keys`` and sorted by ``order_by``, which should have no ties. If the
    caller can guarantee a small ``largest_group``, a standard window is used.
    """
    if largest_group > ROWS_PER_TASK:
        return _totals_by_range(
            _with_range_buckets(df, keys, order_by), keys, order_by, value_cols
        )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            f"running_{name}": F.sum(name).over(window.rowsBetween(*_CUMULATIVE_FRAME))
            for name in value_cols
        }
        | {
            f"total_{name}": F.sum(name).over(window.rowsBetween(*_UNBOUNDED_FRAME))
            for name in value_cols
        }
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str, start: int = 0
) -> DataFrame:
    """Add per-group row numbers as column ``name``, sorted by ``order_by``, from ``start``."""
    return _number_by_range(
        _with_range_buckets(df, keys, order_by), keys, order_by, name, start
    )


def add_shuffled_row_numbers(
    df: DataFrame, keys: Sequence[str], name: str, random_state: int, n_rows: int
) -> DataFrame:
    """Add zero-based per-group row numbers as column ``name``, sorted by a seeded hash of ``id``.

    Hashes are uniformly distributed, so their leading bits define the ranges without sampling.
    ``n_rows`` affects only the number of ranges, not the resulting row numbers.
    """
    id_hash = xxhash64(lit(random_state), "id")
    range_bits = 6 + (n_rows // ROWS_PER_TASK).bit_length()
    bucketed = df.withColumn("_range", shiftright(id_hash, 64 - min(range_bits, 20)))
    return _number_by_range(bucketed, keys, [id_hash, "id"], name, start=0)


def _with_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a ``_range`` bucket id, materialized so retries see the same sampled range bounds."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("_range", spark_partition_id()))


def _number_by_range(
    bucketed: DataFrame, keys: Sequence[str], order_by: Order, name: str, start: int
) -> DataFrame:
    running_counts = _totals_by_range(
        bucketed.withColumn("_rows", lit(1)), keys, order_by, ["_rows"]
    )
    row_number = col("running__rows") + (start - 1)
    return running_counts.select(
        *bucketed.drop("_range").columns, row_number.alias(name)
    )


def _totals_by_range(
    bucketed: DataFrame, keys: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_range")
    preceding = window.rowsBetween(*_PRECEDING_FRAME)
    unbounded = window.rowsBetween(*_UNBOUNDED_FRAME)
    offset_rows = (
        bucketed.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            "_range",
            lit(True).alias("_opening"),
            *(F.sum(name).over(preceding).alias(name) for name in value_cols),
            *(
                F.sum(name).over(unbounded).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    cumulative = (
        Window.partitionBy(*keys, "_range")
        .orderBy(asc_nulls_last("_opening"), *order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    running = {f"running_{name}": F.sum(name).over(cumulative) for name in value_cols}
    totals = {
        f"total_{name}": first(f"total_{name}").over(cumulative) for name in value_cols
    }
    return (
        bucketed.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(running | totals)
        .filter(col("_opening").isNull())
        .select(*bucketed.drop("_range").columns, *running, *totals)
    )
