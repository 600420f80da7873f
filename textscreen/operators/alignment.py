"""Data quality checks for experiment inputs: completeness and id consistency across tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from textscreen.functions.vectors import array_sum
from textscreen.schemas import quote_identifier


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns, missing (null or NaN) cells and incomplete rows of each table."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    null_checks = ", ".join(
        (
            f"isnull(nanvl({quote_identifier(column)}, NULL))"
            if data_type in ("float", "double")
            else f"isnull({quote_identifier(column)})"
        )
        for column, data_type in df.dtypes
    )
    missing_counts = df.selectExpr(
        f"array_size(array_remove(array({null_checks}), false)) AS n_missing"
    )
    return missing_counts.agg(
        lit(name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        coalesce(F.sum("n_missing"), lit(0)).alias("n_missing_cells"),
        count_if(col("n_missing") > 0).alias("n_incomplete_rows"),
    )


def add_row_checksums(features: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add each row's non-missing feature count (``n_values``) and absolute sum (``abs_sum``)."""
    abs_exprs = ", ".join(
        f"abs(nanvl({quote_identifier(name)}, NULL))" for name in feature_cols
    )
    with_values = features.withColumn(
        "_present", expr(f"array_compact(array({abs_exprs}))")
    )
    checksums = {"n_values": array_size("_present"), "abs_sum": array_sum("_present")}
    return with_values.withColumns(checksums).drop("_present")


def find_unmatched_ids(
    tables: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each id that is ``present_in`` one table of a pair and ``missing_from`` the other.

    All pairs are compared in both directions with a single shuffle of the ids.
    """
    table_bits = {name: 1 << index for index, name in enumerate(tables)}
    tagged_ids = (
        tables[name].select("id", lit(bit).alias("bit"))
        for name, bit in table_bits.items()
    )
    membership = (
        reduce(DataFrame.unionByName, tagged_ids)
        .groupBy("id")
        .agg(bit_or("bit").alias("seen"))
    )
    mismatches = [
        when(
            col("seen").bitwiseAND(table_bits[source] | table_bits[target])
            == table_bits[source],
            struct(lit(source).alias("present_in"), lit(target).alias("missing_from")),
        )
        for pair in pairs
        for source, target in (pair, pair[::-1])
    ]
    return membership.select(inline(array_compact(array(*mismatches))), "id")
