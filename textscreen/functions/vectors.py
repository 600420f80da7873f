"""Helpers for numeric arrays, including conversion to and from flat feature columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit

from textscreen.layout import vector_element_columns
from textscreen.schemas import quote_identifier


def pack(column_names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles, preserving nulls as null elements."""
    elements = ", ".join(f"double({quote_identifier(name)})" for name in column_names)
    return expr(f"array({elements})").cast("array<double>")


def unpack(vector_name: str, dimension: int) -> list[str]:
    """Return ``selectExpr`` expressions that expand an array into columns ``<vector_name>_000``, etc."""
    return [
        f"{quote_identifier(vector_name)}[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(vector_element_columns(vector_name, dimension))
    ]


def array_sum(values: Column | str) -> Column:
    """Sum the elements of an array from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
