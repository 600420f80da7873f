"""Column helpers for the operators that use only built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if lambdas reuse it.

    A named column is not enough: the optimizer may inline it into a lambda during filter pushdown.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")
