"""Column expressions for probabilities and confusion matrix counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    isnan,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from textscreen.functions.vectors import array_sum

# One false negative is weighted as BETA squared (49) false positives.
BETA = 7


def is_probability(score: Column) -> Column:
    """Return whether the score is in [0, 1]. NaN returns false and null returns null."""
    return score.between(0.0, 1.0)


def binarize(score: Column, threshold: Column | float) -> Column:
    """Return 1 if ``score >= threshold``, else 0. A null or NaN score returns null."""
    return when(~isnan(score), (score >= threshold).cast("int"))


def fbeta(tp: Column, fp: Column, fn: Column, beta: float = BETA) -> Column:
    """Compute the F-beta score of the positive class, or 0 if there are no true positives."""
    weighted_tp = (1.0 + beta**2) * tp
    return when(
        tp > 0, weighted_tp / (weighted_tp + float(beta**2) * fn + fp)
    ).otherwise(0.0)


def count_non_null(scores: Sequence[Column]) -> Column:
    """Count the non-null scores in each row."""
    return sum(score.isNotNull().cast("int") for score in scores)


def row_mean(scores: Sequence[Column]) -> Column:
    """Compute the row-wise mean of the non-null scores, or null if all are null."""
    total = sum(coalesce(score, lit(0.0)) for score in scores)
    return try_divide(total, count_non_null(scores))


def ordered_mean(score: Column | str) -> Column:
    """Aggregate a small group of scores into a deterministic mean by summing in sorted order.

    ``avg`` sums in arrival order, so floating-point rounding can vary and flip the prediction
    for a record that lies exactly on a threshold.
    """
    sorted_scores = sort_array(collect_list(score))
    return try_divide(array_sum(sorted_scores), size(sorted_scores))


def mean_of_state_means(scores: Column) -> Column:
    """Average the scores within each random state, then across states.

    ``scores`` is a sorted array of (``random_state``, ``fold``, ``score``) structs, so the
    summation order depends only on the record's own scores.
    """

    def compute_state_mean(state: Column) -> Column:
        state_scores = F.filter(scores, lambda entry: entry["random_state"] == state)[
            "score"
        ]
        return array_sum(state_scores) / size(state_scores)

    states = array_distinct(scores["random_state"])
    return array_sum(transform(states, compute_state_mean)) / size(states)
