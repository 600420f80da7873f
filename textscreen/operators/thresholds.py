"""Tune decision thresholds to maximize F-beta.

Input rows must have a ``judgement`` label (0 or 1) and a valid ``score``. Each group of ``keys`` is
processed independently. A record is predicted positive if its score is at least the threshold.
Ties in F-beta are broken by choosing the highest threshold.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    get,
    greatest,
    lit,
    log,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from textscreen.functions.scores import BETA, fbeta
from textscreen.operators.lookups import join_lookup
from textscreen.operators.ranking import add_running_totals
from textscreen.sources.storage import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# Bin scores by log odds to get equally fine resolution near 0 and near 1.
BINS_PER_LOG_ODDS = 16
MAX_LOG_ODDS = 40
N_BINS = 2 * MAX_LOG_ODDS * BINS_PER_LOG_ODDS + 1


def with_fbeta(counts: DataFrame, beta: float = BETA) -> DataFrame:
    """Add an ``fbeta`` column computed from ``tp``, ``fp`` and ``fn``."""
    return counts.withColumn("fbeta", fbeta(col("tp"), col("fp"), col("fn"), beta))


def sweep_thresholds(
    scored: DataFrame, keys: Sequence[str], beta: float = BETA
) -> DataFrame:
    """Compute confusion counts and ``fbeta`` using each distinct score as the ``threshold``.

    ``pos`` and ``neg`` count the positive and negative records with exactly that score.
    """
    score_counts = scored.groupBy(*keys, col("score").alias("threshold")).agg(
        *_counts(_class_indicators())
    )
    cumulative = add_running_totals(
        score_counts, keys, [desc("threshold")], ["pos", "neg"]
    )
    return with_fbeta(
        cumulative.withColumns(_confusion_from_totals()).select(
            *score_counts.columns, *CONFUSION_COLUMNS
        ),
        beta,
    )


def evaluate_scores(
    scored: DataFrame, keys: Sequence[str], beta: float = BETA
) -> DataFrame:
    """Compute the ``tune_threshold`` result and the ROC ``auc`` in one sweep over all scores.

    ``auc`` counts a tied pair as one half, and is null if either class is missing.
    """
    concordant_pairs = F.sum(col("neg") * (col("tp") - col("pos") / 2))
    auc = try_divide(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))
    return _select_best_points(
        sweep_thresholds(scored, keys, beta), keys, beta, auc=auc
    )


def tune_threshold(
    scored: DataFrame, keys: Sequence[str], beta: float = BETA
) -> DataFrame:
    """Find each group's best ``threshold`` among its scores, with confusion counts and ``fbeta``.

    Finds the exact optimum without sorting all scores. A histogram gives an upper bound on F-beta
    per bin, and only scores in the few bins that could contain the optimum are evaluated.
    """
    binned = _with_bin(materialize(scored.select(*keys, "judgement", "score")))
    histogram = binned.groupBy(*keys, "bin").agg(*_counts(_class_indicators()))
    curve = _search_bins(binned, histogram, keys, keys, _class_indicators(), beta)
    return _select_best_points(
        with_fbeta(curve.withColumns(_confusion_from_totals()), beta), keys, beta
    )


def tune_on_other_folds(
    scored: DataFrame, keys: Sequence[str], beta: float = BETA
) -> DataFrame:
    """Evaluate each held-out ``fold`` at the threshold tuned on the group's other folds combined.

    Only the histogram and the scores in candidate bins are replicated per fold.
    """
    binned = _with_bin(
        materialize(scored.selectExpr(*keys, "fold AS home", "judgement", "score"))
    )
    fold_counts = materialize(binned.groupBy(*keys, "home", "judgement", "bin").count())
    folds = fold_counts.selectExpr(*keys, "home AS fold").distinct()
    is_held_out = col("home") == col("fold")
    indicators = {
        name: ~is_held_out & condition
        for name, condition in _class_indicators().items()
    }
    indicators |= {
        f"own_{name}": is_held_out & condition
        for name, condition in _class_indicators().items()
    }
    histogram = (
        join_lookup(fold_counts, folds, keys, salt_by="bin")
        .groupBy(*keys, "fold", "bin")
        .agg(*_counts(indicators, weight=col("count")))
    )
    curve = _search_bins(binned, histogram, keys, [*keys, "fold"], indicators, beta)
    candidates = curve.filter(col("pos") + col("neg") > 0).withColumns(
        _confusion_from_totals()
    )
    evaluated = with_fbeta(candidates, beta).withColumns(
        _confusion_from_totals("own_pos", "own_neg")
    )
    return _select_best_points(evaluated, [*keys, "fold"], beta)


def tune_threshold_approximately(
    scored: DataFrame, keys: Sequence[str], tolerance: float = 0.005, beta: float = BETA
) -> DataFrame:
    """Find a threshold within ``tolerance`` of the best F-beta, in two passes for any distribution.

    The candidates are quantiles of the positive-class scores. Raising the optimal threshold to the
    next candidate adds no false positives and loses less than one quantile step of recall, which
    lowers F-beta by at most ``1 + 1 / beta**2`` times that step. Counts at each candidate are exact.
    """
    recall_step = tolerance / (1 + 1 / beta**2)
    n_bits = math.ceil(math.log2(2 / recall_step))
    n_candidates = 2**n_bits
    scored = materialize(scored.select(*keys, "judgement", "score"))

    quantiles = ", ".join(
        f"{step} / {n_candidates - 1}" for step in range(n_candidates)
    )
    positive_score = when(col("judgement") == 1, col("score"))
    approx_quantiles = percentile_approx(
        positive_score, expr(f"array({quantiles})"), 4 * n_candidates
    )
    edges = materialize(scored.groupBy(*keys).agg(approx_quantiles.alias("edges")))

    # Binary search for the highest candidate at or below each score; use 0 if there is none.
    binned = join_lookup(scored, edges, keys, salt_by="score").withColumn(
        "slot", lit(0)
    )
    for bit in reversed(range(n_bits)):
        probe_idx = col("slot") + 2**bit
        meets_threshold = get("edges", probe_idx) <= col("score")
        binned = binned.withColumn(
            "slot", when(meets_threshold, probe_idx).otherwise(col("slot"))
        )
    edge = get("edges", col("slot"))
    threshold = when(edge <= col("score"), edge).otherwise(0.0).alias("threshold")

    threshold_counts = binned.groupBy(*keys, threshold).agg(
        *_counts(_class_indicators())
    )
    cumulative = add_running_totals(
        threshold_counts, keys, [desc("threshold")], ["pos", "neg"], n_candidates + 1
    )
    return _select_best_points(
        with_fbeta(cumulative.withColumns(_confusion_from_totals()), beta), keys, beta
    )


def _class_indicators() -> dict[str, Column]:
    return {"pos": col("judgement") == 1, "neg": col("judgement") == 0}


def _counts(indicators: Mapping[str, Column], weight: Column | int = 1) -> list[Column]:
    return [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for name, condition in indicators.items()
    ]


def _confusion_from_totals(
    pos_col: str = "pos", neg_col: str = "neg"
) -> dict[str, Column]:
    """Derive confusion counts from per-class running totals in descending score order."""
    return {
        "tp": col(f"running_{pos_col}"),
        "fp": col(f"running_{neg_col}"),
        "fn": col(f"total_{pos_col}") - col(f"running_{pos_col}"),
        "tn": col(f"total_{neg_col}") - col(f"running_{neg_col}"),
    }


def _select_best_points(
    curve: DataFrame, keys: Sequence[str], beta: float, **extra_aggs: Column
) -> DataFrame:
    """Return the point with the highest ``fbeta`` per group, along with any ``extra_aggs``."""
    best = max_by(
        struct("threshold", *CONFUSION_COLUMNS), struct("fbeta", "threshold")
    ).alias("best")
    points = curve.groupBy(*keys).agg(
        best, *(column.alias(name) for name, column in extra_aggs.items())
    )
    return with_fbeta(
        points.dropna(subset="best").select(*keys, "best.*", *extra_aggs), beta
    )


def _with_bin(scored: DataFrame) -> DataFrame:
    epsilon = lit(math.exp(-MAX_LOG_ODDS))
    odds = greatest("score", epsilon) / greatest(1.0 - col("score"), epsilon)
    return scored.withColumn("bin", floor(log(odds) * BINS_PER_LOG_ODDS))


def _search_bins(
    binned: DataFrame,
    histogram: DataFrame,
    join_keys: Sequence[str],
    keys: Sequence[str],
    indicators: Mapping[str, Column],
    beta: float,
) -> DataFrame:
    """Compute running totals of ``indicators`` per distinct score in bins that may hold the optimum.

    A bin's upper bound is the F-beta from flagging all of its positives and none of its negatives.
    The bin is pruned if that bound is below the best F-beta achieved at any bin's lower edge.
    """
    bin_totals = add_running_totals(
        histogram, keys, [desc("bin")], list(indicators), N_BINS
    )
    tp, fp, fn, _ = _confusion_from_totals().values()
    best_edge_fbeta = F.max(fbeta(tp, fp, fn, beta)).over(Window.partitionBy(*keys))
    may_contain_optimum = (col("pos") > 0) & (
        fbeta(tp, fp - col("neg"), fn, beta) >= best_edge_fbeta
    )
    is_top_bin_of_negative_group = (tp + fn == 0) & (fp == col("neg"))
    total_cols = {
        f"above_{name}": col(f"running_{name}") - col(name) for name in indicators
    }
    total_cols |= {f"all_{name}": col(f"total_{name}") for name in indicators}
    candidate_bins = materialize(
        bin_totals.withColumns(
            total_cols
            | {"is_promising": may_contain_optimum | is_top_bin_of_negative_group}
        )
        .filter("is_promising")
        .select(*keys, "bin", *total_cols, sum(map(col, indicators)).alias("size"))
    )
    max_bin_size = candidate_bins.agg(F.max("size")).first()[0] or 0

    score_counts = (
        join_lookup(
            binned, candidate_bins.drop("size"), [*join_keys, "bin"], salt_by="score"
        )
        .groupBy(*keys, "bin", *total_cols, col("score").alias("threshold"))
        .agg(*_counts(indicators))
    )
    within_bin_totals = add_running_totals(
        score_counts,
        [*keys, "bin"],
        [desc("threshold")],
        list(indicators),
        max_bin_size,
    )
    return within_bin_totals.withColumns(
        {
            f"running_{name}": col(f"above_{name}") + col(f"running_{name}")
            for name in indicators
        }
        | {f"total_{name}": col(f"all_{name}") for name in indicators}
    )
