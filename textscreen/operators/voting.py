"""Ensemble voting: select the best grid points, exclude weak views, tally votes and rank records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    when,
)

from textscreen.functions.scores import binarize, ordered_mean
from textscreen.operators.lookups import join_long_tail, join_lookup
from textscreen.operators.ranking import add_row_numbers, add_running_totals
from textscreen.sources.storage import materialize

# Minimum out-of-fold F-beta required for a view to vote.
MIN_VOTER_FBETA = 0.83
# Differences between mean scores within this tolerance are treated as rounding error.
SCORE_TOLERANCE = 1e-12


def mark_best(
    tuning_results: DataFrame, keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add ``is_best`` for each group's highest ``fbeta``, breaking ties by lowest ``tiebreak_col``.

    ``tuning_results`` has one row per setting, so window partitions don't grow with the record count.
    """
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("fbeta"), tiebreak_col)
    )
    return tuning_results.withColumn("is_best", rank == 1)


def apply_quality_gate(
    tuning_results: DataFrame, min_fbeta: float = MIN_VOTER_FBETA
) -> DataFrame:
    """Add a ``kept`` flag for rows whose ``fbeta`` meets the minimum required to vote."""
    return tuning_results.withColumn("kept", col("fbeta") >= min_fbeta)


def select_best_grid_points(
    tuning_results: DataFrame, keys: Sequence[str], min_fbeta: float = MIN_VOTER_FBETA
) -> DataFrame:
    """Return each group's best grid point, with the candidate count ``n_points`` and ``kept`` flag."""
    n_points = count("*").over(Window.partitionBy(*keys)).cast("int")
    marked = mark_best(
        tuning_results.withColumn("n_points", n_points), keys, "grid_idx"
    )
    return apply_quality_gate(marked.filter("is_best").drop("is_best"), min_fbeta)


def cast_votes(scores: DataFrame, voters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join scores to their voters and add a 0/1 ``vote`` based on each voter's ``threshold``."""
    vote = binarize(col("score"), col("threshold"))
    return join_lookup(scores, voters, keys).withColumn("vote", vote)


def pivot_votes(
    votes: DataFrame, keys: Sequence[str], views: Sequence[str]
) -> DataFrame:
    """Pivot votes to one row per group of ``keys``, with a ``pred_<view>`` column per view."""
    columns = [
        F.max(when(col("view_name") == view, col("vote"))).alias(f"pred_{view}")
        for view in views
    ]
    return (
        votes.groupBy(*keys).agg(*columns)
        if columns
        else votes.select(*keys).distinct()
    )


def tally_votes(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count votes from ``kept`` views. ``decision`` requires a strict majority, so a tie gives 0.

    ``score`` is the mean score of the views that voted.
    """
    return (
        votes.filter(col("kept") & col("vote").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("n_votes"),
            F.sum("vote").cast("int").alias("n_yes"),
            ordered_mean("score").alias("score"),
        )
        .withColumn("decision", (2 * col("n_yes") > col("n_votes")).cast("int"))
    )


def fill_template(
    template: DataFrame, tally: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the vote tally onto the template. ``judgement`` is null for rows with no votes."""
    unlabeled = template.drop("judgement")
    return (
        unlabeled.join(tally, list(keys), "left")
        .fillna(0, ["n_votes", "n_yes"])
        .select(
            *unlabeled.columns, "n_votes", "n_yes", col("decision").alias("judgement")
        )
    )


def rank_review_queue(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a one-based ``queue_rank`` per group, by most yes votes, highest score, then lowest id."""
    tiered = _add_score_tiers(materialize(flagged), [*keys, "n_yes"])
    order_by = [desc("n_yes"), "tier", "id"]
    return add_row_numbers(tiered, keys, order_by, "queue_rank", start=1).drop("tier")


def _add_score_tiers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``tier``, a dense rank by descending ``score`` that treats gaps within tolerance as ties.

    Rounding would separate close scores on either side of a rounding boundary. Instead, scores are
    binned with the tolerance as bin width, and adjacent bins share a tier if their scores are close.
    """
    binned = df.withColumn("cell", floor(col("score") / SCORE_TOLERANCE))
    bin_stats = (
        binned.select(*keys, "cell", "score", explode(lit([0, 1])).alias("above"))
        .groupBy(*keys, (col("cell") - col("above")).alias("cell"))
        .agg(
            F.max(when(col("above") == 0, col("score"))).alias("highest"),
            F.min(when(col("above") == 1, col("score"))).alias("next_up"),
            count_if(col("above") == 0).alias("n_rows"),
        )
        .filter(col("highest").isNotNull())
    )
    tier_increment = when(
        col("next_up") - col("highest") <= SCORE_TOLERANCE, 0
    ).otherwise(1)
    tiers = add_running_totals(
        bin_stats.withColumn("step", tier_increment), keys, [desc("cell")], ["step"]
    )
    tiers = materialize(
        tiers.select(*keys, "cell", "n_rows", col("running_step").alias("tier"))
    )
    return join_long_tail(binned, tiers, [*keys, "cell"], "n_rows").drop(
        "cell", "n_rows"
    )


def compute_miss_rates(votes: DataFrame) -> DataFrame:
    """Compute each positive record's false negative rate across the ``kept`` voters that scored it."""
    return (
        votes.filter(col("kept") & (col("judgement") == 1))
        .groupBy("id")
        .agg(
            count("*").cast("int").alias("n_scored"),
            count_if(col("vote") == 0).cast("int").alias("n_missed"),
            (count_if(col("vote") == 0) / count("*")).alias("miss_rate"),
            F.min("score").alias("lowest_score"),
        )
    )
