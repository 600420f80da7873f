"""Early stopping: truncate each model to the round with its best validation loss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct, when

from textscreen.operators.trees import MODEL_KEY

PATIENCE = 100


def apply_early_stopping(loss_curves: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Find the first round at which each model's loss has not improved for ``patience`` rounds.

    ``best_round`` and ``best_loss`` are the best up to ``stop_round``; ties go to the earliest round.
    ``stopped`` is false if the curve ends before early stopping triggers. A curve has one row per
    tree, so the window size is independent of the number of records.
    """
    cumulative_window = Window.partitionBy(*MODEL_KEY).orderBy("round_no")
    running_best = loss_curves.withColumn(
        "best", F.min(struct("log_loss", "round_no")).over(cumulative_window)
    )
    should_stop = col("round_no") - col("best.round_no") >= patience
    round_state = struct("round_no", "best")
    final_states = running_best.groupBy(*MODEL_KEY).agg(
        count("*").cast("int").alias("n_rounds"),
        coalesce(F.min(when(should_stop, round_state)), F.max(round_state)).alias(
            "end"
        ),
        bool_or(should_stop).alias("stopped"),
    )
    return final_states.select(
        *MODEL_KEY,
        "n_rounds",
        col("end.best.round_no").alias("best_round"),
        col("end.best.log_loss").alias("best_loss"),
        col("end.round_no").alias("stop_round"),
        "stopped",
    )


def truncate_to_best_round(trees: DataFrame, best_rounds: DataFrame) -> DataFrame:
    """Keep each model's trees up to the ``best_round`` found by ``apply_early_stopping``."""
    joined = trees.join(best_rounds.select(*MODEL_KEY, "best_round"), list(MODEL_KEY))
    return joined.filter(col("round_no") <= col("best_round")).select(*trees.columns)
