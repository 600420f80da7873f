"""Evaluate past experiments and build submissions from logged scores, without their models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, explode, lit, regexp_extract

from textscreen.operators.lookups import collect_bounded, join_lookup
from textscreen.operators.metrics import evaluate_predictions
from textscreen.operators.score_logs import (
    RUN_KEY,
    attach_labels,
    average_over_folds,
    average_over_seeds,
    pivot_scores_by_seed,
)
from textscreen.operators.thresholds import tune_threshold
from textscreen.operators.voting import (
    MIN_VOTER_FBETA,
    fill_template,
    cast_votes,
    select_best_grid_points,
    mark_best,
    tally_votes,
)
from textscreen.session import run_concurrently
from textscreen.sources.csv_files import read_csv, write_csv, write_submission
from textscreen.sources.editions import VersionedTableStore
from textscreen.sources.storage import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoggedRuns:
    """Runs of past experiments: their settings, out-of-fold score log and ground-truth labels."""

    runs: DataFrame
    oof_log: DataFrame
    labels: DataFrame
    gate: float = MIN_VOTER_FBETA

    @cached_property
    def tuned(self) -> DataFrame:
        """The settings and best threshold of each run that logged usable scores."""
        return tune_threshold(self._oof_means(self.oof_log), RUN_KEY).join(
            self.runs, "run_id"
        )

    @cached_property
    def winners(self) -> DataFrame:
        """The best run per experiment and view, flagged ``kept`` if it meets the minimum F-beta."""
        return materialize(
            select_best_grid_points(self.tuned, ["exp_name", "view_name"], self.gate)
        )

    def best_runs(self) -> DataFrame:
        """Return the best run of each experiment across all its views."""
        return (
            mark_best(self.tuned, ["exp_name"], "run_id")
            .filter("is_best")
            .drop("is_best")
        )

    def judged_votes(self) -> DataFrame:
        """Return out-of-fold votes on labeled records from the ``winners`` flagged ``kept``."""
        return self._votes(self._oof_means(self._of_winners(self.oof_log, gated=True)))

    def unjudged_votes(self, test_log: DataFrame, gated: bool = True) -> DataFrame:
        """Return votes on unlabeled records from ``winners`` (only ``kept`` ones if ``gated``)."""
        return self._votes(average_over_folds(self._of_winners(test_log, gated)))

    def ensemble_quality(self) -> DataFrame:
        """Return the F-beta of each experiment's majority vote and of its best single view."""
        vote_counts = tally_votes(self.judged_votes(), ["exp_name", "id", "judgement"])
        view_stats = (
            self.winners.filter("kept")
            .groupBy("exp_name")
            .agg(
                count("*").cast("int").alias("n_views"),
                F.max("fbeta").alias("best_view_fbeta"),
            )
        )
        return view_stats.join(
            evaluate_predictions(vote_counts, ["exp_name"], col("decision")), "exp_name"
        )

    def submit(
        self, test_log: DataFrame, template: DataFrame, output_dir: str
    ) -> DataFrame:
        """Fill the template for every experiment in ``test_log`` and write the submissions.

        An experiment with missing predictions gets no submission; those ids go to ``unanswered``.
        ``views`` lists each experiment's metrics and submission status. ``output_dir`` is a
        ``VersionedTableStore``, so a rerun supersedes all three outputs for its experiments only.
        """
        scoring_runs = self.runs.join(
            test_log.select("run_id").distinct(), "run_id", "left_semi"
        )
        names = collect_bounded(
            scoring_runs.select("exp_name").distinct(), "The experiment list"
        )
        names = lit(names["exp_name"].to_pylist()).cast("array<string>")
        keys = ["exp_name", "id"]
        predictions = materialize(
            fill_template(
                template.select(explode(names).alias("exp_name"), "id"),
                tally_votes(self.unjudged_votes(test_log), keys),
                keys,
            )
        )
        has_prediction = col("judgement").isNotNull()
        is_submitted = every(has_prediction).alias("submitted")
        statuses = materialize(predictions.groupBy("exp_name").agg(is_submitted))
        predictions = join_lookup(predictions, statuses, ["exp_name"])

        views = statuses.join(self.winners, "exp_name", "left").select(
            "exp_name", "submitted", "view_name", "threshold", "fbeta", "kept"
        )
        outputs = (
            (write_submission, predictions.filter("submitted"), "submissions"),
            (write_csv, views, "views"),
            (
                write_csv,
                predictions.filter(~has_prediction).select(*keys),
                "unanswered",
            ),
        )

        def write_outputs(version_dir: str) -> None:
            write_jobs = [
                partial(write, df, f"{version_dir}/{name}", folders=["exp_name"])
                for write, df, name in outputs
            ]
            run_concurrently(template.sparkSession, write_jobs)

        version_dir = VersionedTableStore(template.sparkSession, output_dir).publish(
            write_outputs
        )
        logger.info(
            "Submissions, and reports on those withheld, are in %s", version_dir
        )
        return predictions.select(*keys, "judgement", "submitted")

    def _oof_means(self, score_log: DataFrame) -> DataFrame:
        return attach_labels(average_over_seeds(score_log), self.labels)

    def _of_winners(self, score_log: DataFrame, gated: bool) -> DataFrame:
        """Filter out rows from non-voting runs before the shuffle."""
        voters = self.winners.filter("kept") if gated else self.winners
        return join_lookup(score_log, voters.select("run_id"), RUN_KEY)

    def _votes(self, mean_scores: DataFrame) -> DataFrame:
        voters = self.winners.select(
            "run_id", "exp_name", "view_name", "threshold", "kept"
        )
        return cast_votes(mean_scores, voters, RUN_KEY)


def export_scores_by_seed(
    score_log: DataFrame, output_dir: str, run_ids: Sequence[int] = ()
) -> DataFrame:
    """Write each run's scores as CSV with one column per seed, and read them back.

    ``output_dir`` is a ``VersionedTableStore``, so re-exporting ``run_ids`` leaves other runs
    unchanged. All runs get a column for every seed in ``score_log``.
    """
    spark = score_log.sparkSession
    seeds = collect_bounded(
        score_log.select("random_state").distinct(), "The list of random states"
    )
    pivoted = pivot_scores_by_seed(score_log, sorted(seeds["random_state"].to_pylist()))
    if run_ids:
        pivoted = pivoted.filter(col("run_id").isin(*run_ids))
    store = VersionedTableStore(spark, output_dir)
    rebalanced = pivoted.hint("rebalance", "run_id")
    store.publish(
        lambda version_dir: write_csv(
            rebalanced, f"{version_dir}/scores", folders=["run_id"]
        )
    )
    scores = pivoted.drop("run_id")
    paths = list(store.current("scores").values())
    run_id = regexp_extract("_metadata.file_path", r"run_id=(-?\d+)/[^/]+$", 1).cast(
        "bigint"
    )
    return read_csv(spark, paths, dict(scores.dtypes)).select(
        run_id.alias("run_id"), "*"
    )
