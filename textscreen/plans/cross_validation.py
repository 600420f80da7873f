"""Cross-validated training: one model per trial and fold, each saved as soon as it is fitted."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    when,
    xxhash64,
)

from textscreen.layout import DEFAULT_VIEW, MODEL_BLOCK_COLUMNS, view_columns
from textscreen.operators.binned_boosting import HELD_OUT, fit_binned
from textscreen.operators.bins import CUT_SAMPLE_ROWS, N_BINS, Bins
from textscreen.operators.boosting import (
    Boosted,
    Booster,
    BoostingSettings,
    Learner,
    as_learner_input,
    as_scoring_input,
    grow_tree,
)
from textscreen.operators.lookups import broadcast_if_small, create_local_dataframe
from textscreen.operators.sampling import (
    N_FOLD,
    NEGATIVES_PER_POSITIVE,
    RANDOM_STATE,
    Folds,
)
from textscreen.operators.score_logs import attach_labels
from textscreen.operators.thresholds import evaluate_scores
from textscreen.operators.trees import ModelSet, TreeModel
from textscreen.operators.views import get_required_blocks, pack_blocks, view_vector
from textscreen.schemas import TREES_SCHEMA, schema_to_ddl
from textscreen.session import MAX_CONCURRENT_JOBS, run_concurrently
from textscreen.sources.artifacts import (
    Artifact,
    ArtifactStore,
    compute_fingerprints,
    row_hash,
)
from textscreen.sources.storage import cached, materialize, spread

logger = logging.getLogger(__name__)

_FOLD_MODEL_SCHEMA = {
    "view_name": "string",
    "grid_idx": "int",
    "ratio": "int",
    "random_state": "int",
    "fold": "int",
}
OOF_SCORES_SCHEMA = _FOLD_MODEL_SCHEMA | {
    "id": "bigint",
    "judgement": "int",
    "score": "double",
}
LOSS_CURVES_SCHEMA = _FOLD_MODEL_SCHEMA | {
    "round_no": "int",
    "n_valid": "bigint",
    "start_loss": "double",
    "valid_loss": "double",
    "best_round": "int",
    "stop_round": "int",
    "round_limit": "int",
}
# Target feature values per task, to amortize the histograms each task sends per tree level.
VALUES_PER_TASK = 4_000_000
# Above this many examples, features are binned once up front instead of per tree by Spark ML.
MAX_UNBINNED_EXAMPLES = 20_000
# Scoring this many binned examples outweighs the overhead of an extra task and output file.
SCORED_PER_TASK = 100_000


@dataclass(frozen=True)
class Trial:
    """A training configuration: view, boosting settings, fold seed and negatives per positive.

    A ``ratio`` of ``None`` uses the full training split without resampling. ``features``
    optionally restricts the trees to a subset of the view's features.
    """

    settings: BoostingSettings = BoostingSettings()
    view_name: str = DEFAULT_VIEW
    grid_idx: int = 0
    random_state: int = RANDOM_STATE
    ratio: int | None = NEGATIVES_PER_POSITIVE
    features: tuple[str, ...] | None = None

    def model_name(self, fold: int) -> str:
        """Return the name of a fold's model in the artifact store."""
        sampling = "whole" if self.ratio is None else f"ratio-{self.ratio}"
        grid_point = f"state-{self.random_state}/grid-{self.grid_idx}"
        view = self.view_name + (
            "" if self.features is None else f"-{len(self.features)}"
        )
        return f"{view}/{grid_point}/{sampling}/fold-{fold}"


@dataclass(frozen=True)
class FoldModel:
    """A stored model, with the out-of-fold scores for its held-out fold."""

    trial: Trial
    fold: int
    artifact: Artifact


def read_trees(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the trees from the given model directories."""
    return spark.read.schema(schema_to_ddl(TREES_SCHEMA)).parquet(
        *(f"{path}/trees" for path in paths)
    )


def read_oof_scores(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the out-of-fold scores from the given model directories."""
    return spark.read.schema(schema_to_ddl(OOF_SCORES_SCHEMA)).parquet(
        *(f"{path}/scores" for path in paths)
    )


def read_loss_curves(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the validation loss per boosting round from the given model directories."""
    return spark.read.schema(schema_to_ddl(LOSS_CURVES_SCHEMA)).parquet(
        *(f"{path}/curve" for path in paths)
    )


def get_model_paths(models: Sequence[FoldModel]) -> list[str]:
    """Return each model's artifact directory."""
    return [model.artifact.path for model in models]


def _weight(random_state: int, ratio: int | None, fold: int) -> Column:
    """Return a row's count in the fold's training sample, or ``HELD_OUT`` for validation rows."""
    draw_count = (
        lit(1) if ratio is None else col(f"draws_{random_state}_{ratio}")[fold - 1]
    )
    is_held_out = col(f"fold_{random_state}") == fold
    return when(is_held_out, HELD_OUT).otherwise(coalesce(draw_count, lit(0)))


@dataclass(frozen=True)
class CrossValidation:
    """Trains ``trials`` on the ``features`` rows that have a label in ``labels``.

    Trials with the same random state share fold assignments, and also training samples if their
    ratios match. Override ``make_folds`` or ``learner`` to use another splitter or tree learner.
    With the default learner, large datasets are binned and trained with ``fit_binned``.
    """

    features: DataFrame
    labels: DataFrame
    trials: Sequence[Trial]
    store: ArtifactStore
    n_fold: int = N_FOLD
    sampling_state: int = RANDOM_STATE
    make_folds: Callable[[DataFrame, int, int], Folds] = Folds.deal
    learner: Learner = grow_tree
    concurrent_fits: int = MAX_CONCURRENT_JOBS

    def run(self, folds: Sequence[int] | None = None) -> list[FoldModel]:
        """Train and save the models for ``folds`` (default: all), reusing any already stored."""
        return self.train(
            list(product(self.trials, folds or range(1, self.n_fold + 1)))
        )

    def train(self, trial_folds: Sequence[tuple[Trial, int]]) -> list[FoldModel]:
        """Like ``run``, for (trial, fold) pairs from ``trials``; ``features`` may be a subset."""
        self._check_sample_sizes(trial_folds)
        models = {
            (trial, fold): FoldModel(trial, fold, artifact)
            for trial, fold in trial_folds
            if (
                artifact := self.store.find(
                    trial.model_name(fold), self._identity(trial)
                )
            )
        }
        missing = [key for key in trial_folds if key not in models]
        logger.info("%d models are reused, %d are fitted", len(models), len(missing))
        if missing:
            models.update(zip(missing, self._fit(missing, self._save)))
        return [models[key] for key in trial_folds]

    def learning_curve(self, trial: Trial, fold: int) -> DataFrame:
        """Train and save one model, and return its losses and validation AUC per round."""
        self._check_sample_sizes([(trial, fold)])
        (boosted,) = self._fit([(trial, fold)], lambda _trial, _fold, fitted: fitted)
        self._save(trial, fold, boosted)
        trees = boosted.trees
        best_round = boosted.best_round
        model = TreeModel(trial.view_name, trial.random_state, fold, trees)
        scorer, train_df, valid_df = self._scoring(trial, model)
        train_loss = scorer.loss_curves(train_df).selectExpr(
            "round_no", "log_loss AS train_loss"
        )
        valid_loss = scorer.loss_curves(valid_df).selectExpr(
            "round_no", "log_loss AS valid_loss"
        )
        valid_metrics = evaluate_scores(scorer.staged_margins(valid_df), ["round_no"])
        return (
            train_loss.join(valid_loss, "round_no")
            .join(valid_metrics.selectExpr("round_no", "auc AS valid_auc"), "round_no")
            .withColumn("is_best", col("round_no") == best_round)
        )

    def n_draws(self, trial: Trial) -> int:
        """Return a trial's total training sample size across all folds."""
        folds = self._folds[trial.random_state]
        return sum(folds.sample_size(fold, trial.ratio) for fold in folds.numbers)

    @cached_property
    def _judged(self) -> DataFrame:
        return materialize(attach_labels(self.features.select("id"), self.labels))

    @cached_property
    def _folds(self) -> dict[int, Folds]:
        seeds = sorted({trial.random_state for trial in self.trials})
        return {
            seed: self.make_folds(self._judged, self.n_fold, seed) for seed in seeds
        }

    @cached_property
    def _n_examples(self) -> int:
        return max(sum(folds.sizes.values()) for folds in self._folds.values())

    @cached_property
    def _blocks(self) -> list[str]:
        return get_required_blocks(trial.view_name for trial in self.trials)

    @cached_property
    def _bins(self) -> Bins | None:
        """Feature bins, or ``None`` if unbinned. Bin edges don't depend on labels or trials."""
        fits_in_byte = all(
            2 <= trial.settings.max_bins <= N_BINS for trial in self.trials
        )
        is_large = self._n_examples > MAX_UNBINNED_EXAMPLES
        if not (self.learner is grow_tree and fits_in_byte and is_large):
            return None
        is_sampled = pmod(xxhash64("id"), lit(self._n_examples)) < CUT_SAMPLE_ROWS
        packed = pack_blocks(self.features.filter(is_sampled), self._blocks)
        sample = packed.join(
            broadcast(self._judged.filter(is_sampled)), "id", "left_semi"
        )
        names = [name for block in self._blocks for name in MODEL_BLOCK_COLUMNS[block]]
        return Bins.fit(
            sample.withColumn("features", concat(*packed.columns[1:])), names
        )

    @cached_property
    def _examples(self) -> DataFrame:
        """One row per example, with its fold per seed and its count in each training sample.

        Folds and samples are computed on ids alone, so the wide rows are shuffled at most once.
        Repeated draws become weights instead of duplicate rows. Binned examples store their bin
        indices as bytes in ``features`` and keep only a hash of each block's values.
        """
        assignments = None
        for seed, folds in self._folds.items():
            fold_df = folds.seats.select(
                "id", "judgement", col("fold").alias(f"fold_{seed}")
            )
            assignments = (
                fold_df
                if assignments is None
                else assignments.join(fold_df.drop("judgement"), "id")
            )
        for seed, folds in self._folds.items():
            requested_ratios = {
                trial.ratio for trial in self.trials if trial.random_state == seed
            }
            if ratios := sorted(requested_ratios - {None}):
                draw_cols = (f"draws_{seed}_{ratio}" for ratio in ratios)
                draw_counts = folds.draw_counts(ratios, self.sampling_state).toDF(
                    "id", *draw_cols
                )
                assignments = assignments.join(draw_counts, "id", "left")
        df = spread(pack_blocks(self.features, self._blocks))
        if self._bins:
            hashes = {name: row_hash(df, [name]) for name in df.columns[1:]}
            df = self._bins.encode(
                df.withColumns(hashes | {"features": concat(*hashes)})
            )
        return materialize(df.join(broadcast_if_small(materialize(assignments)), "id"))

    @cached_property
    def _vectors(self) -> dict[str, DataFrame]:
        """The examples in the learner's input format, keyed by view."""
        assignment_cols = [
            name for name in self._examples.columns if not name.endswith("_block")
        ]
        return {
            view: self._examples.select(
                *assignment_cols,
                as_learner_input(view_vector(view), len(view_columns(view))),
            )
            for view in {trial.view_name for trial in self.trials}
        }

    @cached_property
    def _fingerprints(self) -> dict[tuple[str, ...], str]:
        """A fingerprint of only the columns each trial reads, so other trials don't affect it."""
        column_sets = sorted({self._columns_read(trial) for trial in self.trials})
        return dict(zip(column_sets, compute_fingerprints(self._examples, column_sets)))

    def _columns_read(self, trial: Trial) -> tuple[str, ...]:
        block_cols = [
            f"{block}_block" for block in get_required_blocks([trial.view_name])
        ]
        draw_cols = (
            [] if trial.ratio is None else [f"draws_{trial.random_state}_{trial.ratio}"]
        )
        return (
            "id",
            "judgement",
            f"fold_{trial.random_state}",
            *draw_cols,
            *block_cols,
        )

    def _identity(self, trial: Trial) -> dict:
        return {
            "examples": self._fingerprints[self._columns_read(trial)],
            "learner": f"{self.learner.__module__}.{self.learner.__qualname__}",
            **({"bins": [N_BINS, CUT_SAMPLE_ROWS]} if self._bins else {}),
            **asdict(trial),
        }

    def _sides(self, trial: Trial, fold: int) -> tuple[DataFrame, DataFrame]:
        """Return a fold's weighted training sample and its full validation split."""
        weight = _weight(trial.random_state, trial.ratio, fold)
        df = self._vectors[trial.view_name]
        folds = self._folds[trial.random_state]
        train_df = df.withColumn("weight", weight).filter(weight > 0)
        is_held_out = weight == HELD_OUT
        rows_per_task = VALUES_PER_TASK // len(view_columns(trial.view_name))
        train_partitions = 1 + folds.sample_size(fold, trial.ratio) // rows_per_task
        valid_partitions = (
            1 + (folds.sizes[fold, 0] + folds.sizes[fold, 1]) // rows_per_task
        )
        return (
            train_df.select("features", "judgement", "weight").coalesce(
                train_partitions
            ),
            df.filter(is_held_out)
            .select("id", "features", "judgement")
            .coalesce(valid_partitions),
        )

    def _check_sample_sizes(self, trial_folds: Sequence[tuple[Trial, int]]) -> None:
        """Warn about training samples too small for two leaves, or raise if all of them are."""
        too_small = [
            trial.model_name(fold)
            for trial, fold in trial_folds
            if self._folds[trial.random_state].sample_size(fold, trial.ratio)
            < 2 * trial.settings.min_leaf_records
        ]
        message = f"Too few records for two leaves of min_leaf_records: {', '.join(too_small)}"
        if len(too_small) == len(trial_folds) > 0:
            raise ValueError(message)
        if too_small:
            logger.warning(message)

    def _booster(self, trial: Trial, fold: int) -> Booster:
        feature_names = view_columns(trial.view_name)
        model_name = trial.model_name(fold)
        return Booster(
            feature_names, trial.settings, self.learner, trial.features, model_name
        )

    def _fit(
        self,
        trial_folds: Sequence[tuple[Trial, int]],
        on_fitted: Callable[[Trial, int, Boosted], object],
    ) -> list:
        """Fit the models, call ``on_fitted`` as each completes, and return the callback results."""
        if self._bins:
            sample_keys = [
                (trial.random_state, trial.ratio, fold) for trial, fold in trial_folds
            ]
            unique_keys = list(dict.fromkeys(sample_keys))
            fold_usage = Counter((seed, fold) for seed, _, fold in sample_keys)
            with cached(
                *(
                    self._held_out(*key)
                    for key, n_uses in fold_usage.items()
                    if n_uses > 1
                )
            ):
                return fit_binned(
                    self._examples.withColumn(
                        "weights", array(*starmap(_weight, unique_keys))
                    ),
                    self._n_examples,
                    self._bins,
                    list(
                        zip(
                            starmap(self._booster, trial_folds),
                            map(unique_keys.index, sample_keys),
                        )
                    ),
                    lambda index, boosted: on_fitted(*trial_folds[index], boosted),
                    self.concurrent_fits,
                )

        def fit_fold(trial: Trial, fold: int) -> object:
            return on_fitted(
                trial, fold, self._booster(trial, fold).fit(*self._sides(trial, fold))
            )

        jobs = [partial(fit_fold, *key) for key in trial_folds]
        with cached(*self._vectors.values()):
            return run_concurrently(
                self.features.sparkSession, jobs, self.concurrent_fits
            )

    def _held_out(self, random_state: int, fold: int) -> DataFrame:
        """Return a fold's binned validation examples, shared by all models that hold it out."""
        sizes = self._folds[random_state].sizes
        valid_df = self._examples.filter(col(f"fold_{random_state}") == fold)
        n_partitions = 1 + (sizes[fold, 0] + sizes[fold, 1]) // SCORED_PER_TASK
        return valid_df.select("id", "features", "judgement").coalesce(n_partitions)

    def _scoring(
        self, trial: Trial, model: TreeModel
    ) -> tuple[ModelSet, DataFrame, DataFrame]:
        """Return a scorer for ``model``, plus training and validation data in its input format."""
        if self._bins:
            weight = _weight(trial.random_state, trial.ratio, model.fold)
            train_df = self._examples.filter(weight > 0).select(
                "id", "features", "judgement"
            )
            return (
                self._bins.scorer(model),
                train_df,
                self._held_out(trial.random_state, model.fold),
            )
        splits = map(as_scoring_input, self._sides(trial, model.fold))
        return ModelSet([model], view_columns(trial.view_name)), *splits

    def _curve(self, trial: Trial, fold: int, boosted: Boosted) -> DataFrame:
        model_key = (
            trial.view_name,
            trial.grid_idx,
            trial.ratio,
            trial.random_state,
            fold,
        )
        start_loss, *losses = boosted.losses
        stop_info = (boosted.best_round, len(losses), trial.settings.round_limit)
        rounds = enumerate(losses, start=1)
        rows = [
            (*model_key, n, boosted.n_valid, start_loss, loss, *stop_info)
            for n, loss in rounds
        ]
        return create_local_dataframe(
            self.features.sparkSession, rows, schema_to_ddl(LOSS_CURVES_SCHEMA)
        ).coalesce(1)

    def _save(self, trial: Trial, fold: int, boosted: Boosted) -> FoldModel:
        truncated_trees = boosted.trees[: boosted.best_round]
        model = TreeModel(trial.view_name, trial.random_state, fold, truncated_trees)
        scorer, _, valid_df = self._scoring(trial, model)
        trial_cols = {
            "grid_idx": lit(trial.grid_idx),
            "ratio": lit(trial.ratio).cast("int"),
        }
        scores = scorer.model_scores(valid_df).withColumns(trial_cols)

        def write_model(model_dir: str) -> None:
            model.to_table(self.features.sparkSession).write.parquet(
                f"{model_dir}/trees"
            )
            scores.select(*OOF_SCORES_SCHEMA).write.parquet(f"{model_dir}/scores")
            self._curve(trial, fold, boosted).write.parquet(f"{model_dir}/curve")

        artifact = self.store.put(
            trial.model_name(fold), self._identity(trial), write_model
        )
        return FoldModel(trial, fold, artifact)
