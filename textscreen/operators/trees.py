"""Score rows with boosted-tree models that are stored as a table, one tree per row.

Models are broadcast, so scoring takes one scan and no shuffle, regardless of the number of models.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from textscreen.functions.scores import mean_of_state_means
from textscreen.functions.vectors import pack
from textscreen.operators.lookups import create_local_dataframe
from textscreen.operators.matrices import from_matrix, to_matrix
from textscreen.schemas import (
    NUMERIC_TYPE,
    TREES_SCHEMA,
    schema_to_ddl,
    validate_schema,
)
from textscreen.session import broadcast
from textscreen.sources.storage import spread

MODEL_KEY = ("view_name", "random_state", "fold")
# Maximum number of tree nodes per broadcast: about 300 MB in a Python worker.
MAX_NODES = 1_500_000

_TRAVERSAL_COLUMNS = ("feature", "threshold", "missing_left", "left_node", "right_node")


@dataclass(frozen=True)
class TreeModel:
    """The model for one fold. ``trees`` holds one list of nodes per tree, with the root first."""

    view_name: str
    random_state: int
    fold: int
    trees: pa.ListArray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame matching ``schemas.TREES_SCHEMA``."""
        columns = _build_model_metadata(self, np.arange(1, len(self.trees) + 1)) | {
            "nodes": self.trees
        }
        return spark.createDataFrame(
            pa.table(columns), schema_to_ddl(TREES_SCHEMA)
        ).coalesce(1)

    @cached_property
    def _walks(self) -> list[tuple[list[tuple], np.ndarray]]:
        """Each tree's splits and leaf values, unpacked once per Python worker."""
        nodes = self.trees.flatten()
        splits = list(
            zip(*(nodes.field(name).to_pylist() for name in _TRAVERSAL_COLUMNS))
        )
        leaf_values = nodes.field("leaf_value").to_numpy(zero_copy_only=False)
        bounds = pairwise(accumulate(self.trees.value_lengths().to_pylist(), initial=0))
        return [(splits[start:end], leaf_values[start:end]) for start, end in bounds]

    def margins(
        self, columns: Mapping[str, np.ndarray], n_rows: int
    ) -> Iterator[np.ndarray]:
        """Yield the cumulative log odds of all rows after each tree."""
        margin = np.zeros(n_rows)
        for splits, leaf_values in self._walks:
            margin = margin + leaf_values.take(find_leaves(splits, 0, columns))
            yield margin

    def probabilities(
        self, columns: Mapping[str, np.ndarray], n_rows: int
    ) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        margin = reduce(lambda _, x: x, self.margins(columns, n_rows))
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-margin))


def find_leaves(
    splits: list[tuple], node_idx: int, columns: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index, using branchless traversal from ``node_idx``."""
    feature, threshold, missing_left, left, right = splits[node_idx]
    if feature is None:
        return np.int16(node_idx)
    left = find_leaves(splits, left, columns)
    right = find_leaves(splits, right, columns)
    if missing_left:
        return left + (right - left) * (columns[feature] > threshold)
    return right + (left - right) * (columns[feature] <= threshold)


@dataclass(frozen=True)
class ModelSet:
    """Models that score a ``features`` array column, ordered as in ``feature_names``."""

    models: Sequence[TreeModel]
    feature_names: Sequence[str]

    def pack(self, df: DataFrame) -> DataFrame:
        """Select ``id`` and pack the feature columns into ``features``; raise if any is missing."""
        required_schema = {"id": "bigint"} | dict.fromkeys(
            self.feature_names, NUMERIC_TYPE
        )
        validate_schema(df, required_schema, "rows to score")
        return df.select("id", pack(self.feature_names).alias("features"))

    def model_scores(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and model, with the model key, ``n_trees`` and ``score``."""
        metadata = {
            name: [getattr(model, name) for model in self.models] for name in MODEL_KEY
        }
        metadata["n_trees"] = [len(model.trees) for model in self.models]
        return _explode_scores(df, self._apply(ModelSet._probabilities), metadata)

    def view_scores(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``view_name``, with ``n_models`` and the mean ``score``.

        Folds are averaged within each random state first, so that all states have equal weight.
        """
        n_models = [sum(map(len, states)) for states in self._views.values()]
        metadata = {"view_name": list(self._views), "n_models": n_models}
        return _explode_scores(df, self._apply(ModelSet._view_means), metadata)

    def staged_margins(self, df: DataFrame) -> DataFrame:
        """Return ``judgement`` and the log odds as ``score`` per labeled row, model and ``round_no``."""
        model_set_bc = broadcast(self)

        def compute_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = model_set_bc.value._columns(batch["features"])
                n_rows = len(batch)
                for model in model_set_bc.value.models:
                    for round_no, margin in enumerate(
                        model.margins(columns, n_rows), start=1
                    ):
                        metadata = _build_model_metadata(
                            model, np.full(n_rows, round_no)
                        )
                        scored = {"judgement": batch["judgement"], "score": margin}
                        yield pa.record_batch(metadata | scored)

        schema = f"{_MODEL_METADATA_SCHEMA}, judgement int, score double"
        return df.select("features", "judgement").mapInArrow(compute_margins, schema)

    def loss_curves(self, df: DataFrame) -> DataFrame:
        """Compute ``n_rows`` and the mean ``log_loss`` of labeled rows per model and ``round_no``."""
        model_set_bc = broadcast(self)

        def compute_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns, n_rows = model_set_bc.value._columns(batch["features"]), len(
                    batch
                )
                loss_sign = 1.0 - 2.0 * batch["judgement"].to_numpy()
                for model in model_set_bc.value.models:
                    losses = [
                        _softplus(loss_sign * m).sum()
                        for m in model.margins(columns, n_rows)
                    ]
                    metadata = _build_model_metadata(
                        model, np.arange(1, len(losses) + 1)
                    )
                    totals = {"n_rows": np.full(len(losses), n_rows), "loss": losses}
                    yield pa.record_batch(metadata | totals)

        # Decimal sums are order-independent, so equal losses stay equal for early stopping.
        total_loss = F.sum(col("loss").cast("decimal(38,20)")).cast("double")
        return (
            df.select("features", "judgement")
            .mapInArrow(
                compute_losses, f"{_MODEL_METADATA_SCHEMA}, n_rows bigint, loss double"
            )
            .groupBy(*MODEL_KEY, "round_no")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                (total_loss / F.sum("n_rows")).alias("log_loss"),
            )
        )

    @cached_property
    def _views(self) -> dict[str, list[list[int]]]:
        """Model indices, grouped by view and then by random state."""
        views: dict[str, dict[int, list[int]]] = {}
        for idx, model in enumerate(self.models):
            views.setdefault(model.view_name, {}).setdefault(
                model.random_state, []
            ).append(idx)
        return {view: list(states.values()) for view, states in views.items()}

    def _columns(self, features: pa.ListArray) -> dict[str, np.ndarray]:
        feature_columns = np.ascontiguousarray(
            to_matrix(features, len(self.feature_names)).T
        )
        return dict(zip(self.feature_names, feature_columns))

    def _probabilities(self, features: pa.ListArray) -> list[np.ndarray]:
        columns = self._columns(features)
        return [model.probabilities(columns, len(features)) for model in self.models]

    def _view_means(self, features: pa.ListArray) -> list[np.ndarray]:
        scores = self._probabilities(features)
        return [
            _mean(
                [
                    _mean([scores[idx] for idx in model_indices])
                    for model_indices in states
                ]
            )
            for states in self._views.values()
        ]

    def _apply(
        self, score: Callable[["ModelSet", pa.ListArray], list[np.ndarray]]
    ) -> Column:
        model_set_bc = broadcast(self)

        def score_rows(features: pa.Array) -> pa.Array:
            return from_matrix(
                np.reshape(score(model_set_bc.value, features), (-1, len(features))).T
            )

        return arrow_udf(score_rows, "array<double>")("features")


_MODEL_METADATA_SCHEMA = "view_name string, random_state int, fold int, round_no int"


def _build_model_metadata(
    model: TreeModel, round_numbers: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    return {
        "view_name": pa.repeat(model.view_name, len(round_numbers)),
        "random_state": np.full(len(round_numbers), model.random_state, np.int32),
        "fold": np.full(len(round_numbers), model.fold, np.int32),
        "round_no": round_numbers.astype(np.int32),
    }


def _mean(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return sum(arrays) / len(arrays)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0) + np.log1p(np.exp(-np.abs(x)))


def _explode_scores(
    df: DataFrame, scores: Column, metadata: Mapping[str, list]
) -> DataFrame:
    """Explode ``scores`` into one row per score with its ``metadata``, and drop ``features``."""
    arrays = [
        lit(values).cast(f"array<{TREES_SCHEMA.get(name, 'int')}>")
        for name, values in metadata.items()
    ]
    exploded = inline(arrays_zip(*arrays, scores)).alias(*metadata, "score")
    return df.select(*(name for name in df.columns if name != "features"), exploded)


def run_with_models(
    trees: DataFrame, job: Callable[[ModelSet], DataFrame]
) -> DataFrame:
    """Run a ``job`` that returns per-model rows on ``trees``, a ``schemas.TREES_SCHEMA`` table.

    Models that are too large to broadcast together are run in groups, and the results are unioned.
    """
    return _run_and_union(_group_models(trees), job)


def score_views(trees: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``id``, ``view_name``, ``n_models`` and ``score`` per feature row and view in ``trees``.

    If all models fit in one broadcast, scores are averaged map-side. Otherwise they are shuffled
    and summed in the same order, so both paths give bitwise identical results.
    """
    groups = _group_models(trees)
    if len(groups) == 1:
        return _run_and_union(
            groups, lambda models: models.view_scores(spread(models.pack(features)))
        )
    return (
        _run_and_union(
            groups, lambda models: models.model_scores(spread(models.pack(features)))
        )
        .groupBy("id", "view_name")
        .agg(
            sort_array(collect_list(struct("random_state", "fold", "score"))).alias(
                "each"
            )
        )
        .select(
            "id",
            "view_name",
            size("each").alias("n_models"),
            mean_of_state_means(col("each")).alias("score"),
        )
    )


def _run_and_union(
    groups: Sequence[DataFrame], job: Callable[[ModelSet], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (job(_collect_models(group)) for group in groups)
    )


def _group_models(trees: DataFrame) -> list[DataFrame]:
    """Group whole models up to ``MAX_NODES`` nodes per group; an oversized model gets its own."""
    groups, remaining_capacity = [], 0
    for *key, n_nodes in sorted(
        trees.groupBy(*MODEL_KEY).agg(F.sum(size("nodes"))).collect()
    ):
        if n_nodes > remaining_capacity:
            groups, remaining_capacity = [*groups, []], MAX_NODES
        groups[-1].append(key)
        remaining_capacity -= n_nodes
    if len(groups) <= 1:
        return [trees]
    schema = schema_to_ddl({name: TREES_SCHEMA[name] for name in MODEL_KEY})
    key_dfs = (
        create_local_dataframe(trees.sparkSession, group, schema) for group in groups
    )
    return [trees.join(key_df, list(MODEL_KEY), "left_semi") for key_df in key_dfs]


def _collect_models(trees: DataFrame) -> ModelSet:
    arrow_table = trees.select(*TREES_SCHEMA).toArrow()
    nodes = arrow_table["nodes"].combine_chunks()
    keys = list(
        zip(*(arrow_table[name].to_pylist() for name in (*MODEL_KEY, "round_no")))
    )
    sorted_indices = sorted(range(len(keys)), key=keys.__getitem__)
    models = [
        TreeModel(*key, nodes.take(list(indices)))
        for key, indices in groupby(sorted_indices, lambda idx: keys[idx][:-1])
    ]
    used_features = nodes.flatten().field("feature").drop_null().unique()
    return ModelSet(models, sorted(used_features.to_pylist()))
