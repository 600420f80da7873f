"""Stratified folds and exact undersampling for records with binary labels.

All randomness comes from hashing a seed with a record id or draw number, so results are
deterministic across row orders, cluster sizes and task retries.
"""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    element_at,
    explode,
    floor,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from textscreen.operators.lookups import create_local_dataframe
from textscreen.operators.ranking import add_row_numbers, add_shuffled_row_numbers

CLASSES = (0, 1)
N_FOLD = 5
RANDOM_STATE = 777
NEGATIVES_PER_POSITIVE = 20


def count_by_class(labels: DataFrame) -> Counter[int]:
    """Count records per class; raise if any ``judgement`` is not 0 or 1."""
    counts = (count_if(col("judgement") == judgement) for judgement in CLASSES)
    n_records, *sizes = labels.agg(count("*"), *counts).first()
    if n_records != sum(sizes):
        raise ValueError(
            f"{n_records - sum(sizes):,} records are judged neither 0 nor 1"
        )
    return Counter(dict(zip(CLASSES, sizes)))


@dataclass(frozen=True)
class Folds:
    """Assignments of labelled records to folds 1 to ``n_fold``, with ``sizes`` per stratum.

    ``seats`` has columns ``id``, ``judgement``, ``fold`` and ``seat``, the zero-based row index
    within a (fold, judgement) stratum. Sampling computes these indices directly and resolves them
    to records with a single join on evenly distributed keys.
    """

    seats: DataFrame
    n_fold: int
    sizes: Mapping[tuple[int, int], int]

    @classmethod
    def deal(
        cls, labels: DataFrame, n_fold: int = N_FOLD, random_state: int = RANDOM_STATE
    ) -> "Folds":
        """Shuffle each class and assign folds round-robin, continuing from class 0 into class 1."""
        if n_fold < 2:
            raise ValueError(f"Cross-validation needs at least 2 folds, not {n_fold}")
        labels = labels.select("id", "judgement")
        class_counts = count_by_class(labels)
        numbered = add_shuffled_row_numbers(
            labels, ["judgement"], "place", random_state, class_counts.total()
        )
        global_index = col("place") + col("judgement") * class_counts[0]
        assignments = numbered.select(
            "id",
            "judgement",
            (global_index % n_fold + 1).cast("int").alias("fold"),
            floor(col("place") / n_fold).alias("seat"),
        )
        sizes = {}
        for fold, judgement in product(range(1, n_fold + 1), CLASSES):
            first_index = (fold - 1 - judgement * class_counts[0]) % n_fold
            sizes[fold, judgement] = len(
                range(first_index, class_counts[judgement], n_fold)
            )
        return cls(assignments, n_fold, sizes)

    @classmethod
    def given(cls, assignments: DataFrame, n_fold: int) -> "Folds":
        """Build folds from existing assignments with columns ``id``, ``judgement`` and ``fold``."""
        stratum_cols = ["fold", "judgement"]
        stratum_counts = (
            assignments.groupBy(stratum_cols).count().take(len(CLASSES) * n_fold + 1)
        )
        sizes = Counter(
            {(fold, judgement): size for fold, judgement, size in stratum_counts}
        )
        if unexpected := set(sizes) - set(product(range(1, n_fold + 1), CLASSES)):
            raise ValueError(f"Unexpected pairs of fold and judgement: {unexpected}")
        return cls(
            add_row_numbers(
                assignments.select("id", *stratum_cols), stratum_cols, ["id"], "seat"
            ),
            n_fold,
            sizes,
        )

    @property
    def numbers(self) -> range:
        """The fold numbers."""
        return range(1, self.n_fold + 1)

    def sample_size(self, fold: int, ratio: int | None) -> int:
        """Return a fold's sample size, or its full training set size if ``ratio`` is None."""
        if ratio is None:
            return sum(self._n_train(fold, judgement) for judgement in CLASSES)
        return sum(self._n_target(fold, judgement, ratio) for judgement in CLASSES)

    def targets(self, ratio: int = NEGATIVES_PER_POSITIVE) -> DataFrame:
        """Return the split sizes, target sample size and its feasibility per fold and class."""
        schema = (
            "fold int, judgement int, n_valid bigint, n_train bigint, n_target bigint"
        )
        rows = [
            (
                *stratum,
                self.sizes[stratum],
                self._n_train(*stratum),
                self._n_target(*stratum, ratio),
            )
            for stratum in product(self.numbers, CLASSES)
        ]
        feasible = col("n_target").between(1, col("n_train"))
        return create_local_dataframe(self.seats.sparkSession, rows, schema).withColumn(
            "feasible", feasible
        )

    def draw(
        self, ratio: int = NEGATIVES_PER_POSITIVE, random_state: int = RANDOM_STATE
    ) -> DataFrame:
        """Sample each fold's training data with replacement from the other folds.

        Each sample has as many positives as the training set, and ``ratio`` negatives per positive.
        Returns one row per draw: ``fold``, ``judgement``, ``draw_no``, ``id`` and ``home_fold``
        (the record's assigned fold).
        """
        for fold in self.numbers:
            self._check_targets(fold, ratio)
        strata = list(product(self.numbers, CLASSES))
        max_draws = max(self._n_target(*stratum, ratio) for stratum in strata)
        plans = array(*(self._draw_plan(*stratum, ratio) for stratum in strata))
        draw_hash = xxhash64(lit(random_state), "fold", "judgement", "draw_no")
        sample_indices = (
            self.seats.sparkSession.range(1, max_draws + 1)
            .select(col("id").alias("draw_no"), inline(plans))
            .filter(col("draw_no") <= col("n_target"))
            .withColumn("pick", pmod(draw_hash, element_at("starts", -1)))
            .withColumn(
                "home_fold",
                F.size(F.filter("starts", lambda offset: offset <= col("pick"))),
            )
            .withColumn("seat", col("pick") - element_at("starts", col("home_fold")))
        )
        assignments = self.seats.withColumnRenamed("fold", "home_fold")
        sampled = sample_indices.join(assignments, ["judgement", "home_fold", "seat"])
        return sampled.select("fold", "judgement", "draw_no", "id", "home_fold")

    def draw_counts(
        self, ratios: Collection[int], random_state: int = RANDOM_STATE
    ) -> DataFrame:
        """Return each sampled ``id`` with an array ``draws_<ratio>`` of its draw counts per fold.

        The array is null if the record is never sampled at that ratio. A smaller ratio's draws are
        a prefix of a larger ratio's, so only the largest ratio is sampled.
        """
        for ratio, fold in product(ratios, self.numbers):
            self._check_targets(fold, ratio)

        def count_draws(fold: int, ratio: int) -> Column:
            n_targets = lit(
                [self._n_target(fold, judgement, ratio) for judgement in CLASSES]
            )
            in_sample = col("draw_no") <= n_targets[col("judgement").cast("int")]
            return count_if((col("fold") == fold) & in_sample)

        def count_draws_by_fold(ratio: int) -> Column:
            counts = array(*(count_draws(fold, ratio) for fold in self.numbers))
            return when(array_max(counts) > 0, counts).alias(f"draws_{ratio}")

        return (
            self.draw(max(ratios), random_state)
            .groupBy("id")
            .agg(*map(count_draws_by_fold, ratios))
        )

    def _draw_plan(self, fold: int, judgement: int, ratio: int) -> Column:
        """Return the target sample size and each fold's offset in the concatenated training set."""
        sizes = (
            0 if other == fold else self.sizes[other, judgement]
            for other in self.numbers
        )
        return struct(
            lit(fold).alias("fold"),
            lit(judgement).alias("judgement"),
            lit(self._n_target(fold, judgement, ratio)).alias("n_target"),
            lit(list(accumulate(sizes, initial=0))).alias("starts"),
        )

    def _n_train(self, fold: int, judgement: int) -> int:
        return sum(
            self.sizes[other, judgement] for other in self.numbers if other != fold
        )

    def _n_target(self, fold: int, judgement: int, ratio: int) -> int:
        return self._n_train(fold, 1) * (1 if judgement == 1 else ratio)

    def _check_targets(self, fold: int, ratio: int) -> None:
        required = self._n_target(fold, 0, ratio)
        available = self._n_train(fold, 0)
        if self._n_train(fold, 1) == 0:
            raise ValueError(f"The training side of fold {fold} has no positive record")
        if not 0 < required <= available:
            raise ValueError(
                f"Fold {fold} needs {required:,} negatives for a ratio of {ratio}, "
                f"but its training side has {available:,}"
            )


def balance_classes(labels: DataFrame, random_state: int = RANDOM_STATE) -> DataFrame:
    """Keep all minority class records and undersample the majority to match, with replacement.

    Returns one row of ``judgement``, ``draw_no`` and ``id`` per retained or sampled record. If the
    classes are the same size, class 0 is treated as the minority.
    """
    labels = labels.select("id", "judgement")
    class_counts = count_by_class(labels)
    minority, majority = sorted(CLASSES, key=class_counts.get)
    draw_hash = xxhash64(lit(random_state), lit(majority), "draw_no")
    minority_index = when(col("judgement") == minority, col("draw_no") - 1)
    sample_indices = (
        labels.sparkSession.range(1, class_counts[minority] + 1)
        .select(
            explode(lit(list(CLASSES))).alias("judgement"), col("id").alias("draw_no")
        )
        .withColumn(
            "place",
            minority_index.otherwise(pmod(draw_hash, lit(class_counts[majority]))),
        )
    )
    numbered = add_shuffled_row_numbers(
        labels, ["judgement"], "place", random_state, class_counts.total()
    )
    return sample_indices.join(numbered, ["judgement", "place"]).drop("place")
