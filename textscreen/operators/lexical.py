"""Lexical features: count the terms in each text field and reduce them with truncated SVD."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from textscreen.functions.text import Cleaner, lower_only, terms
from textscreen.layout import RECORD_KEY, TEXT_FIELDS
from textscreen.operators.cleaning import clean_fields
from textscreen.operators.lookups import join_lookup, create_local_dataframe
from textscreen.operators.matrices import from_matrix, to_matrix
from textscreen.operators.svd import (
    STRICT_CONVERGENCE,
    FEATURE_CONVERGENCE,
    ConvergenceCriteria,
    Svd,
    fit_svds,
)
from textscreen.operators.term_matrix import Loadings, TermMatrix, TermSpace
from textscreen.operators.vocabulary import (
    UNPRUNED,
    VOCABULARY_SCHEMA,
    Pruning,
    fit_vocabulary,
)
from textscreen.schemas import schema_to_ddl
from textscreen.session import run_concurrently
from textscreen.sources.storage import create_file, materialize, read_file

LOADINGS_SCHEMA = VOCABULARY_SCHEMA | {"loadings": "array<double>"}
# Terms that always co-occur have loadings that are equal up to the fit's numerical error.
LOADING_TIE_TOLERANCE = 2 * STRICT_CONVERGENCE.tolerance


def _build_term_spaces(
    vocabulary: DataFrame, fields: Sequence[str]
) -> dict[str, TermSpace]:
    jobs = [
        partial(TermSpace.of, vocabulary.filter(col("field") == field))
        for field in fields
    ]
    return dict(zip(fields, run_concurrently(vocabulary.sparkSession, jobs)))


def _count_field_terms(texts: DataFrame, spaces: Mapping[str, TermSpace]) -> DataFrame:
    return texts.withColumns(
        {field: space.count(col(field)) for field, space in spaces.items()}
    )


@dataclass(frozen=True)
class LexicalModel:
    """A fitted vocabulary and SVD per field, used to project new texts into the latent space."""

    weighting: str
    spaces: Mapping[str, TermSpace]
    svds: Mapping[str, Svd]

    def transform(
        self, texts: DataFrame, name: str, keys: Sequence[str] = RECORD_KEY
    ) -> DataFrame:
        """Add a ``<field>_<name>`` vector per field. Texts must be cleaned as they were at fit time."""
        return transform_with_models(texts, {name: self}, keys)

    def project(
        self, counts: DataFrame, name: str, keys: Sequence[str] = RECORD_KEY
    ) -> DataFrame:
        """Replace each field's term counts with its ``<field>_<name>`` vector."""
        return self._with_vectors(counts, name, keys).drop(*self.spaces)

    def _with_vectors(
        self, counts: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        vectors = {}
        for field, space in self.spaces.items():
            matrix = TermMatrix(field, space, self.weighting, keys)
            counts, vectors[f"{field}_{name}"] = matrix.times(
                counts, self.svds[field].loadings
            )
        return counts.withColumns(vectors)

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary with each term's ``loadings`` on all components."""
        dfs = []
        for field, space in self.spaces.items():
            loadings = self.svds[field].loadings
            frequent = space.frequent.select(list(VOCABULARY_SCHEMA))
            frequent = frequent.append_column(
                "loadings", from_matrix(loadings.frequent)
            )
            dfs.append(spark.createDataFrame(frequent, schema_to_ddl(LOADINGS_SCHEMA)))
            if space.rare is not None:
                rare = loadings.rare.select("term", "loadings").hint("merge")
                dfs.append(space.rare.select(*VOCABULARY_SCHEMA).join(rare, "term"))
        return reduce(DataFrame.unionByName, dfs)

    def components(self, spark: SparkSession) -> DataFrame:
        """Return each component's singular value, cumulative energy share and top term, by field."""
        spectrum = [
            (
                field,
                component,
                float(singular_value),
                min(1.0, float(energy) / svd.energy),
            )
            for field, svd in self.svds.items()
            for component, (singular_value, energy) in enumerate(
                zip(svd.singular_values, np.cumsum(svd.singular_values**2))
            )
        ]
        schema = (
            "field string, component int, singular_value double, energy_share double"
        )
        keys = ["field", "component"]
        term_loadings = self.loadings(spark).select(
            "field", "term", posexplode("loadings").alias("component", "loading")
        )
        max_loadings = materialize(
            term_loadings.groupBy(keys).agg(
                F.max(F.abs("loading")).alias("top_loading")
            )
        )
        top_terms = (
            join_lookup(term_loadings, max_loadings, keys, salt_by="term")
            .filter(F.abs("loading") >= col("top_loading") - LOADING_TIE_TOLERANCE)
            .groupBy(keys)
            .agg(
                F.min("term").alias("top_term"),
                F.max("top_loading").alias("top_loading"),
            )
        )
        return create_local_dataframe(spark, spectrum, schema).join(top_terms, keys)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.loadings(spark).write.parquet(f"{path}/loadings")
        fields = {
            field: {
                "singular_values": svd.singular_values.tolist(),
                "rank": svd.loadings.width,
                "energy": svd.energy,
            }
            for field, svd in self.svds.items()
        }
        metadata = {"weighting": self.weighting, "fields": fields}
        create_file(spark, f"{path}/model.json", json.dumps(metadata).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexicalModel":
        """Load a model written by ``save``."""
        metadata = json.loads(read_file(spark, f"{path}/model.json"))
        loadings_df = spark.read.schema(schema_to_ddl(LOADINGS_SCHEMA)).parquet(
            f"{path}/loadings"
        )
        spaces = _build_term_spaces(loadings_df, list(metadata["fields"]))
        svds = {}
        for field, params in metadata["fields"].items():
            space = spaces[field]
            loadings = Loadings(
                to_matrix(space.frequent["loadings"], params["rank"]), space.rare
            )
            singular_values = np.array(params["singular_values"])
            svds[field] = Svd(singular_values, loadings, params["energy"])
        return cls(metadata["weighting"], spaces, svds)


def transform_with_models(
    texts: DataFrame,
    models: Mapping[str, LexicalModel],
    keys: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Apply named models from the same ``TermCounts.fit`` call, counting terms only once."""
    spaces = next(iter(models.values())).spaces
    backup_cols = {f"_{field}": field for field in spaces}
    with_backups = texts.withColumns(
        {backup: col(field) for backup, field in backup_cols.items()}
    )
    counts = _count_field_terms(with_backups, spaces)
    if any(space.rare is not None for space in spaces.values()):
        counts = materialize(counts)
    elif len(models) > 1:
        # Without an intermediate step, Spark would recompute the term counts for every projection.
        unused = ("rare_terms", "rare_counts")
        counts = counts.withColumns(
            {field: col(field).dropFields(*unused) for field in spaces}
        )
    for name, model in models.items():
        counts = model._with_vectors(counts, name, keys)
    return counts.drop(*spaces).withColumnsRenamed(backup_cols)


@dataclass(frozen=True)
class TermCounts:
    """A corpus with each text replaced by its term counts, reusable across model fits."""

    rows: DataFrame
    spaces: Mapping[str, TermSpace]
    keys: Sequence[str] = RECORD_KEY

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        pruning: Pruning,
        fields: Sequence[str] = TEXT_FIELDS,
        keys: Sequence[str] = RECORD_KEY,
        persist: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "TermCounts":
        """Count terms in cleaned ``texts`` and ``persist`` the vocabulary and counts for fitting.

        The texts are read more than once, so materialize them first if they are costly to compute.
        """
        spaces = _build_term_spaces(
            fit_vocabulary(texts, pruning, fields, persist), fields
        )
        return cls(
            persist(_count_field_terms(texts.select(*keys, *fields), spaces)),
            spaces,
            keys,
        )

    def fit(
        self,
        weightings: Sequence[str],
        rank: int,
        convergence: ConvergenceCriteria = FEATURE_CONVERGENCE,
    ) -> dict[str, LexicalModel]:
        """Fit one model per weighting, with an SVD per field. All fits share passes over the data."""
        matrices = [
            TermMatrix(field, space, weighting, self.keys)
            for weighting in weightings
            for field, space in self.spaces.items()
        ]
        svds = batched(
            fit_svds(self.rows, matrices, rank, convergence), len(self.spaces)
        )
        return {
            weighting: LexicalModel(
                weighting, self.spaces, dict(zip(self.spaces, field_svds))
            )
            for weighting, field_svds in zip(weightings, svds)
        }


def vectorize_text(
    corpus: DataFrame,
    *,
    cleaner: Cleaner = lower_only,
    pruning: Pruning = UNPRUNED,
    weighting: str = "count",
    rank: int = 128,
    name: str = "svd",
    fields: Sequence[str] = TEXT_FIELDS,
    keys: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Clean fields, count terms and apply SVD, returning ``keys`` and ``<field>_<name>`` vectors."""
    texts = materialize(clean_fields(corpus.select(*keys, *fields), cleaner, fields))
    counts = TermCounts.of(texts, pruning, fields, keys)
    return counts.fit([weighting], rank)[weighting].project(counts.rows, name, keys)


def vectorize_with_stages(
    corpus: DataFrame,
    stages: Sequence[Estimator | Transformer],
    *,
    cleaner: Cleaner = lower_only,
    name: str = "vector",
    fields: Sequence[str] = TEXT_FIELDS,
    keys: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Vectorize like ``vectorize_text``, using Spark ML stages instead of term counts and SVD.

    The stages are fitted separately for each field. They must read ``terms`` and output ``vector``.
    """
    texts = vectors = materialize(
        clean_fields(corpus.select(*keys, *fields), cleaner, fields)
    )
    for field in fields:
        model = Pipeline(stages=list(stages)).fit(
            texts.withColumn("terms", terms(col(field)))
        )
        transformed = model.transform(vectors.withColumn("terms", terms(col(field))))
        vector = vector_to_array(col("vector")).alias(f"{field}_{name}")
        vectors = transformed.select(*vectors.columns, vector)
    return vectors.drop(*fields)
