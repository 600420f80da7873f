"""Batch inference with an experiment attempt's saved artifacts, without refitting or changing them.

Each job writes the ``submission.submit`` reports and every view's ``scores`` to ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from textscreen.operators.corpus import validate_and_tag_split
from textscreen.operators.encoders import Encoder
from textscreen.operators.views import flatten_vectors
from textscreen.plans.experiment import Outcome, Tuning
from textscreen.plans.features import FeatureTransforms
from textscreen.plans.submission import submit
from textscreen.schemas import TEST_RECORDS_SCHEMA, validate_schema
from textscreen.sources.csv_files import read_submission, with_row_index, write_csv
from textscreen.sources.datasets import read_features, with_template_ids
from textscreen.sources.storage import materialize, spread


def predict_from_features(
    tuning: Tuning,
    features: DataFrame,
    output_dir: str,
    template: DataFrame | None = None,
) -> Outcome:
    """Predict labels for the ids in ``template``, or for all feature rows if it is omitted."""
    votes = materialize(tuning.vote(features))
    write_csv(votes.select("id", "view_name", "score"), f"{output_dir}/scores")
    requested_ids = features.select("id") if template is None else template
    return Outcome(
        tuning, votes, submit(votes, tuning.winners, requested_ids, output_dir)
    )


def predict_from_feature_csv(
    spark: SparkSession,
    attempt_dir: str,
    features_path: str,
    template_path: str,
    output_dir: str,
) -> Outcome:
    """Predict labels in template order. Feature rows without ids are matched by position."""
    tuning = Tuning.load(spark, attempt_dir)
    template = materialize(with_row_index(read_submission(spark, template_path)))
    features = with_template_ids(read_features(spark, features_path), template)
    return predict_from_features(tuning, features, output_dir, template)


def predict_from_records(
    records: DataFrame,
    attempt_dir: str,
    encoder: Encoder,
    output_dir: str,
    template: DataFrame | None = None,
    transforms_dir: str | None = None,
) -> Outcome:
    """Predict labels for raw records, using the attempt's feature transforms by default."""
    spark = records.sparkSession
    tuning = Tuning.load(spark, attempt_dir)
    resolved_dir = transforms_dir or f"{attempt_dir}/transforms"
    texts = validate_and_tag_split(
        validate_schema(records, TEST_RECORDS_SCHEMA, "records").select(
            *TEST_RECORDS_SCHEMA
        ),
        "test",
    )
    features = FeatureTransforms.load(spark, resolved_dir, encoder).transform(
        spread(texts)
    )
    return predict_from_features(
        tuning, flatten_vectors(materialize(features)), output_dir, template
    )
