"""Command-line interface with one subcommand per end-to-end job."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textscreen.layout import DEFAULT_VIEW, VIEWS
from textscreen.operators.boosting import BoostingSettings
from textscreen.operators.corpus import union_splits
from textscreen.operators.embedding import MAX_LEN
from textscreen.operators.encoders import AttentionEncoder, Encoder, OnnxEncoder
from textscreen.operators.sampling import N_FOLD, NEGATIVES_PER_POSITIVE, RANDOM_STATE
from textscreen.operators.voting import MIN_VOTER_FBETA
from textscreen.plans.experiment import Experiment, ExperimentSettings, Tuning
from textscreen.plans.features import FeatureJob, FeatureSettings, write_feature_files
from textscreen.plans.ingestion import ingest
from textscreen.plans.prediction import (
    predict_from_feature_csv,
    predict_from_features,
    predict_from_records,
)
from textscreen.schemas import RECORD_SCHEMAS_BY_SPLIT
from textscreen.session import create_session
from textscreen.sources.artifacts import ArtifactStore
from textscreen.sources.csv_files import import_records, read_submission, with_row_index
from textscreen.sources.datasets import Dataset
from textscreen.sources.storage import new_scratch_path
from textscreen.sources.tables import (
    read_corpus,
    read_stop_words,
    read_table,
    table_path,
)

logger = logging.getLogger(__name__)

EXIT_SUBMISSION_WITHHELD = 3


def _import_split(
    spark: SparkSession, data_dir: str, split: str, output_dir: str | None = None
) -> DataFrame:
    output_path = table_path(
        output_dir or new_scratch_path(spark, "imported"), f"{split}_records"
    )
    return import_records(spark, f"{data_dir}/{split}.csv", split, output_path).drop(
        "ignored_columns"
    )


def _load_corpus(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.csv:
        return read_corpus(spark, args.data)
    return union_splits(
        *(_import_split(spark, args.data, split) for split in RECORD_SCHEMAS_BY_SPLIT)
    )


def _build_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder:
    if args.encoder:
        return OnnxEncoder(spark, args.encoder)
    return AttentionEncoder(read_table(spark, args.data, "encoder_vocab"))


def _build_feature_settings(
    spark: SparkSession, args: argparse.Namespace
) -> FeatureSettings:
    return FeatureSettings(
        read_stop_words(spark, args.data), _build_encoder(spark, args), args.max_len
    )


def _build_experiment(spark: SparkSession, args: argparse.Namespace) -> Experiment:
    settings = ExperimentSettings(
        views=args.views,
        boosting=BoostingSettings(round_limit=args.round_limit, patience=args.patience),
        grid=args.grid,
        n_fold=args.folds,
        random_states=args.random_states,
        ratio=args.ratio or None,
        gate=args.gate,
    )
    return Experiment(spark, args.out, args.exp_name, settings)


def _exit_code(answers_df: DataFrame, report_dir: str) -> int:
    logger.info("The reports are in %s", report_dir)
    return (
        0
        if answers_df.filter("judgement IS NULL").isEmpty()
        else EXIT_SUBMISSION_WITHHELD
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    records_df, rejected_df = ingest(
        read_table(spark, args.data, "record_files"), args.out
    )
    logger.info(
        "%d rows are stored and %d are quarantined",
        records_df.count(),
        rejected_df.count(),
    )
    return 0


def _run_import(spark: SparkSession, args: argparse.Namespace) -> int:
    for split in RECORD_SCHEMAS_BY_SPLIT:
        logger.info(
            "%d %s records",
            _import_split(spark, args.data, split, args.out).count(),
            split,
        )
    return 0


def _run_features(spark: SparkSession, args: argparse.Namespace) -> int:
    store = ArtifactStore(spark, args.store or f"{args.out}/blocks")
    job = FeatureJob(
        _load_corpus(spark, args), _build_feature_settings(spark, args), store
    ).run()
    write_feature_files(job.features(), args.out)
    job.save_transforms(f"{args.out}/transforms")
    return 0


def _run_experiment(spark: SparkSession, args: argparse.Namespace) -> int:
    dataset = (Dataset.from_csv if args.csv else Dataset.from_tables)(spark, args.data)
    experiment = _build_experiment(spark, args)
    return _exit_code(experiment.run(dataset).answers, experiment.attempt_folder)


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.csv:
        template_df = read_submission(spark, f"{args.data}/sample_submit.csv")
    else:
        template_df = read_table(spark, args.data, "submit_template")
    experiment = _build_experiment(spark, args)
    settings = _build_feature_settings(spark, args)
    outcome = experiment.run_from_text(_load_corpus(spark, args), template_df, settings)
    return _exit_code(outcome.answers, experiment.attempt_folder)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> int:
    template_path = args.template or (
        f"{args.data}/sample_submit.csv" if args.csv else None
    )
    if args.csv and not args.transforms:
        features_path = f"{args.data}/test_x.csv"
        outcome = predict_from_feature_csv(
            spark, args.attempt, features_path, template_path, args.out
        )
        return _exit_code(outcome.answers, args.out)
    template_df = (
        with_row_index(read_submission(spark, template_path)) if template_path else None
    )
    if args.transforms:
        if args.csv:
            records_df = _import_split(spark, args.data, "test")
        else:
            records_df = read_table(spark, args.data, "test_records")
        encoder = _build_encoder(spark, args)
        outcome = predict_from_records(
            records_df, args.attempt, encoder, args.out, template_df, args.transforms
        )
    else:
        features_df = read_table(spark, args.data, "test_x")
        outcome = predict_from_features(
            Tuning.load(spark, args.attempt), features_df, args.out, template_df
        )
    return _exit_code(outcome.answers, args.out)


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="folder of input tables")
    io_parser.add_argument("--out", required=True, help="folder for the results")

    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--csv", action="store_true", help="the inputs are CSV files, not Parquet"
    )

    encoder_parser = argparse.ArgumentParser(add_help=False)
    encoder_parser.add_argument(
        "--encoder", help="folder with model.onnx and tokenizer.json"
    )

    text_parser = argparse.ArgumentParser(add_help=False, parents=[encoder_parser])
    text_parser.add_argument(
        "--max-len", type=int, default=MAX_LEN, help="tokens that the encoder reads"
    )

    training_parser = argparse.ArgumentParser(add_help=False)
    add_option = training_parser.add_argument
    add_option("--exp-name", required=True, help="the experiment's folder under --out")
    add_option("--views", nargs="+", choices=VIEWS, default=[DEFAULT_VIEW])
    add_option(
        "--grid",
        type=json.loads,
        default={},
        help='JSON such as {"num_leaves": [31, 63]}',
    )
    add_option(
        "--round-limit",
        type=int,
        default=BoostingSettings.round_limit,
        help="trees at most",
    )
    add_option(
        "--patience",
        type=int,
        default=BoostingSettings.patience,
        help="trees without a gain",
    )
    add_option("--folds", type=int, default=N_FOLD)
    add_option("--random-states", type=int, nargs="+", default=[RANDOM_STATE])
    add_option(
        "--ratio",
        type=int,
        default=NEGATIVES_PER_POSITIVE,
        help="0 turns resampling off",
    )
    add_option(
        "--gate",
        type=float,
        default=MIN_VOTER_FBETA,
        help="F7 that a view needs in order to vote",
    )

    prediction_parser = argparse.ArgumentParser(
        add_help=False, parents=[encoder_parser]
    )
    prediction_parser.add_argument(
        "--attempt", required=True, help="an experiment's attempt folder"
    )
    prediction_parser.add_argument(
        "--transforms", help="saved feature transforms, to start from raw records"
    )
    prediction_parser.add_argument(
        "--template", help="id,judgement CSV whose lines are answered in order"
    )

    parser = argparse.ArgumentParser(prog="textscreen")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, handler, parents, help_text in (
        ("ingest", _run_ingest, [], "validate CSV deliveries of records"),
        ("import", _run_import, [], "store train.csv and test.csv as typed tables"),
        (
            "features",
            _run_features,
            [format_parser, text_parser],
            "build the feature files from texts",
        ),
        (
            "experiment",
            _run_experiment,
            [format_parser, training_parser],
            "train on feature files and submit",
        ),
        (
            "screen",
            _run_screen,
            [format_parser, text_parser, training_parser],
            "go from texts to a submission",
        ),
        (
            "predict",
            _run_predict,
            [format_parser, prediction_parser],
            "judge new records with stored models",
        ),
    ):
        subparsers.add_parser(
            name, parents=[io_parser, *parents], help=help_text
        ).set_defaults(run=handler)
    subparsers.choices["features"].add_argument(
        "--store", help="folder of reusable feature blocks"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return its exit code (3 if the submission was withheld)."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("textscreen").setLevel(logging.INFO)
    return args.run(create_session(), args)
