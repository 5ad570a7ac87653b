"""Find rare events, such as fraud, in large labelled tables."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from rarefind.models.boosting import BoostingParams
from rarefind.models.forest import ForestParams
from rarefind.models.fraud_model import FraudModel
from rarefind.operators.profiling import split_summary
from rarefind.plans.error_analysis import analyze_errors
from rarefind.plans.ingest import ingest_uploads
from rarefind.plans.preparation import write_matrices
from rarefind.plans.promotion import retrain_and_promote
from rarefind.plans.reporting import rebuild_report
from rarefind.plans.scoring import score_files
from rarefind.plans.seed_study import SEEDS, study_seeds
from rarefind.plans.settings import DEFAULT_SETTINGS, Settings
from rarefind.plans.training import train_and_evaluate
from rarefind.plans.tuning import (
    FULL_SEARCH,
    Search,
    tune_and_train,
    tune_hybrid,
    tuned_params,
)
from rarefind.plans.variants import compare_imbalance_remedies
from rarefind.runtime import build_session
from rarefind.sources.csv_files import read_lines
from rarefind.sources.datasets import FORMATS, DataSource

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    args.job(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate, explain and save the baseline, the ablation and the hybrid."""
    return train_and_evaluate(
        spark, _build_data_source(args), args.output_dir, _build_settings(spark, args)
    ).metrics


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the training and test matrices and the fitted preprocessor."""
    matrices = write_matrices(
        spark, _build_data_source(args), args.output_dir, _build_settings(spark, args)
    )
    return split_summary(matrices)


def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search for the hybrid's best boosting settings."""
    job = tune_and_train if args.compare else tune_hybrid
    return job(
        spark,
        _build_data_source(args),
        args.output_dir,
        _build_settings(spark, args),
        Search(args.trials),
    )


def _seeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repeat the split and the training under several seeds."""
    return study_seeds(
        spark,
        _build_data_source(args),
        args.output_dir,
        _build_settings(spark, args),
        args.seeds,
    )


def _analyze_errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare feature distributions between the hybrid's hits and errors."""
    return analyze_errors(
        spark, _build_data_source(args), args.output_dir, _build_settings(spark, args)
    )


def _compare_imbalance_strategies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare class weights with synthetic oversampling."""
    return compare_imbalance_remedies(
        spark, _build_data_source(args), args.output_dir, _build_settings(spark, args)
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the report's tables from a saved run, without training."""
    return rebuild_report(
        spark, args.saved_dir, _build_data_source(args), args.output_dir, args.seed
    )


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the hybrid and put it, or the current model if that is better, into service."""
    current_model = FraudModel.load(spark, args.model)
    settings = _build_settings(spark, args)
    comparison_df = retrain_and_promote(
        spark, _build_data_source(args), current_model, args.output_dir, settings
    )
    return comparison_df.select("model", "pr_auc", "in_service").distinct()


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new raw rows with a saved model."""
    keep_columns = args.keep_columns
    return score_files(
        spark, args.model, args.data, args.output_dir, args.format, keep_columns
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of CSV files into one typed table, refusing unusable files."""
    records_df = ingest_uploads(
        read_lines(spark, args.data), args.output_dir, args.target
    )
    return records_df.groupBy("label").count()


def _build_data_source(args: Namespace) -> DataSource:
    drop_columns = tuple(args.drop_columns)
    keep_columns = tuple(args.keep_columns)
    return DataSource(
        args.data, args.target, drop_columns, args.id_column, keep_columns, args.format
    )


def _build_settings(spark: SparkSession, args: Namespace) -> Settings:
    if args.classifier == "forest":
        n_trees = (
            ForestParams.n_trees if args.n_estimators is None else args.n_estimators
        )
        classifier = ForestParams(n_trees, max_depth=args.max_depth)
    else:
        overrides = {
            field.name: getattr(args, field.name) for field in fields(BoostingParams)
        }
        classifier = replace(
            (
                tuned_params(spark, args.tuned_from)
                if args.tuned_from
                else BoostingParams()
            ),
            **{name: value for name, value in overrides.items() if value is not None},
        )
    return Settings(
        args.test_share,
        args.seed,
        classifier,
        contamination=args.contamination,
        approximate_neighbours=args.approximate_neighbours,
    )


def _build_parser() -> ArgumentParser:
    path_opts, target_opts, io_opts, dataset_opts, training_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    path_opts.add_argument(
        "--data", required=True, help="a CSV file or folder, or a Parquet table"
    )
    path_opts.add_argument(
        "--output-dir", default="artifacts", help="where the results are written"
    )
    target_opts.add_argument(
        "--target", default=DataSource.target, help="the binary class column"
    )
    io_opts.add_argument(
        "--keep-columns", nargs="*", default=[], help="copied to the predictions"
    )
    io_opts.add_argument(
        "--format", choices=FORMATS, help="by default told from the path"
    )

    dataset_opts.add_argument(
        "--drop-columns", nargs="*", default=[], help="not used as features"
    )
    dataset_opts.add_argument("--id-column", help="identifies a distinct row")
    dataset_opts.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)

    training_opts.add_argument(
        "--test-share", type=float, default=DEFAULT_SETTINGS.test_share
    )
    training_opts.add_argument(
        "--contamination", type=float, help="the share of rows to flag as odd"
    )
    training_opts.add_argument(
        "--classifier", choices=("boosting", "forest"), default="boosting"
    )
    training_opts.add_argument(
        "--tuned-from", help="a search's output folder, to use its best settings"
    )
    training_opts.add_argument(
        "--approximate-neighbours",
        action="store_true",
        help="oversample a large rare class faster",
    )
    for field in fields(BoostingParams):
        training_opts.add_argument(
            f"--{field.name.replace('_', '-')}", type=type(field.default)
        )

    parser = ArgumentParser(prog="rarefind", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[..., DataFrame], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[path_opts, *parents], help=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    labelled_data_opts = target_opts, io_opts, dataset_opts
    add_command("train", _train, *labelled_data_opts, training_opts)
    add_command("prepare", _prepare, *labelled_data_opts, training_opts)
    add_command("errors", _analyze_errors, *labelled_data_opts, training_opts)
    add_command(
        "imbalance", _compare_imbalance_strategies, *labelled_data_opts, training_opts
    )
    tune_parser = add_command("tune", _tune, *labelled_data_opts, training_opts)
    tune_parser.add_argument("--trials", type=int, default=FULL_SEARCH.trials)
    tune_parser.add_argument(
        "--compare", action="store_true", help="test the best against the defaults"
    )
    seeds_parser = add_command("seeds", _seeds, *labelled_data_opts, training_opts)
    seeds_parser.add_argument("--seeds", nargs="+", type=int, default=SEEDS)
    report_parser = add_command("report", _report, *labelled_data_opts)
    report_parser.add_argument(
        "--saved-dir", required=True, help="the output folder of a training run"
    )
    score_parser = add_command("score", _score, io_opts)
    score_parser.add_argument(
        "--model", required=True, help="the folder of a saved model"
    )
    promote_parser = add_command(
        "promote", _promote, *labelled_data_opts, training_opts
    )
    promote_parser.add_argument(
        "--model", required=True, help="the folder of the current model"
    )
    add_command("ingest", _ingest, target_opts)
    return parser
