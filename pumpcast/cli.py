"""Command-line interface: ``python -m pumpcast <command>``. The process exits with an error if a job fails."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace

from pyspark.sql import DataFrame, SparkSession

from pumpcast.domain import CONTEXT_LENGTHS, HORIZON, InsulinAction, WindowShape
from pumpcast.jobs.datasets import build_dataset, build_dataset_from_files
from pumpcast.jobs.features import prepare_dataset
from pumpcast.jobs.fine_tuning import fine_tune
from pumpcast.jobs.ingest import ingest_files, read_ingested
from pumpcast.jobs.study import run_study
from pumpcast.jobs.training import train_model
from pumpcast.model.settings import COMPACT, VARIANTS, TrainingSettings
from pumpcast.operators.model_reports import evaluate_models
from pumpcast.operators.scoring import Scorer, predict
from pumpcast.operators.serving import score_requests, resolve_requests
from pumpcast.operators.splits import split_summary
from pumpcast.plans import named_queries
from pumpcast.session import build_session
from pumpcast.sources.contexts import read_context_files, stream_context_files
from pumpcast.sources.datasets import select_windows
from pumpcast.sources.exports import EXPORT_HEADER, stream_export_lines
from pumpcast.sources.forecasts import read_forecasts, write_forecasts
from pumpcast.sources.models import ModelStore, load_model, release_model
from pumpcast.sources.runs import RunFolder
from pumpcast.sources.tables import read_any_parquet
from pumpcast.streaming.readings import CleanReadings
from pumpcast.streaming.serving import WatchedFolder

_ARGUMENT_HELP = {
    "log": "pump log: pipe-delimited export files or, with --parquet, a typed table",
    "files": "pipe-delimited export files",
    "dataset": "windows with context_len, split_name, x and y",
    "contexts": "a .npy file or a folder of them",
    "requests": "Parquet table of forecast requests",
    "context_files": "Parquet table of the files that requests name",
    "models": "folder of saved models, such as <runs>/<name>/model",
    "model_id": "name of a saved model",
    "tuned_id": "name under which the tuned model is saved beside it",
    "runs": "folder that holds all runs",
    "name": "name of this run; an unfinished run of that name is resumed",
    "output": "folder to write to",
    "data_dir": "folder of the standard tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(args.master) as spark:
        args.run(spark, args)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the arguments. Call ``run(spark, args)`` on the result to execute the selected command."""
    parser = argparse.ArgumentParser(
        "pumpcast", description="Glucose forecasting from insulin-pump logs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        if "log" in arguments:
            subparser.add_argument(
                "--parquet",
                action="store_true",
                help="the log is a typed Parquet table",
            )
        return subparser

    add_command("ingest", _ingest, "files", "output")
    subparser = add_command("build-dataset", _build_dataset, "log", "output")
    subparser.add_argument("--context-len", type=int, default=120)
    subparser.add_argument("--horizon", type=int, default=HORIZON)
    _add_variant_arguments(
        add_command("prepare-features", _prepare_features, "dataset", "output")
    )
    subparser = add_command("train", _train, "dataset", "runs", "name")
    subparser.add_argument(
        "--context-len", type=int, help="needed if the dataset holds several"
    )
    _add_variant_arguments(subparser)
    _add_settings_arguments(subparser)
    subparser = add_command("study", _study, "log", "output")
    subparser.add_argument(
        "--variants", nargs="+", choices=VARIANTS, default=list(VARIANTS)
    )
    subparser.add_argument(
        "--context-lens", nargs="+", type=int, default=CONTEXT_LENGTHS
    )
    _add_settings_arguments(subparser)
    subparser = add_command(
        "fine-tune", _fine_tune, "dataset", "models", "model_id", "tuned_id"
    )
    subparser.add_argument("--updates", type=int, default=10)
    subparser.add_argument("--learning-rate", type=float, default=1e-4)
    add_command("evaluate", _evaluate, "dataset", "models").add_argument(
        "--split", default="test"
    )
    add_command("release", _release, "models", "model_id").add_argument(
        "--to", help="folder of releases, if not models"
    )
    _add_precision_argument(
        add_command(
            "serve", _serve, "requests", "context_files", "models", "model_id", "output"
        )
    )
    _add_precision_argument(
        add_command("predict", _predict, "contexts", "models", "model_id", "output")
    )
    subparser = add_command("watch", _watch, "contexts", "models", "model_id", "output")
    _add_precision_argument(subparser)
    _add_interval_argument(subparser)
    subparser = add_command("follow", _follow, "files", "output")
    subparser.add_argument(
        "--header",
        default=EXPORT_HEADER,
        help="the header of all files; another one stops the job",
    )
    _add_interval_argument(subparser)
    add_command("query", _query, "data_dir").add_argument(
        "query", choices=sorted(named_queries()), metavar="query"
    )
    return parser.parse_args(argv)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load export files into a typed log, and quarantine malformed lines."""
    _print_report(ingest_files(spark, args.files, args.output))


def _build_dataset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a pump log into train, val and test windows, and write them to <output>/windows."""
    shape = WindowShape(args.context_len, args.horizon)
    if args.parquet:
        _print_report(
            build_dataset(
                read_any_parquet(spark, args.log), f"{args.output}/windows", shape
            )
        )
    else:
        _print_report(build_dataset_from_files(spark, args.log, args.output, shape))


def _prepare_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a variant's transforms on the train split, and save them with the transformed windows."""
    windows = read_any_parquet(spark, args.dataset)
    _show_result(
        split_summary(
            prepare_dataset(
                windows, VARIANTS[args.variant], args.output, _insulin(args)
            )
        )
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, save and evaluate one forecaster."""
    windows = select_windows(
        read_any_parquet(spark, args.dataset), context_len=args.context_len
    )
    run = RunFolder(spark, args.runs, args.name)
    _print_report(
        train_model(
            windows,
            VARIANTS[args.variant],
            run,
            _settings_from_args(args),
            _insulin(args),
        )
    )


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a dataset per context length, train every variant on each and tabulate the results."""
    if not args.parquet:
        ingest_files(spark, args.log, f"{args.output}/log")
    log_df = (
        read_any_parquet(spark, args.log)
        if args.parquet
        else read_ingested(spark, f"{args.output}/log")
    )
    _show_result(
        run_study(
            log_df,
            args.output,
            [VARIANTS[name] for name in args.variants],
            args.context_lens,
            _settings_from_args(args),
        )
    )


def _fine_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fine-tune a saved model on a dataset, leaving the original unchanged."""
    windows = read_any_parquet(spark, args.dataset)
    model = load_model(spark, args.models, args.model_id)
    _show_result(
        fine_tune(
            windows, model, args.models, args.tuned_id, args.updates, args.learning_rate
        )
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report error metrics for all saved models on one split."""
    windows = select_windows(read_any_parquet(spark, args.dataset), args.split)
    _show_result(
        evaluate_models(
            windows, Scorer(spark, ModelStore.open(spark, args.models).load_groups())
        )
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Verify a saved model and mark it as ready for serving."""
    release_model(spark, args.models, args.model_id, args.to)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each request with the released model it specifies (default: model_id), and write the forecasts."""
    scorer = Scorer(
        spark,
        ModelStore.open(spark, args.models).released().load_groups(),
        args.precision,
    )
    requests = resolve_requests(
        read_any_parquet(spark, args.requests), default_model=args.model_id
    )
    write_forecasts(
        score_requests(requests, read_any_parquet(spark, args.context_files), scorer),
        args.output,
    )
    _show_result(read_forecasts(spark, args.output))


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the next hour for .npy context files, and write the forecasts as JSON."""
    files = read_context_files(spark, args.contexts)
    model = load_model(spark, args.models, args.model_id)
    write_forecasts(predict(files, model, args.precision), args.output)
    _show_result(read_forecasts(spark, args.output))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a directory and score each incoming .npy file exactly once."""
    scorer = Scorer(
        spark, [[load_model(spark, args.models, args.model_id)]], args.precision
    )
    job = WatchedFolder(spark, args.output, scorer)
    job.start(stream_context_files(spark, args.contexts), args.every).awaitTermination()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a directory and append the readings from each incoming export file to <output>/readings."""
    lines = stream_export_lines(spark, args.files, args.header)
    CleanReadings(spark, args.output, args.header).start(
        lines, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the standard tables and show its first rows."""
    _show_result(named_queries()[args.query](spark, args.data_dir))


def _add_interval_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help='an interval such as "10 seconds"; without it, stop after the present files',
    )


def _add_precision_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--precision", choices=["float64", "float32"], default="float64"
    )


def _add_variant_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--variant", choices=VARIANTS, default="baseline")
    parser.add_argument(
        "--action-minutes", type=int, default=InsulinAction.action_minutes
    )
    parser.add_argument(
        "--interval-minutes", type=int, default=InsulinAction.interval_minutes
    )


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--compact",
        action="store_true",
        help="start from a small, quick model, not the full one",
    )
    for field in fields(TrainingSettings):
        arg_type = float if isinstance(field.default, float) else int
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=arg_type,
            help=f"default {field.default}",
        )


def _settings_from_args(args: argparse.Namespace) -> TrainingSettings:
    overrides = {
        field.name: getattr(args, field.name) for field in fields(TrainingSettings)
    }
    defaults = COMPACT if args.compact else TrainingSettings()
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _insulin(args: argparse.Namespace) -> InsulinAction:
    return InsulinAction(args.action_minutes, args.interval_minutes)


def _print_report(report) -> None:
    print(json.dumps(asdict(report)))


def _show_result(result: DataFrame) -> None:
    result.show(truncate=120)
