"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.boosting import BoosterSettings
from cardsieve.operators.cases import CASES_PER_BATCH
from cardsieve.operators.scoring import FLAG_THRESHOLD
from cardsieve.plans.features import backfill_snapshots, build_features
from cardsieve.plans.loading import load_transactions, load_users
from cardsieve.plans.refresh import IncrementalStore
from cardsieve.plans.scoring import score_and_export
from cardsieve.plans.training import (
    MODEL_SUBDIR,
    fit_service_model,
    refit_saved_model,
    train_fraud_model,
)
from cardsieve.queries import backtest, features, inputs, insights, scoring, training
from cardsieve.session import build_session
from cardsieve.settings import LOG_TIME_FORMAT, USER_TIME_FORMAT
from cardsieve.sources.booster_files import read_booster, write_booster
from cardsieve.sources.layouts import MalformedInputError
from cardsieve.sources.models import load_model, save_model
from cardsieve.sources.readers import read_transactions, read_users
from cardsieve.sources.sinks import write_table
from cardsieve.streaming.arrivals import arriving_transactions, arriving_users
from cardsieve.streaming.cleaning import CleanedLog
from cardsieve.streaming.counters import HourlyDeclines, OutcomeCounters
from cardsieve.streaming.histories import (
    FirstSessions,
    FraudScores,
    RecentActivity,
    RollingPeaks,
)

ANALYSES = {
    name: function
    for module in (inputs, features, training, backtest, scoring, insights)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs whose only input is the transaction stream.
_TRANSACTION_STREAMS = {
    "attempts": CleanedLog,
    "outcome-counters": OutcomeCounters,
    "hourly-declines": HourlyDeclines,
    "recent-activity": RecentActivity,
    "rolling-peaks": RollingPeaks,
}

_PATH_OPTIONS = {
    "transactions": "payment log: headed CSV or Parquet, as a file, folder or glob",
    "users": "user file: headed CSV or Parquet, as a file, folder or glob",
    "model": "folder of a saved model",
    "booster": "XGBoost model, as a JSON file",
    "data": "folder with the train and test tables and a saved model",
    "inbox": "folder in which Parquet files of log lines arrive",
    "user-inbox": "folder in which Parquet files of user rows arrive",
    "out": "output folder",
}

_TIME_FORMAT_OPTIONS = {
    "log-time-format": LOG_TIME_FORMAT,
    "user-time-format": USER_TIME_FORMAT,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = spark or build_session(f"cardsieve {args.command}")
    for option, conf_key in _TIME_FORMAT_OPTIONS.items():
        if time_format := getattr(args, option.replace("-", "_")):
            spark.conf.set(conf_key, time_format)
    try:
        args.run(spark, args)
    except MalformedInputError as error:
        parser.exit(2, f"{error}\n")


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load raw exports into Parquet tables."""
    load_transactions(spark, args.transactions, args.out)
    if args.users:
        load_users(spark, {args.side: args.users}, args.out)


def _features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table."""
    build_features(spark, args.transactions, args.users, args.out)


def _snapshots(spark: SparkSession, args: Arguments) -> None:
    """Backfill the feature table as of past month ends."""
    backfill_snapshots(spark, args.transactions, args.users, args.out, args.month)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate, tune the threshold, run error analysis and save the fold models."""
    train_fraud_model(
        spark, args.transactions, args.users, args.out, _build_booster_settings(args)
    )


def _fit(spark: SparkSession, args: Arguments) -> None:
    """Fit and save one model on all labelled users."""
    fit_service_model(
        spark, args.transactions, args.users, args.out, _build_booster_settings(args)
    )


def _refit(spark: SparkSession, args: Arguments) -> None:
    """Refit the serving model's node values on the current labelled users, keeping its splits."""
    refit_saved_model(spark, args.transactions, args.users, args.model, args.out)


def _import_model(spark: SparkSession, args: Arguments) -> None:
    """Convert an XGBoost JSON file to a saved model."""
    save_model(
        read_booster(spark, args.booster, args.input_names),
        f"{args.out}/{MODEL_SUBDIR}",
    )


def _export_model(spark: SparkSession, args: Arguments) -> None:
    """Export the serving model as an XGBoost JSON file."""
    write_booster(load_model(spark, args.model), args.out)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score users, and export predictions and the cases of flagged users."""
    score_and_export(
        spark,
        args.transactions,
        args.users,
        args.model,
        args.out,
        args.threshold,
        args.cases_per_batch,
    )


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Merge a transaction batch into the stored log and refresh affected users. The first batch creates the log."""
    users = read_users(spark, args.users) if args.users else None
    store = IncrementalStore(
        spark, args.out, users, load_model(spark, args.model) if args.model else None
    )
    transactions = read_transactions(spark, args.transactions, numbered=True)
    if store.log.exists():
        store.apply(transactions)
    else:
        store.start(transactions)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table as log files arrive."""
    _TRANSACTION_STREAMS[args.table](spark, args.out).run(
        _read_transaction_stream(spark, args), every=args.every
    )


def _stream_first_sessions(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update first-session features as log files and user files arrive."""
    registrations = arriving_users(spark, args.user_inbox, args.files_per_batch)
    FirstSessions(spark, args.out).run(
        _read_transaction_stream(spark, args), registrations, every=args.every
    )


def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update scores and flags as log files arrive."""
    scores = FraudScores(
        spark, args.out, read_users(spark, args.users), load_model(spark, args.model)
    )
    scores.run(_read_transaction_stream(spark, args), every=args.every)


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in analysis on a data folder. Write the result to table NAME and any exports to NAME_files."""
    analysis = ANALYSES[args.name]
    options = {"out_dir": f"{args.out}/{args.name}_files", "rounds": args.rounds}
    kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(analysis).parameters
    }
    write_table(analysis(spark, args.data, **kwargs), args.out, args.name).show(
        truncate=False
    )


def _read_transaction_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return arriving_transactions(spark, args.inbox, args.files_per_batch)


def _build_booster_settings(args: Arguments) -> BoosterSettings:
    return BoosterSettings(
        **{
            setting.name: getattr(args, setting.name)
            for setting in fields(BoosterSettings)
        }
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _threshold(text: str) -> float | None:
    return None if text == "tuned" else float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Payment-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(
        name: str, run: Callable, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for path in (*required, *optional, "out"):
            job.add_argument(
                f"--{path}",
                required=path not in optional,
                metavar="PATH",
                help=_PATH_OPTIONS[path],
            )
        for option in _TIME_FORMAT_OPTIONS:
            job.add_argument(
                f"--{option}",
                metavar="PATTERN",
                help="such as 'MM/dd/yyyy HH:mm'; default: ISO 8601",
            )
        return job

    load = add_job("load", _load, "transactions", optional=["users"])
    load.add_argument(
        "--side",
        default="train",
        help="name that marks the loaded users (default: %(default)s)",
    )
    add_job("features", _features, "transactions", "users")
    snapshots = add_job("snapshots", _snapshots, "transactions", "users")
    snapshots.add_argument(
        "--month",
        type=_month,
        action="append",
        metavar="YYYY-MM",
        help="default: every month",
    )

    for job in (
        add_job("train", _train, "transactions", "users"),
        add_job("fit", _fit, "transactions", "users"),
    ):
        for setting in fields(BoosterSettings):
            option = f"--{setting.name.replace('_', '-')}"
            job.add_argument(
                option,
                type=setting.type,
                default=setting.default,
                help="default: %(default)s",
            )

    add_job("refit", _refit, "transactions", "users", "model")
    import_job = add_job("import-model", _import_model, "booster")
    import_job.add_argument(
        "--input-names",
        nargs="+",
        metavar="NAME",
        help="the inputs in order; default: the file's",
    )
    add_job("export-model", _export_model, "model")
    score = add_job("score", _score, "transactions", "users", "model")
    score.add_argument(
        "--threshold",
        type=_threshold,
        default=FLAG_THRESHOLD,
        help="a probability, or 'tuned'",
    )
    score.add_argument(
        "--cases-per-batch",
        type=int,
        default=CASES_PER_BATCH,
        help="default: %(default)s",
    )
    add_job("deliver", _deliver, "transactions", optional=["users", "model"])

    stream = add_job("stream", _stream, "inbox")
    stream.add_argument("table", choices=_TRANSACTION_STREAMS)
    first_sessions = add_job(
        "stream-first-sessions", _stream_first_sessions, "inbox", "user-inbox"
    )
    for job in (
        stream,
        first_sessions,
        add_job("stream-scores", _stream_scores, "inbox", "users", "model"),
    ):
        job.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; default: stop when drained",
        )
        job.add_argument("--files-per-batch", type=int)

    analyse = add_job("analyse", _analyse, "data")
    analyse.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of %(choices)s"
    )
    analyse.add_argument(
        "--rounds",
        type=int,
        default=BoosterSettings.rounds,
        help="default: %(default)s trees",
    )
    return parser
