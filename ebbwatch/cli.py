"""Command-line interface with one subcommand per job. Any failure exits with an error."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.customer_periods import CustomerPeriods
from ebbwatch.jobs.daily_snapshots import DailySnapshots
from ebbwatch.jobs.database_extract import extract_tables, table_sizes
from ebbwatch.jobs.features import backfill_snapshots, store_features
from ebbwatch.jobs.forecast import prepare_calls, review_forecasts, run_forecast
from ebbwatch.jobs.monthly_activity import MonthlyActivity
from ebbwatch.jobs.monthly_run import run_monthly
from ebbwatch.jobs.summary_export import export_account_summary
from ebbwatch.jobs.training import score_with_model, train_stack
from ebbwatch.ml.scoring import DECISION_THRESHOLD
from ebbwatch.ml.stacking import BASE_LEARNERS, STANDARD_STACK
from ebbwatch.operators.features import FeatureSpec
from ebbwatch.periods import Period, RunDates
from ebbwatch.plans.models import point_in_time_backtest
from ebbwatch.plans.reports import REPORTS
from ebbwatch.plans.retention import build_last_month_labels
from ebbwatch.runtime import build_session
from ebbwatch.sources import files
from ebbwatch.sources.database import DatabaseWarehouse, read_databases
from ebbwatch.sources.landing import LandedWarehouse
from ebbwatch.sources.statements import run_statement_file
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import (
    ACCOUNT_DAILY,
    CUSTOMER_HISTORY,
    FEATURES,
    ORDER_HISTORY,
    TRADES,
    Table,
)
from ebbwatch.sources.warehouse import PointInTimeWarehouse, Warehouse, open_warehouse
from ebbwatch.streaming.base import read_inbox_stream
from ebbwatch.streaming.monthly import MonthlyBalanceStream, MonthlyOrderStream
from ebbwatch.streaming.scoring import ScoringStream
from ebbwatch.streaming.trades import (
    LastTradeStream,
    ReactivationStream,
    TradingSpellStream,
)
from ebbwatch.streaming.unfilled import UnfilledOrderStream

Command = Callable[[SparkSession, Namespace], None]

CLASSIFIERS = {"stack": STANDARD_STACK, **BASE_LEARNERS}
FEATURE_TABLES = {
    "training": FeatureSpec.training,
    "scoring": FeatureSpec.scoring,
    "train": FeatureSpec.holdout_train,
    "score": FeatureSpec.holdout_score,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder of <table>.parquet, catalog:<namespace> or databases:<JSON file>",
    },
    "--landed": {"help": "read the facts from this output of 'land' instead"},
    "--output": {
        "required": True,
        "help": "folder in which results get subfolders of their own",
    },
    "--inbox": {
        "required": True,
        "help": "folder in whose subfolders deliveries arrive",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--features": {"required": True, "help": "a stored feature table"},
    "--scores": {
        "help": "stored forecasts; by default the input's table forecast_scores"
    },
    "--list": {"required": True, "help": "CSV file with a master_account column"},
    "--statement": {"required": True, "type": Path, "help": "file with one SQL query"},
    "--databases": {
        "required": True,
        "type": Path,
        "help": "JSON file of connection settings",
    },
    "--as-of": {"required": True, "help": "a day in the month of the run", **_DATE},
    "--since": {"required": True, "help": "first business date that counts", **_DATE},
    "--first": {"required": True, "help": "start of the range", **_DATE},
    "--last": {"required": True, "help": "end of the range", **_DATE},
    "--loaded-after": {
        "help": "last load date of the previous run; omit to rebuild",
        **_DATE,
    },
    "--loaded-through": {"help": "ignore facts that arrived after this day", **_DATE},
    "--name": {
        "required": True,
        "choices": REPORTS,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "--months": {
        "type": int,
        "default": 18,
        "help": "whole months that reports on history cover",
    },
    "--tables": {
        "nargs": "+",
        "choices": FEATURE_TABLES,
        "default": ["train", "score"],
    },
    "--learner": {"choices": CLASSIFIERS, "default": "stack"},
    "--threshold": {
        "type": float,
        "default": DECISION_THRESHOLD,
        "help": "least probability to flag",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that a stopped run finished",
    },
    "--fresh": {
        "action": "store_true",
        "help": "rebuild this month's features and model",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 hour'; omit to catch up once"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files that one batch takes",
    },
}
_SOURCE_OPTIONS = ("--input", "--landed", "--loaded-through")
_STREAM_OPTIONS = ("--inbox", "--output", "--every", "--files-per-batch")

_commands: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name with the given options."""

    def register(func: Command) -> Command:
        _commands[func] = options
        return func

    return register


@command(*_SOURCE_OPTIONS, "--as-of", "--output", "--learner", "--threshold", "--fresh")
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast which accounts will not trade this month and save the scores by month."""
    warehouse = _load_warehouse(spark, args)
    learner = CLASSIFIERS[args.learner]
    run_forecast(
        warehouse, args.as_of, args.output, learner, args.threshold, not args.fresh
    )


@command(*_SOURCE_OPTIONS, "--as-of", "--output")
def calls(spark: SparkSession, args: Namespace) -> None:
    """Save each branch's call list, with call reasons, based on this month's forecast."""
    prepare_calls(_load_warehouse(spark, args), args.as_of, args.output)


@command(*_SOURCE_OPTIONS, "--as-of", "--output", "--threshold")
def review(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the saved forecasts of past months against actual outcomes."""
    metrics_df = review_forecasts(
        _load_warehouse(spark, args), args.as_of, args.output, args.threshold
    )
    metrics_df.sort("forecast_month").show()


@command(*_SOURCE_OPTIONS, "--first", "--last", "--output")
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest forecasts over a range of months using only data available on each run date."""
    backtest_df = point_in_time_backtest(
        spark, _load_warehouse(spark, args), args.first, args.last
    )
    TableStore(spark, args.output).save("backtest", backtest_df)


@command(*_SOURCE_OPTIONS, "--as-of", "--model", "--output", "--learner", "--threshold")
def monthly_run(spark: SparkSession, args: Namespace) -> None:
    """Train on 13 months, including the label month, and save the model and its scores."""
    warehouse = _load_warehouse(spark, args)
    learner = CLASSIFIERS[args.learner]
    scores_df = run_monthly(warehouse, args.as_of, args.model, learner, args.threshold)
    TableStore(spark, args.output).save("monthly_scores", scores_df)


@command(*_SOURCE_OPTIONS, "--as-of", "--output", "--tables", "--resume")
def features(spark: SparkSession, args: Namespace) -> None:
    """Build the selected feature tables and save each under its name."""
    specs = [FEATURE_TABLES[name](args.as_of) for name in args.tables]
    store_features(
        _load_warehouse(spark, args), specs, TableStore(spark, args.output), args.resume
    )


@command(*_SOURCE_OPTIONS, "--as-of", "--model", "--output")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the stacking ensemble and save it along with its out-of-fold probabilities."""
    oof_df = train_stack(
        _load_warehouse(spark, args), args.as_of, args.model, CLASSIFIERS["stack"]
    )
    TableStore(spark, args.output).save("out_of_fold", oof_df)


@command("--features", "--model", "--output", "--threshold")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a stored feature table with a saved model."""
    scores_df = score_with_model(
        spark.read.parquet(args.features), args.model, args.threshold
    )
    TableStore(spark, args.output).save("model_scores", scores_df)


@command(*_SOURCE_OPTIONS, "--first", "--last", "--output")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the training table for each monthly run in a range, skipping completed months."""
    backfill_snapshots(_load_warehouse(spark, args), args.first, args.last, args.output)


@command(*_SOURCE_OPTIONS, "--list", "--since", "--as-of", "--output")
def export_summary(spark: SparkSession, args: Namespace) -> None:
    """Export the balance, trading and margin summary of listed accounts as CSV."""
    export_account_summary(
        _load_warehouse(spark, args), args.list, args.since, args.as_of, args.output
    )


@command(
    *_SOURCE_OPTIONS,
    "--name",
    "--as-of",
    "--months",
    "--scores",
    "--threshold",
    "--output",
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report and save it under its name."""
    query = REPORTS[args.name]
    period = Period.months_before(args.as_of, args.months)
    params = {"as_of": args.as_of, "period": period, "since": period.start}
    params |= {"scores": args.scores, "threshold": args.threshold}
    accepted_params = params.keys() & inspect.signature(query).parameters
    report_df = query(
        spark,
        _load_warehouse(spark, args),
        **{name: params[name] for name in accepted_params},
    )
    TableStore(spark, args.output).save(args.name, report_df)


@command(*_SOURCE_OPTIONS, "--statement", "--as-of", "--output")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query parameterized by the run dates and save the result as query_<file name>."""
    result_df = run_statement_file(
        _load_warehouse(spark, args), args.statement, args.as_of
    )
    TableStore(spark, args.output).save(f"query_{args.statement.stem}", result_df)


@command("--databases", "--as-of", "--output", "--resume")
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the 13 months of data needed for a monthly run from the source databases."""
    databases = read_databases(args.databases)
    extracted = extract_tables(
        spark, databases, args.as_of, args.output, resume=args.resume
    )
    table_sizes(extracted).show()


@command("--input", "--output", "--resume")
def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly loaded facts into monthly partitions, quarantining invalid rows."""
    LandedWarehouse(_open_input(spark, args), args.output).land(resume=args.resume)


@command("--inbox", "--output")
def merge_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge each new subdirectory of daily rows that has a _SUCCESS or _FINISHED marker."""
    DailySnapshots(spark, args.output).merge_all(
        _read_inbox_tables(spark, args, ACCOUNT_DAILY)
    )


@command("--inbox", "--output")
def merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge each new subdirectory of customer changes that has a _SUCCESS or _FINISHED marker."""
    CustomerPeriods(spark, args.output).merge_all(
        _read_inbox_tables(spark, args, CUSTOMER_HISTORY)
    )


@command(*_SOURCE_OPTIONS, "--output", "--loaded-after")
def refresh_activity(spark: SparkSession, args: Namespace) -> None:
    """Build the monthly trade and order counts, or recompute only the months with new rows."""
    table = MonthlyActivity(_load_warehouse(spark, args), args.output)
    if args.loaded_after:
        table.refresh(args.loaded_after)
    else:
        table.build()


@command(*_STREAM_OPTIONS)
def stream_last_trade(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each account's last trade date."""
    LastTradeStream(_read_inbox_stream(spark, args, TRADES), args.output).run(
        args.every
    )


@command(*_STREAM_OPTIONS)
def stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the monthly distinct order counts."""
    MonthlyOrderStream(_read_inbox_stream(spark, args, ORDER_HISTORY), args.output).run(
        args.every
    )


@command(*_STREAM_OPTIONS)
def stream_balances(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the monthly balance features."""
    MonthlyBalanceStream(
        _read_inbox_stream(spark, args, ACCOUNT_DAILY), args.output
    ).run(args.every)


@command(*_STREAM_OPTIONS)
def stream_unfilled(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the list of days with orders but no trades."""
    orders_df = _read_inbox_stream(spark, args, ORDER_HISTORY)
    trades_df = _read_inbox_stream(spark, args, TRADES)
    UnfilledOrderStream(orders_df, trades_df, args.output).run(args.every)


@command(*_STREAM_OPTIONS, "--first", "--last")
def stream_spells(spark: SparkSession, args: Namespace) -> None:
    """Incrementally sessionize trades within a date range into trading spells."""
    period = Period(args.first, args.last)
    TradingSpellStream(
        _read_inbox_stream(spark, args, TRADES), period, args.output
    ).run(args.every)


@command(*_STREAM_OPTIONS, *_SOURCE_OPTIONS, "--as-of")
def stream_returns(spark: SparkSession, args: Namespace) -> None:
    """Record reactivations of accounts that were inactive last month."""
    labels_df = build_last_month_labels(_load_warehouse(spark, args), args.as_of)
    trades_df = _read_inbox_stream(spark, args, TRADES)
    month = RunDates(args.as_of).forecast_month
    ReactivationStream(trades_df, labels_df, month, args.output).run(args.every)


@command(*_STREAM_OPTIONS, "--model", "--threshold")
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score feature rows with a saved model as they arrive."""
    features_df = _read_inbox_stream(spark, args, FEATURES)
    ScoringStream(features_df, args.model, args.output, args.threshold).run(args.every)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="ebbwatch")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _commands.items():
        name = func.__name__.replace("_", "-")
        summary = func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    args.run(build_session(), args)


def _open_input(spark: SparkSession, args: Namespace) -> Warehouse:
    source_type, _, config_path = args.input.partition(":")
    if source_type == "databases":
        return DatabaseWarehouse(spark, read_databases(config_path))
    return open_warehouse(spark, args.input)


def _load_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = _open_input(spark, args)
    if args.landed:
        warehouse = LandedWarehouse(warehouse, args.landed)
    return (
        PointInTimeWarehouse(warehouse, args.loaded_through)
        if args.loaded_through
        else warehouse
    )


def _read_inbox_tables(
    spark: SparkSession, args: Namespace, table: Table
) -> dict[str, DataFrame]:
    reader = spark.read.schema(table.schema)
    subdirs = files.list_delivered_subdirs(spark, args.inbox)
    return {name: reader.parquet(f"{args.inbox}/{name}") for name in subdirs}


def _read_inbox_stream(spark: SparkSession, args: Namespace, table: Table) -> DataFrame:
    return read_inbox_stream(
        spark, f"{args.inbox}/{table.name}", table, args.files_per_batch
    )
