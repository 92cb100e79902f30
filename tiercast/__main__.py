"""CLI for pipeline stages, end-to-end runs and recurring jobs: ``python -m tiercast --help``."""

import argparse
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiercast.models.registry import MODELS
from tiercast.operators import nowcast
from tiercast.operators.forecast import ForecastSettings
from tiercast.plans import bucketed_backtest, cycle, planning, publishing, run, stages
from tiercast.plans.model_store import ModelStore
from tiercast.sources.retail import FILE_FORMATS
from tiercast.sources.tables import read_tables, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in the active Spark session, or in one configured by ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiercast").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    match args.command:
        case "prepare":
            options = {"max_series": args.max_series, "input_format": args.input_format}
            stages.prepare_sales(spark, args.input, args.output, **options)
        case "hierarchy":
            options = {"spec_name": args.spec_name, "ordered": args.ordered}
            stages.build_hierarchy(spark, args.input, args.output, **options)
        case "backtest":
            stages.prepare_backtest(
                spark, args.input, args.train, args.test, args.freq, args.lags
            )
        case "forecast":
            stages.forecast_folds(
                spark, args.input, args.output, _settings(args), args.lags
            )
        case "forecast-fold":
            stages.forecast_fold(spark, args.input, args.output, _settings(args))
        case "evaluate":
            paths = args.input, args.test, args.train, args.output
            stages.evaluate_forecasts(spark, *paths, args.lags)
        case "run":
            run.run(spark, _build_config(args), resume=args.resume)
        case "run-reconciled":
            planning.run_reconciled(spark, _build_config(args))
        case "run-best-model":
            planning.run_best_model(
                spark, _build_config(args), [args.model, *args.rivals]
            )
        case "roll":
            tables = read_tables(
                spark, args.input, "till_scans", "sell_prices", "retail_calendar"
            )
            cycle.roll_forward(
                args.output, cycle.Delivery(*tables), args.cutoff, _settings(args)
            )
        case "fit-models":
            settings = ForecastSettings(
                "AutoETS", 1, args.freq, args.season_length, args.tasks
            )
            ModelStore(spark, args.store).fit(spark.read.parquet(args.input), settings)
        case "advance-models":
            store = ModelStore(spark, args.store)
            store.advance(spark.read.parquet(args.input))
            write_table(store.forecast(args.horizon), args.output)
        case "refresh-models":
            new_actuals, history = map(spark.read.parquet, (args.input, args.history))
            write_table(
                ModelStore(spark, args.store).refresh(new_actuals, history), args.output
            )
        case "model-ranges":
            store = ModelStore(spark, args.store)
            new_actuals = spark.read.parquet(args.input)
            write_table(
                store.ranges(new_actuals, args.horizon, args.coverage), args.output
            )
        case "nowcast":
            arrivals = nowcast.aggregate_store_arrivals(spark.read.parquet(args.input))
            write_table(nowcast.nowcast_daily_sales(arrivals, args.as_of), args.output)
        case "bucket":
            bucketed_backtest.write_bucketed_panel(
                spark.read.parquet(args.input), args.output, args.buckets
            )
        case "backtest-buckets":
            paths = args.input, args.output
            bucketed_backtest.run_bucketed_backtest(
                spark, *paths, args.lags, _settings(args)
            )
        case "publish":
            forecasts, series = map(spark.read.parquet, (args.input, args.series))
            publishing.publish_wide(forecasts, series, args.output, args.horizon)


def _build_config(args: argparse.Namespace) -> run.RunConfig:
    paths = (args.input, args.output)
    input_options = (args.max_series, args.input_format)
    return run.RunConfig(
        *paths, args.lags, _settings(args), *input_options, args.ordered
    )


def _settings(args: argparse.Namespace) -> ForecastSettings:
    base_args = args.model, args.horizon, args.freq, args.season_length, args.tasks
    return ForecastSettings(*base_args, model_options=dict(args.model_options))


def _parse_assignment(text: str) -> tuple[str, int]:
    name, value = text.split("=")
    return name, int(value)


_OPTIONS = {
    "input": {
        "required": True,
        "help": "what the previous stage wrote, or the raw files",
    },
    "output": {"required": True, "help": "the folder to write to"},
    "input-format": {"choices": FILE_FORMATS, "default": "csv"},
    "max-series": {"type": int, "help": "keep only this many series, for a trial"},
    "spec-name": {"help": "read long-form tables, grouped by this stored spec"},
    "ordered": {
        "action": "store_true",
        "help": "sort the node panel, largest nodes first",
    },
    "train": {
        "required": True,
        "help": "the training folds; for evaluate, the one to scale by",
    },
    "test": {"required": True, "help": "the test set"},
    "freq": {"default": ForecastSettings.freq, "help": "such as h, D, W-FRI, MS or Q"},
    "lags": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "periods to hold out, per fold",
    },
    "some-lags": {"type": int, "nargs": "+", "help": "only the folds of these lags"},
    "model": {"choices": tuple(MODELS), "default": ForecastSettings.model},
    "model-options": {
        "type": _parse_assignment,
        "nargs": "+",
        "default": [],
        "help": "as max_order=3",
    },
    "horizon": {"type": int, "default": ForecastSettings.horizon},
    "season-length": {"type": int, "default": ForecastSettings.season_length},
    "tasks": {"type": int, "help": "how many tasks fit the models"},
    "resume": {
        "action": "store_true",
        "help": "skip the steps that an earlier run finished",
    },
    "rivals": {
        "choices": tuple(MODELS),
        "nargs": "+",
        "required": True,
        "help": "further models",
    },
    "cutoff": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "help": "first forecast day",
    },
    "store": {"required": True, "help": "the folder of the fitted models"},
    "history": {"required": True, "help": "the whole panel, the new rows included"},
    "coverage": {
        "type": float,
        "default": 0.9,
        "help": "the probability inside a range",
    },
    "as-of": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "help": "last day received",
    },
    "buckets": {
        "type": int,
        "required": True,
        "help": "how many files and tasks the panel gets",
    },
    "series": {"required": True, "help": "the table of the series' attributes"},
}

_RAW_OPTIONS = "input output input-format max-series"
_MODEL_OPTIONS = "freq model model-options horizon season-length tasks"
_RUN_OPTIONS = f"{_RAW_OPTIONS} lags {_MODEL_OPTIONS} ordered"

_COMMANDS = {
    "prepare": ("raw files to a priced long table", _RAW_OPTIONS),
    "hierarchy": ("sum the series into every node", "input output spec-name ordered"),
    "backtest": ("cut a panel into training folds", "input train test freq lags"),
    "forecast": (
        "forecast every series of the folds",
        f"input output some-lags {_MODEL_OPTIONS}",
    ),
    "forecast-fold": (
        "forecast the one fold at a path",
        f"input output {_MODEL_OPTIONS}",
    ),
    "evaluate": ("score a folder of forecasts", "input test train output some-lags"),
    "run": ("all five stages", f"{_RUN_OPTIONS} resume"),
    "run-reconciled": ("forecast all nodes and make them add up", _RUN_OPTIONS),
    "run-best-model": (
        "forecast each node by its best model",
        f"{_RUN_OPTIONS} rivals",
    ),
    "roll": (
        "add scans to a run and forecast on",
        f"input output cutoff {_MODEL_OPTIONS}",
    ),
    "fit-models": (
        "fit and store smoothing models",
        "input store freq season-length tasks",
    ),
    "advance-models": (
        "update stored models and forecast",
        "input store output horizon",
    ),
    "refresh-models": (
        "judge stored models and refit the stale",
        "input history store output",
    ),
    "model-ranges": (
        "forecast stored models with ranges",
        "input store output horizon coverage",
    ),
    "nowcast": (
        "complete each store's latest days of till scans",
        "input output as-of",
    ),
    "bucket": ("store a panel in buckets of series", "input output buckets"),
    "backtest-buckets": (
        "stages 3 to 5 on such a panel",
        f"input output lags {_MODEL_OPTIONS}",
    ),
    "publish": (
        "write daily forecasts as wide CSV files",
        "input series output horizon",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiercast", description="Hierarchical forecasting"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text)
        for option in options.split():
            subparser.add_argument(
                f"--{option.removeprefix('some-')}", **_OPTIONS[option]
            )
    return parser


if __name__ == "__main__":
    main()
