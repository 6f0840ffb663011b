"""The command line: one subcommand per job."""

import argparse
import importlib
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from sessionworth import jobs
from sessionworth.features.table import Lag, build_features
from sessionworth.incremental.tables import FeatureTable, SessionTable, UserTable
from sessionworth.learning.presets import PRESETS, Preset
from sessionworth.learning.stack import Stack
from sessionworth.schema import DEFAULT_FUNNEL, Funnel
from sessionworth.session import build_session
from sessionworth.sources.csv_exports import CsvExports
from sessionworth.sources.events import read_events
from sessionworth.streaming import jobs as streams
from sessionworth.streaming.arrivals import read_event_stream, run_available_now, start

_LOG_HELP = "Parquet or headered CSV files, or table:NAME"
_FILES_HELP = "a CSV file, folder or glob"
_STORED_TABLES = {
    table.kind: table for table in (SessionTable, UserTable, FeatureTable)
}
_STREAMS = (
    "events",
    "sessions",
    "users",
    "hourly-funnel",
    "latest-values",
    "predictions",
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Faults in the input give a one-line message and the exit status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sessionworth").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"sessionworth: {error}", file=sys.stderr)
        return 1
    return 0


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune and train on a labelled log, and write one value per session of another."""
    jobs.predict_sessions(
        spark,
        options.train,
        options.test,
        options.output,
        _preset(options),
        quarantine=options.quarantine,
        single_file=options.single_file,
        **_search_options(options),
    )


def _submit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Go from one batch of labelled and unlabelled CSV exports to a single submission file."""
    exports = CsvExports.at(spark, options.files)
    jobs.submit_from_exports(
        exports, options.output, _preset(options), **_search_options(options)
    )


def _tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Only search, keep the trials in OUTPUT/trials, and print each model's best setting."""
    train = options.train
    if options.files:
        train, _ = jobs.split_exports(
            CsvExports.at(spark, options.files), options.output
        )
    search = _search_options(options) | {"quarantine": options.quarantine}
    best = jobs.tune_models(spark, train, options.output, _preset(options), **search)
    report = {
        model: {
            "mse": it.mse,
            "setting": it.setting.as_dict(),
            "effective": it.setting.effective(),
        }
        for model, it in best.items()
    }
    print(json.dumps(report, indent=1))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune and train on a labelled log, and save the stack to OUTPUT/model."""
    search = _search_options(options) | {"quarantine": options.quarantine}
    jobs.train_stack(spark, options.train, options.output, _preset(options), **search)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one value per session of a log, from a saved stack."""
    handling = {"quarantine": options.quarantine, "single_file": options.single_file}
    jobs.score_sessions(
        spark, options.model, options.events, options.output, **handling
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a submission, and print and write its squared error against a labelled log."""
    errors = jobs.score_submission(
        spark, options.submission, options.events, options.train
    )
    errors.write.parquet(options.output)
    errors.show()


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the unfilled feature table of a log as Parquet."""
    beside = f"{options.output.rstrip('/')}-quarantine" if options.quarantine else None
    events = read_events(spark, options.events, quarantine=beside)
    build_features(events, options.lag, Funnel(*options.funnel)).write.parquet(
        options.output
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV exports into OUTPUT/events, and unreadable lines into OUTPUT/quarantine."""
    CsvExports.at(spark, options.files).ingest(options.output)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the stored table at OUTPUT from a log, or bring it up to date with late events."""
    table = _STORED_TABLES[options.table](
        spark, options.output, Funnel(*options.funnel)
    )
    if not (options.events or options.late):
        raise ValueError("merge needs --events, --late or both")
    if options.events:
        log = (options.events, options.output, options.quarantine)
        table.load(jobs.open_log(spark, *log, need_label=True))
    if options.late:
        table.apply(spark.read.parquet(options.late))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    funnel = Funnel(*options.funnel)
    if options.table != "predictions":
        job = {
            "events": streams.land_events,
            "sessions": partial(streams.track_sessions, funnel=funnel),
            "users": partial(streams.track_users, funnel=funnel),
            "hourly-funnel": partial(streams.track_hourly_funnel, funnel=funnel),
            "latest-values": streams.track_latest_values,
        }[options.table]
    elif options.model:
        job = partial(streams.track_predictions, stack=Stack.load(spark, options.model))
    else:
        raise ValueError("streaming predictions needs --model")
    query = job(read_event_stream(spark, options.inbox), options.output)
    if options.every:
        start(spark, query.trigger(processingTime=options.every)).awaitTermination()
    else:
        run_available_now(spark, query)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the result of a ready-made query over a data folder as Parquet."""
    module, _, function = options.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"sessionworth.plans.{module}"), function
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"sessionworth.plans has no query {options.name}") from None
    query(spark, options.data).write.parquet(options.output)


def _search_options(options: argparse.Namespace) -> dict:
    return {"funnel": Funnel(*options.funnel), "wave_size": options.wave_size}


def _preset(options: argparse.Namespace) -> Preset:
    given = {"trees": options.trees, "max_depth": options.max_depth}
    ranges = {name: tuple(bounds) for name, bounds in given.items() if bounds}
    preset = PRESETS[options.preset].limited(options.trials, options.folds, **ranges)
    if options.max_bins:
        preset = preset.fixing(max_bins=options.max_bins)
    lag = options.lag or preset.lag
    return replace(
        preset, lag=lag, stacking_folds=options.stacking_folds, seed=options.seed
    )


def _build_parser() -> argparse.ArgumentParser:
    funnel = argparse.ArgumentParser(add_help=False)
    funnel.add_argument(
        "--funnel",
        nargs=3,
        default=DEFAULT_FUNNEL,
        metavar=("VIEW", "CART", "BUY"),
        help="how the log spells these event types (default: view add_to_cart buy)",
    )

    quarantine = argparse.ArgumentParser(add_help=False)
    quarantine.add_argument(
        "--quarantine",
        action="store_true",
        help="set unreadable CSV lines aside, and go on",
    )
    single_file = argparse.ArgumentParser(add_help=False)
    single_file.add_argument(
        "--single-file",
        action="store_true",
        help="write one CSV file, through one task",
    )

    parser = argparse.ArgumentParser(
        prog="sessionworth", description="Session analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        about = {"help": run.__doc__, "description": run.__doc__}
        added = commands.add_parser(name, parents=parents, **about)
        added.add_argument("--output", required=True, help="the folder to write to")
        added.set_defaults(run=run)
        return added

    predict = command(
        _predict, _build_training_parser(), funnel, quarantine, single_file
    )
    predict.add_argument("--train", required=True, help=_LOG_HELP)
    predict.add_argument("--test", required=True, help=_LOG_HELP)

    submit = command(_submit, _build_training_parser(), funnel)
    submit.add_argument("--files", required=True, help=_FILES_HELP)

    tune = command(_tune, _build_training_parser(), funnel, quarantine)
    source = tune.add_mutually_exclusive_group(required=True)
    source.add_argument("--train", help=_LOG_HELP)
    source.add_argument(
        "--files", help=f"{_FILES_HELP}, of which the labelled files are used"
    )

    train = command(_train, _build_training_parser(), funnel, quarantine)
    train.add_argument("--train", required=True, help=_LOG_HELP)

    evaluate = command(_evaluate)
    evaluate.add_argument("--submission", required=True, help=_FILES_HELP)
    evaluate.add_argument(
        "--events", required=True, help=f"the labelled log: {_LOG_HELP}"
    )
    evaluate.add_argument(
        "--train", help="the training log, whose users count as known"
    )

    score = command(_score, quarantine, single_file)
    score.add_argument("--model", required=True, help="a saved stack")
    score.add_argument("--events", required=True, help=_LOG_HELP)

    features = command(_features, funnel, quarantine)
    features.add_argument("--events", required=True, help=_LOG_HELP)
    features.add_argument("--lag", type=Lag, choices=list(Lag), default=Lag.ID)

    command(_ingest).add_argument("--files", required=True, help=_FILES_HELP)

    merge = command(_merge, funnel, quarantine)
    merge.add_argument("table", choices=_STORED_TABLES)
    merge.add_argument("--events", help=f"the log to load first: {_LOG_HELP}")
    merge.add_argument(
        "--late", help="Parquet files of events with a delivered_at column"
    )

    stream = command(_stream, funnel)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream.add_argument("--model", help="a saved stack, for predictions")
    stream.add_argument(
        "--every", help="keep running, e.g. '1 minute' (default: catch up, stop)"
    )

    query = command(_query)
    query.add_argument(
        "name", help="module and function, such as reports.feature_drift"
    )
    query.add_argument(
        "--data", required=True, help="a folder of <table>.parquet files"
    )
    return parser


def _build_training_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    bounds = {"nargs": 2, "type": int, "metavar": ("LOW", "HIGH")}
    options.add_argument("--preset", choices=PRESETS, default="advanced")
    options.add_argument(
        "--lag", type=Lag, choices=list(Lag), help="which session is the previous"
    )
    options.add_argument(
        "--trials", type=int, help="per model (default: the preset's full budget)"
    )
    options.add_argument("--folds", type=int, help="of the search (default: 5)")
    options.add_argument("--stacking-folds", type=int, default=Preset.stacking_folds)
    options.add_argument("--trees", **bounds, help="the range of tree counts to search")
    options.add_argument("--max-depth", **bounds, help="the range of depths to search")
    options.add_argument(
        "--max-bins", type=int, help="thresholds tried per feature (default: 32)"
    )
    options.add_argument(
        "--wave-size", type=int, help="search adaptively, in waves of this size"
    )
    options.add_argument("--seed", type=int, default=Preset.seed)
    return options
