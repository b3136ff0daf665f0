"""Command-line interface.

``offline``, ``tune``, ``realtime`` and ``tail-logs`` connect to databases, brokers and log folders.
Every job in ``reelwise.plans`` is also exposed as a subcommand, with its parameters as options.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.als import AlsSetting
from reelwise.operators.tuning import Grid
from reelwise.plans import (
    catalog,
    evaluation,
    live,
    ratings,
    recommendations,
    similarity,
    training,
    tuning,
)
from reelwise.session import build_session
from reelwise.sources.database import DatabaseStore
from reelwise.sources.schemas import conform_to_schema
from reelwise.sources.store import FolderStore, Store
from reelwise.streaming.collectors import LogIngest
from reelwise.streaming.realtime import RealtimeRecommender
from reelwise.streaming.sources import Feed, Subscription, log_lines

JOB_MODULES = (
    ratings,
    catalog,
    tuning,
    training,
    recommendations,
    similarity,
    evaluation,
    live,
)
LOCATION_HELP = "a JDBC URL or a folder of Parquet tables"
BATCH_INTERVAL_SECONDS = 60.0


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and save or show its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"reelwise {options.command}"
    )
    result_df = options.action(spark, options)
    if options.result:
        result_df.write.parquet(options.result)
    elif options.show:
        result_df.show(options.show)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="reelwise", description="Movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, description: str) -> ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="otherwise, rows to print"
        )
        command.set_defaults(action=action)
        return command

    offline = add_command("offline", _run_offline, _run_offline.__doc__)
    _add_rating_source(offline)
    offline.add_argument("--destination", required=True, help=LOCATION_HELP)
    offline.add_argument(
        "--model-dir", help="also save the chosen model to this new folder"
    )
    offline.add_argument(
        "--skip-rated", action="store_true", help="recommend only unrated movies"
    )
    offline.add_argument(
        "--skip-self", action="store_true", help="no movie is its own neighbour"
    )
    _add_field_options(offline, tuning.OFFLINE_GRID)
    _add_field_options(offline, tuning.OutputNames())

    tune = add_command("tune", _run_tuner, _run_tuner.__doc__)
    _add_rating_source(tune)
    tune.add_argument(
        "--model-dir", required=True, help="a new folder for the best model"
    )
    _add_field_options(tune, tuning.TUNING_GRID)
    _add_field_options(tune, tuning.SWEEPS, prefix="sweep_")

    realtime = add_command("realtime", _run_realtime, _run_realtime.__doc__)
    _add_subscription(realtime, required=True)
    realtime.add_argument(
        "--tables", required=True, help=f"sim_movies, recommend: {LOCATION_HELP}"
    )
    realtime.add_argument(
        "--similarity-table", default="sim_movies", help="default: %(default)s"
    )
    _add_credentials(realtime)
    _add_stream_options(realtime)
    realtime.add_argument(
        "--final",
        action="store_true",
        help="after catching up, close the minute that is open",
    )

    tail_logs = add_command("tail-logs", _run_log_ingest, _run_log_ingest.__doc__)
    tail_logs.add_argument(
        "--logs", required=True, help="a folder with one subfolder per topic"
    )
    _add_stream_options(tail_logs)

    for module in JOB_MODULES:
        for job in (getattr(module, name) for name in module.__all__):
            command = add_command(
                job.__name__, partial(_run_job, job), inspect.getdoc(job)
            )
            _add_job_options(command, job)
    return parser


def _run_offline(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune a model on a rating table, and create the tables recommend and sim_movies."""
    return tuning.recommend_offline(
        _read_ratings(spark, options),
        _open_store(spark, options.destination, options.credentials),
        _read_field_options(options, Grid),
        options.seed,
        options.model_dir,
        skip_rated=options.skip_rated,
        skip_self=options.skip_self,
        names=_read_field_options(options, tuning.OutputNames),
    )


def _run_tuner(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report error and time of many settings on a rating table, and save the best model."""
    return tuning.tune(
        _read_ratings(spark, options),
        options.model_dir,
        _read_field_options(options, Grid, prefix="sweep_"),
        _read_field_options(options, Grid),
        options.seed,
    )


def _run_realtime(spark: SparkSession, options: Namespace) -> DataFrame:
    """Subscribe to rating messages and append recommendations to the table recommend."""
    subscription = _read_subscription(options)
    feed = Feed(
        subscription, options.interval, not options.final, options.source_options
    )
    store = _open_store(spark, options.tables, options.credentials)

    def load_similarities() -> DataFrame:
        df = store.read(options.similarity_table).withColumnRenamed("simId", "sim_id")
        return conform_to_schema(df, "sim_movies")

    job = RealtimeRecommender(
        FolderStore(spark, options.out_dir), load_similarities, store
    )
    return feed.run(job, feed.messages(spark))


def _run_log_ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Follow a folder of web server logs and store the ratings in them."""
    job = LogIngest(FolderStore(spark, options.out_dir))
    return job.run(
        log_lines(spark, options.logs, **options.source_options), options.interval
    )


def _run_job(job: Callable, spark: SparkSession, options: Namespace) -> DataFrame:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation in (AlsSetting, Grid):
            return _read_field_options(options, parameter.annotation)
        if parameter.annotation is Feed:
            trigger_args = options.interval, options.more_to_come
            return Feed(
                _read_subscription(options), *trigger_args, options.source_options
            )
        if parameter.name == "destination" and options.destination:
            return _open_store(spark, options.destination, options.credentials)
        return getattr(options, parameter.name)

    return job(
        spark,
        **{
            parameter.name: resolve_argument(parameter)
            for parameter in _job_parameters(job)
        },
    )


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_options(command: ArgumentParser, job: Callable) -> None:
    converters = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Mapping[str, str]: _read_properties,
    }
    for parameter in _job_parameters(job):
        if parameter.annotation in (AlsSetting, Grid):
            _add_field_options(command, parameter.default)
        elif parameter.annotation is Feed:
            _add_subscription(command, required=False)
            _add_source_options(command)
            command.add_argument(
                "--interval", type=float, help="run for good; seconds per batch"
            )
            command.add_argument(
                "--more-to-come", action="store_true", help="close nothing early"
            )
        elif parameter.name == "destination":
            command.add_argument("--destination", help=LOCATION_HELP)
            _add_credentials(command)
        elif parameter.default is parameter.empty:
            command.add_argument(_to_cli_flag(parameter.name), required=True)
        else:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            command.add_argument(
                _to_cli_flag(parameter.name),
                type=converters.get(arg_type, arg_type),
                default=parameter.default,
                help="default: %(default)s",
            )


def _add_field_options(
    command: ArgumentParser, defaults: tuple, prefix: str = ""
) -> None:
    for name, default in defaults._asdict().items():
        arg_type = (
            _make_list_parser(type(default[0]))
            if isinstance(default, tuple)
            else type(default)
        )
        command.add_argument(
            _to_cli_flag(prefix + name),
            type=arg_type,
            default=default,
            help="default: %(default)s",
        )


def _read_field_options(
    options: Namespace, config_cls: type, prefix: str = ""
) -> tuple:
    return config_cls(*[getattr(options, prefix + name) for name in config_cls._fields])


def _add_rating_source(command: ArgumentParser) -> None:
    command.add_argument("--source", required=True, help=LOCATION_HELP)
    command.add_argument("--table", default="ratings", help="default: %(default)s")
    command.add_argument(
        "--columns",
        nargs=3,
        default=["uid", "mid", "rating"],
        metavar=("USER", "MOVIE", "RATING"),
        help="default: %(default)s",
    )
    command.add_argument("--seed", type=int, default=0, help="default: %(default)s")
    _add_credentials(command)


def _read_ratings(spark: SparkSession, options: Namespace) -> DataFrame:
    df = _open_store(spark, options.source, options.credentials).read(options.table)
    return df.withColumnsRenamed(dict(zip(options.columns, ["uid", "mid", "rating"])))


def _add_credentials(command: ArgumentParser) -> None:
    command.add_argument(
        "--credentials",
        type=_read_properties,
        metavar="FILE",
        help="JDBC options as key=value lines, kept off the command line",
    )


def _add_subscription(command: ArgumentParser, required: bool) -> None:
    add_argument = partial(command.add_argument, required=required)
    add_argument("--source", help="kafka://host:port, or message files")
    add_argument("--group", help="the consumer group")
    add_argument("--topics", type=_make_list_parser(str), help="comma-separated")
    add_argument("--threads", type=int, default=0, help="readers per topic")


def _read_subscription(options: Namespace) -> Subscription | None:
    subscription_args = options.source, options.group, options.topics, options.threads
    return Subscription(*subscription_args) if any(subscription_args) else None


def _add_source_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--source-options",
        type=_read_properties,
        default={},
        metavar="FILE",
        help="options of the Spark source as key=value lines, such as maxOffsetsPerTrigger",
    )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--out-dir", required=True, help="the job's checkpoint and own tables"
    )
    _add_source_options(command)
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        type=float,
        default=BATCH_INTERVAL_SECONDS,
        help="seconds per batch",
    )
    trigger_group.add_argument(
        "--catch-up",
        dest="interval",
        action="store_const",
        help="stop once nothing is left",
    )


def _open_store(
    spark: SparkSession, location: str, credentials: Mapping[str, str] | None
) -> Store:
    if location.startswith("jdbc:"):
        return DatabaseStore(spark, location, credentials)
    return FolderStore(spark, location)


def _read_properties(path: str) -> dict[str, str]:
    lines = [line.strip() for line in Path(path).read_text().splitlines()]
    pairs = [line.split("=", 1) for line in lines if line and not line.startswith("#")]
    return {key.strip(): value.strip() for key, value in pairs}


def _make_list_parser(item_type: type) -> Callable[[str], list]:
    def comma_separated(text: str) -> list:
        return [item_type(item.strip()) for item in text.split(",")]

    return comma_separated


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
