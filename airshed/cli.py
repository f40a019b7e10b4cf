"""Weather and air-quality jobs on Apache Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import (
    dashboard,
    ingest,
    launcher,
    legacy,
    maintenance,
    quality,
    tracing,
    training,
)
from airshed.models.scoring import Model
from airshed.models.store import load_deployed_model, load_model, resolve_model_dir
from airshed.operators.envelopes import extract_observations, extract_points
from airshed.plans.catalog import named_queries
from airshed.schema import FOREST_NODES_SCHEMA, OBSERVATIONS_SCHEMA, RESPONSES_SCHEMA
from airshed.session import build_session
from airshed.sources.landing import read_landing_folder, stream_landing_folder
from airshed.sources.tables import create_empty_df, read_parquet
from airshed.streaming import alerts, scoring
from airshed.streaming.ingest import collect as collect_continuously
from airshed.streaming.legacy import monitor_folder

_OPTIONS = {
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "a query that `list` shows",
    },
    "view": {
        "choices": [*dashboard.VIEWS, *legacy.VIEWS],
        "help": "the part of a dashboard",
    },
    "--scored": {
        "required": True,
        "help": "scored history that `serve`, `live`, `monitor` or `score` has written",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--weather": {
        "required": True,
        "help": "Parquet log of the weather endpoint's responses",
    },
    "--air": {"required": True, "help": "Parquet log of the air endpoint's responses"},
    "--landing": {"required": True, "help": "folder of JSON envelopes"},
    "--history": {"required": True, "help": "Parquet table of observations"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--deployed": {
        "metavar": "NAME",
        "help": "read --model as a node table, and use its model of this name",
    },
    "--into": {"required": True, "help": "folder that the job writes to"},
    "--output": {
        "help": "write the result to this new Parquet table instead of showing its first rows"
    },
    "--station": {
        "type": int,
        "default": 0,
        "help": "station of envelopes that name none (default 0)",
    },
    "--legacy": {
        "action": "store_true",
        "help": "land numbered envelopes, failed polls included",
    },
    "--append": {
        "action": "store_true",
        "help": "append all rows, even those collected before",
    },
    "--drain": {
        "action": "store_true",
        "help": "work off the backlog and end, instead of running on",
    },
}


def land(
    spark: SparkSession, weather: str, air: str, landing: str, legacy_format: bool
) -> None:
    """Join the logged responses into envelopes and write them to the landing folder."""
    (legacy.land if legacy_format else ingest.land)(
        *_read_response_logs(spark, weather, air), landing
    )


def collect(
    spark: SparkSession, landing: str, history: str, station: int, append: bool
) -> None:
    """Append new rows from the landing folder to the history table."""
    if append:
        ingest.collect_folder(spark, landing, history, station)
    else:
        ingest.append_new_rows(
            extract_observations(
                read_landing_folder(spark, landing, station_id=station)
            ),
            history,
        )


def watch(
    spark: SparkSession, landing: str, history: str, station: int, drain: bool
) -> None:
    """Stream incoming files into a dedicated history table, ingesting each exactly once."""
    files = stream_landing_folder(spark, landing, station_id=station)
    collect_continuously(files, history, drain).awaitTermination()


def compact(spark: SparkSession, history: str, into: str) -> None:
    """Deduplicate a history table and rewrite it partitioned by date."""
    maintenance.compact_history(ingest.read_history(spark, history), into)


def scan(spark: SparkSession, landing: str, station: int) -> DataFrame:
    """Summarize each of a poller's JSON files, including malformed ones."""
    return ingest.scan(
        read_landing_folder(spark, landing, station_id=station, whole_files=True)
    )


def quarantine(spark: SparkSession, landing: str, into: str, station: int) -> DataFrame:
    """Copy a poller's invalid files to a quarantine table and count them by reason."""
    files = read_landing_folder(
        spark, landing, glob="*", station_id=station, whole_files=True
    )
    return quality.quarantine_files(files, into).groupBy("reason").count()


def train(spark: SparkSession, history: str, model: str) -> None:
    """Train the random forest on a history table, replace the saved model, and print its MLlib model path."""
    if training.train_on_history(spark, history, model) is None:
        raise SystemExit(f"{history} has no rows to train on")
    print(resolve_model_dir(spark, model))


def serve(
    spark: SparkSession,
    landing: str,
    model: str,
    deployed: str | None,
    into: str,
    station: int,
    drain: bool,
) -> None:
    """Score files as they arrive and append the results to a table."""
    files = stream_landing_folder(spark, landing, station_id=station)
    if deployed:
        scoring.score_arrivals(
            files, _load(spark, model, deployed), deployed, into, drain
        ).awaitTermination()
    else:
        scoring.serve_saved_model(files, model, into, drain).awaitTermination()


def snapshot(
    spark: SparkSession, landing: str, model: str, deployed: str | None, station: int
) -> DataFrame:
    """Show each station's dashboard cards, scored on demand from the landed files."""
    points = extract_points(read_landing_folder(spark, landing, station_id=station))
    return dashboard.snapshot(points, _load(spark, model, deployed))


def show(spark: SparkSession, view: str, scored: str) -> DataFrame:
    """Show cards, recent rows or chart series from a scored history table, using its stored predictions."""
    if view in legacy.VIEWS:
        return legacy.VIEWS[view](read_parquet(spark, scored, legacy.LEGACY_HISTORY))
    return dashboard.VIEWS[view](scoring.read_scored_history(spark, scored))


def alert(
    spark: SparkSession, landing: str, into: str, station: int, drain: bool
) -> None:
    """Raise and clear air-quality alerts as files arrive."""
    alerts.track_alerts(
        stream_landing_folder(spark, landing, station_id=station), into, drain
    ).awaitTermination()


def run(spark: SparkSession, weather: str, air: str, into: str) -> DataFrame:
    """Run the batch pipeline: land, ingest, train and predict."""
    return launcher.run_pipeline(*_read_response_logs(spark, weather, air), into)


def live(spark: SparkSession, landing: str, into: str, station: int) -> None:
    """Run ingestion, hourly retraining and scoring concurrently until any of them fails or is stopped."""
    files = stream_landing_folder(spark, landing, station_id=station)
    scoring.retrain_and_serve(files, create_empty_df(spark, OBSERVATIONS_SCHEMA), into)
    spark.streams.awaitAnyTermination()


def monitor(
    spark: SparkSession, landing: str, into: str, station: int, drain: bool
) -> None:
    """Fit a small random forest on the legacy poller's first files, then score its files as they arrive."""
    monitor_folder(spark, landing, into, station, drain).awaitTermination()


def score(
    spark: SparkSession,
    landing: str,
    model: str,
    deployed: str | None,
    into: str,
    station: int,
) -> None:
    """Score the legacy poller's files with an existing model and add the results to a scored history table."""
    legacy.score_folder(spark, landing, _load(spark, model, deployed), into, station)


def trace(spark: SparkSession, weather: str, air: str, into: str) -> DataFrame:
    """Run landing, ingestion, quarantine and alerting, and show the outcome of each poll."""
    return tracing.trace_poll_lineage(*_read_response_logs(spark, weather, air), into)


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query on a folder of tables."""
    return named_queries()[name](spark, data)


# Maps each command to its CLI options, in parameter order.
_COMMANDS: dict[Callable[..., DataFrame | None], tuple[str, ...]] = {
    land: ("--weather", "--air", "--landing", "--legacy"),
    collect: ("--landing", "--history", "--station", "--append"),
    watch: ("--landing", "--history", "--station", "--drain"),
    compact: ("--history", "--into"),
    scan: ("--landing", "--station"),
    quarantine: ("--landing", "--into", "--station"),
    train: ("--history", "--model"),
    serve: ("--landing", "--model", "--deployed", "--into", "--station", "--drain"),
    snapshot: ("--landing", "--model", "--deployed", "--station"),
    show: ("view", "--scored"),
    alert: ("--landing", "--into", "--station", "--drain"),
    run: ("--weather", "--air", "--into"),
    live: ("--landing", "--into", "--station"),
    monitor: ("--landing", "--into", "--station", "--drain"),
    score: ("--landing", "--model", "--deployed", "--into", "--station"),
    trace: ("--weather", "--air", "--into"),
    query: ("name", "--data"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in named_queries().items():
            print(f"{name:33}{inspect.getdoc(query_fn)}")
        return
    spark = build_session(args.master, dict(args.conf))
    result = args.command(
        spark,
        *(getattr(args, option.lstrip("-")) for option in _COMMANDS[args.command]),
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        returns_dataframe = inspect.signature(command).return_annotation is DataFrame
        for option in (*options, "--output") if returns_dataframe else options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--master", help="where Spark runs, such as local[8] or yarn"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _read_response_logs(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return [spark.read.schema(RESPONSES_SCHEMA).parquet(path) for path in paths]


def _load(spark: SparkSession, path: str, deployed: str | None) -> Model | None:
    if deployed:
        return load_deployed_model(
            spark.read.schema(FOREST_NODES_SCHEMA).parquet(path), deployed
        )
    return load_model(spark, path)
