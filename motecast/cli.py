"""Command-line interface: one subcommand per plan, three for import and export, and two for maintenance."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.forecasting.linear import LINEAR
from motecast.forecasting.network_training import NetworkSettings
from motecast.forecasting.recurrent import RecurrentModels
from motecast.jobs.ingest import get_feed_file_status
from motecast.jobs.migrate import StationFileNames, import_dumps, import_station_files
from motecast.jobs.site import Site
from motecast.jobs.store import Store
from motecast.plans.catalog import PLANS, Plan
from motecast.session import build_session
from motecast.sources.files import read_devices, read_dump_lines
from motecast.sources.tables import read_table, get_table_path


def _parse_network_settings(text: str) -> NetworkSettings:
    return NetworkSettings(**json.loads(text))


# argparse settings for each keyword-only plan parameter.
_OPTIONS = {
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO date or time, UTC unless it has an offset; default now",
    },
    "output": {
        "help": "folder that keeps the job's tables from run to run",
        "required": True,
    },
    "destinations": {
        "nargs": "+",
        "help": "folders to publish to; default two under the output folder",
    },
    "feed": {
        "help": "folder in which the raw items' Parquet files arrive; default raw_readings in the data folder"
    },
    "ingested": {
        "action": "store_true",
        "help": "leave the feed alone, and use the items loaded so far",
    },
    "delivery": {
        "help": "Parquet file or folder of further rows, added once; default: the input table"
    },
    "after_batch": {
        "type": int,
        "help": "only the events after this batch, the last one already seen",
    },
    "device_id": {"help": "only this device"},
    "start_day": {
        "type": date.fromisoformat,
        "help": "only readings from this UTC day on",
    },
    "network": {
        "type": _parse_network_settings,
        "help": 'recurrent networks as JSON, such as {} or {"units": [64, 32]}',
    },
    "use_archive": {
        "action": "store_true",
        "help": "forecast devices without stored days from their archived files",
    },
    "station_folder": {
        "help": "folder for each station's latest files and the dashboard, at fixed addresses"
    },
    "seed": {"type": int, "help": "seed of all random draws"},
    "trend_noise": {
        "action": "store_true",
        "help": "vary trend forecasts by five percent of their level",
    },
    "force_retrain": {
        "action": "store_true",
        "help": "treat every device as due for training",
    },
}


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_keyword_only_params(plan: Plan) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(plan).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_result_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )


def _save_or_show(
    result_df: DataFrame, arguments: argparse.Namespace, width: int = 60
) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=width)


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    plan = PLANS[arguments.command]
    result_df = plan(
        spark,
        arguments.data,
        **{
            param.name: getattr(arguments, param.name)
            for param in _get_keyword_only_params(plan)
        },
    )
    _save_or_show(result_df, arguments)


def _import_station_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    file_names = StationFileNames(
        **{
            field.name: getattr(arguments, field.name)
            for field in fields(StationFileNames)
        }
    )
    import_station_files(
        read_devices(spark, arguments.devices),
        arguments.source,
        arguments.data,
        file_names,
    )


def _import_dumps(spark: SparkSession, arguments: argparse.Namespace) -> None:
    import_dumps(read_dump_lines(spark, arguments.source), arguments.data)


def _export_station_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    site = Site(Store(spark, arguments.output or arguments.data), arguments.target)
    site.refresh(
        read_table(spark, arguments.data, "devices"),
        datetime.now(UTC),
        with_history=True,
    )


def _compact_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Store(spark, arguments.output or arguments.data).compact(
        [LINEAR, RecurrentModels(NetworkSettings())]
    )


def _list_feed_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feed_path = arguments.feed or get_table_path(arguments.data, "raw_readings")
    files_df = get_feed_file_status(
        feed_path, Store(spark, arguments.output or arguments.data)
    )
    _save_or_show(files_df.orderBy(files_df.modified_at.desc()), arguments, width=0)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="motecast", description="Analytics for a fleet of air sensors."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(name: str, summary: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, plan in PLANS.items():
        subparser = add_command(name, inspect.getdoc(plan).splitlines()[0], _run_plan)
        for param in _get_keyword_only_params(plan):
            default = datetime.now(UTC) if param.name == "run_time" else param.default
            subparser.add_argument(
                _to_cli_flag(param.name), default=default, **_OPTIONS[param.name]
            )
        _add_result_options(subparser)

    subparser = add_command(
        "import_station_files",
        "Create input tables from station files.",
        _import_station_files,
    )
    subparser.add_argument(
        "--source", required=True, help="folder of the stations' files"
    )
    subparser.add_argument(
        "--devices",
        required=True,
        help="CSV file of device_id, station_name and csv_file",
    )
    for field in fields(StationFileNames):
        subparser.add_argument(
            _to_cli_flag(field.name),
            default=field.default,
            help="file name, with %%s for the device",
        )

    subparser = add_command(
        "import_dumps", "Create input tables from typed-JSON dump files.", _import_dumps
    )
    subparser.add_argument(
        "--source", required=True, help="file, folder or pattern of the dumps"
    )

    subparser = add_command(
        "export_station_files", "Write each station's own files.", _export_station_files
    )
    subparser.add_argument(
        "--output", help="folder that the jobs wrote to; default the data folder"
    )
    subparser.add_argument(
        "--target", required=True, help="folder for the stations' files"
    )

    subparser = add_command(
        "compact_tables",
        "Merge the commits that runs have added to the tables.",
        _compact_tables,
    )
    subparser.add_argument(
        "--output", help="folder that the jobs wrote to; default the data folder"
    )

    subparser = add_command(
        "feed_files",
        "List the feed's files: waiting, loaded, expired or changed.",
        _list_feed_files,
    )
    subparser.add_argument(
        "--output", help="folder that the jobs wrote to; default the data folder"
    )
    subparser.add_argument("--feed", **_OPTIONS["feed"])
    _add_result_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand, reusing the active Spark session if there is one."""
    arguments = build_parser().parse_args(argv)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
