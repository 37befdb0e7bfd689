"""The command line: ``python -m tallyhouse --help``."""

import argparse
import dataclasses
import inspect
import json
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import program
from tallyhouse.functions.parsing import checked_cast
from tallyhouse.operators import privacy
from tallyhouse.operators.checks import build_standard_checks
from tallyhouse.plans.erasure import ErasureIncomplete, erase_personal_data
from tallyhouse.plans.gate import run_gate
from tallyhouse.plans.release import release_landed_files
from tallyhouse.plans.run import RunFailed, run_warehouse
from tallyhouse.plans.star_schema import StarSchema
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries import catalog
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import read_csv, read_landing_files, write_csv
from tallyhouse.sources.schemas import BIGINT
from tallyhouse.sources.tables import read_tables, store, table_path
from tallyhouse.streaming.base import read_table_stream
from tallyhouse.streaming.ingest import EventDedup, LandingIngest
from tallyhouse.streaming.ledger import RewardLedger
from tallyhouse.streaming.metrics import DailyActivity, ReferralVelocity

# The commands use no metastore, which leaves SQL free to call the raw tables ``raw.purchases`` and so on.
CATALOG_SETTINGS = {
    "spark.sql.catalogImplementation": "in-memory",
    "spark.sql.globalTempDatabase": "raw",
}

# Each streaming job, and the input table whose rows it consumes.
STREAMS = {
    "landing_ingest": (LandingIngest, "landing_lines"),
    "event_dedup": (EventDedup, "app_events"),
    "daily_activity": (DailyActivity, "app_events"),
    "reward_ledger": (RewardLedger, "app_events"),
    "referral_velocity": (ReferralVelocity, "referrals"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 0 on success, 1 if a run, a gate or an erasure failed, and 2 for a wrong request."""
    arguments = _build_parser().parse_args(argv)
    try:
        return (
            arguments.command(
                spark or build_session(arguments.master, CATALOG_SETTINGS), arguments
            )
            or 0
        )
    except (RunFailed, ErasureIncomplete) as failure:
        print(failure, file=sys.stderr)
        return 1
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        LookupError,
        ValueError,
    ) as error:
        print(f"tallyhouse: error: {error}", file=sys.stderr)
        return 2


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load CSV exports, check them, build the marts and publish the snapshot on success."""
    manifest = run_warehouse(
        spark,
        arguments.source_dir,
        arguments.warehouse,
        arguments.run_id,
        checks=build_standard_checks(*arguments.window),
        multiline=not arguments.single_line,
    )
    print(f"run {manifest['run_id']} is published")


def _land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Take in newly landed files, update the current snapshot's marts, and publish the result on success."""
    checks = build_standard_checks(*arguments.window)
    release_landed_files(
        spark,
        arguments.landing_dir,
        arguments.warehouse,
        arguments.run_id,
        checks=checks,
    )
    print(f"run {arguments.run_id} is published")


def _gate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the data checks on a data folder, and fail if any does."""
    star = StarSchema(spark, _resolve_data_dir(spark, arguments))
    report = run_gate(
        spark,
        star,
        arguments.results_dir,
        arguments.run_id,
        build_standard_checks(*arguments.window),
    )
    _output_result(report.results, arguments)
    return 0 if report.passed else 1


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Answer a read-only SQL query on the current snapshot."""
    warehouse = Warehouse(spark, arguments.warehouse)
    _output_result(
        warehouse.sql(arguments.statement, dict(arguments.bind), arguments.default_run),
        arguments,
    )


def _runs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List a warehouse's runs and their steps."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.collect_into:
        warehouse.collect_records(arguments.collect_into)
    report = (
        warehouse.row_count_report() if arguments.row_counts else warehouse.run_report()
    )
    _output_result(report.orderBy(F.desc("run_id"), report.columns[1]), arguments)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder, or on a warehouse's current snapshot."""
    options = {
        name: getattr(arguments, name)
        for name in _get_query_parameters(arguments.function)
    }
    _output_result(
        arguments.function(spark, _resolve_data_dir(spark, arguments), **options),
        arguments,
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep a table current from a folder in which files arrive: CSV for landing_ingest, else Parquet."""
    job, table = STREAMS[arguments.job]
    if job is LandingIngest:
        stream = read_landing_files(spark, arguments.source_dir, "events", stream=True)
    else:
        stream = read_table_stream(spark, arguments.source_dir, table)
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job(spark, arguments.folder).start(stream, **trigger).awaitTermination()


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Erase the people who asked for it, and anonymize lapsed users, in all tables under some folders."""
    data_dir = _resolve_data_dir(spark, arguments)
    users, referrals = read_tables(spark, data_dir, "app_users", "referrals")
    requests = lapsed = None
    if arguments.requests:
        user_id = checked_cast("user_id", BIGINT).alias("user_id")
        requests = read_csv(spark, arguments.requests).select(user_id, "email")
    if arguments.inactive_since:
        activity = read_tables(spark, data_dir, "purchases", "app_events")
        lapsed = privacy.find_inactive_users(
            users, referrals, *activity, inactive_since=arguments.inactive_since
        )
    subjects = privacy.find_subjects(users, referrals, requests, lapsed)
    identifying = [table_path(data_dir, name) for name in ("referrals", "app_users")]
    _output_result(
        erase_personal_data(
            spark, arguments.folders, subjects, identifying, arguments.landing
        ),
        arguments,
    )


def _resolve_data_dir(spark: SparkSession, arguments: argparse.Namespace) -> str:
    """The folder that was named, or its current snapshot if it is a warehouse."""
    warehouse = Warehouse(spark, arguments.data_dir)
    return (
        warehouse.current().raw_dir if warehouse.current_run() else arguments.data_dir
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if not arguments.save:
        result.show(arguments.show, truncate=False)
    elif arguments.save.endswith(".csv"):
        write_csv(result, arguments.save)
    else:
        store(result, arguments.save)


def _get_query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    """A query's parameters after the session and the data folder."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _get_option_converter(annotation: type) -> Callable[[str], object]:
    """How to read an option: times in ISO form, and a dataclass as a JSON object of its fields."""
    kind = next(iter(typing.get_args(annotation)), annotation)
    if dataclasses.is_dataclass(kind):

        def json_object(text: str) -> object:
            return kind(**json.loads(text))

        return json_object
    return kind.fromisoformat if kind in (date, datetime) else kind


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Referral, rewards and fundraising analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to print"
    )
    output.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result: CSV for *.csv, else Parquet",
    )
    window = argparse.ArgumentParser(add_help=False)
    window.add_argument(
        "--window",
        nargs=2,
        type=datetime.fromisoformat,
        default=(program.WINDOW_START, program.WINDOW_END),
        metavar=("START", "END"),
        help="the period in which almost all events must lie",
    )

    def command(
        handler: Callable, *positionals: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        text = handler.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run = command(_run, "source_dir", "warehouse", parents=[window])
    run.add_argument(
        "--run-id",
        help="repeat an id to resume that run; by default the current UTC time",
    )
    run.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, which spares two scans",
    )

    command(_land, "landing_dir", "warehouse", "run_id", parents=[window])

    command(_gate, "data_dir", "results_dir", "run_id", parents=[window, output])

    sql = command(_sql, "warehouse", "statement", parents=[output])
    sql.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="set :NAME",
    )
    sql.add_argument("--default-run", help="the run to read while none is published")

    runs = command(_runs, "warehouse", parents=[output])
    runs.add_argument(
        "--row-counts",
        action="store_true",
        help="list how each table's size changed instead",
    )
    runs.add_argument(
        "--collect-into",
        metavar="DATA_DIR",
        help="also store run_artifacts and run_logs there",
    )

    queries = command(_query).add_subparsers(required=True, metavar="name")
    for name, function in sorted(catalog().items()):
        text = inspect.getdoc(function)
        query = queries.add_parser(
            name, help=text.splitlines()[0], description=text, parents=[output]
        )
        query.set_defaults(function=function)
        query.add_argument("data_dir")
        for option in _get_query_parameters(function).values():
            flag = f"--{option.name.replace('_', '-')}"
            query.add_argument(
                flag,
                type=_get_option_converter(option.annotation),
                default=option.default,
                help="%(default)s",
            )

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("source_dir")
    stream.add_argument("folder", help="holds the job's tables and checkpoint")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '5 minutes'; else catch up and stop",
    )

    erase = command(_erase, "data_dir", parents=[output])
    erase.add_argument("folders", nargs="+")
    erase.add_argument(
        "--landing",
        nargs="+",
        default=[],
        metavar="DIR",
        help="folders of landed CSV files",
    )
    erase.add_argument(
        "--requests", metavar="CSV", help="a file with the columns user_id and email"
    )
    erase.add_argument(
        "--inactive-since",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the end of retention",
    )
    return parser
