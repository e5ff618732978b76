"""Load, update and analyse the person records of a dataset folder."""

import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.enrich.lookups import look_up_names, create_throttled_lookup
from rollbook.plans.publish import loader
from rollbook.plans.publish.export import export_people
from rollbook.plans.publish.failures import describe_failure
from rollbook.plans.publish.updates import merge_by_email, refresh_predictions
from rollbook.plans.reports.analyst_sql import run_sql_file
from rollbook.plans.reports.standard import build_reports, deliver_reports
from rollbook.queries import discover_queries
from rollbook.session import build_session
from rollbook.sources.database import DatabaseTable
from rollbook.sources.datasets import read_table, open_stored_table
from rollbook.sources.delivery import Delivery
from rollbook.sources.journal import Journal
from rollbook.sources.name_service import MissingKeyError, SavedReplies
from rollbook.sources.person_service import LivePersonService, RetryingPageSource
from rollbook.sources.records import flatten_feed
from rollbook.sources.replies import get_latest_predictions
from rollbook.sources.scratch import own_scratch
from rollbook.sources.web import Caller, http_get
from rollbook.streaming.loading import LatestPeople, LookupQueue, PageLoad
from rollbook.streaming.reports import BirthMonthLeaders, DailyAccuracy
from rollbook.streaming.service_watch import ReplyMatches, ThrottlingEpisodes

logger = logging.getLogger(__name__)

API_KEY_ENV_VAR = "ROLLBOOK_NAME_SERVICE_KEY"
DATABASE_ENV_VARS = {
    "user": "ROLLBOOK_DATABASE_USER",
    "password": "ROLLBOOK_DATABASE_PASSWORD",
}

STREAM_JOBS = {
    "page-load": PageLoad,
    "lookup-queue": LookupQueue,
    "latest-people": LatestPeople,
    "daily-accuracy": DailyAccuracy,
    "birth-months": BirthMonthLeaders,
    "reply-matches": ReplyMatches,
    "throttling-episodes": ThrottlingEpisodes,
}

_PREVIEW_ROWS = 50


class CommandFailed(Exception):
    """A command could not do its work, for a reason that needs no stack trace."""


def load(spark: SparkSession, options: Namespace) -> None:
    """Fetch a batch from the live services and replace the stored table with it."""
    names = _create_live_name_lookup(spark, options)
    names.check_key()
    run = _start_run(spark, options)
    service = LivePersonService(
        options.person_url, Caller(options.transport, options.workers)
    )
    attempts = Journal(
        spark, f"{options.data_dir}/attempts/run-{options.run_id}", "api_pages"
    )
    pages = RetryingPageSource(
        service, Journal(spark, options.data_dir, "api_pages"), attempts
    )

    result = loader.load(run, pages, names, open_stored_table(spark, options.data_dir))
    result.audit.show()
    if (outcome := result.audit.first().outcome) not in (loader.SAVED, loader.EMPTY):
        summary = f"run ended with {outcome} and the stored table is unchanged; resume with --run-id {options.run_id}"
        raise CommandFailed(
            "\n  ".join([summary, *describe_failure(result, names.journal.read())])
        )
    _run_post_load_steps(spark, options)


def replay(spark: SparkSession, options: Namespace) -> None:
    """Publish the latest good run from the saved responses, without calling any service."""
    result = loader.load(
        *loader.get_recorded_inputs(spark, options.data_dir),
        open_stored_table(spark, options.data_dir),
    )
    result.audit.orderBy(F.desc("run_id")).show(_PREVIEW_ROWS)
    _run_post_load_steps(spark, options)


def lookup(spark: SparkSession, options: Namespace) -> None:
    """Ask the live name service about the unanswered names of the record feed."""
    records = flatten_feed(read_table(spark, options.data_dir, "raw_records"))
    if (
        unanswered := look_up_names(records, _create_live_name_lookup(spark, options))
        .filter(F.col("outcome") != "ok")
        .count()
    ):
        raise CommandFailed(
            f"{unanswered} name pairs are still unanswered; run again to go on"
        )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Update the stored predictions from the saved replies."""
    answers = get_latest_predictions(read_table(spark, options.data_dir, "name_calls"))
    refresh_predictions(open_stored_table(spark, options.data_dir), answers)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the record feed into the stored table by email."""
    answers = get_latest_predictions(read_table(spark, options.data_dir, "name_calls"))
    merge_by_email(
        open_stored_table(spark, options.data_dir),
        read_table(spark, options.data_dir, "raw_records"),
        answers,
    )


def reports(spark: SparkSession, options: Namespace) -> None:
    """Produce the five standard reports."""
    _output_results(
        spark,
        build_reports(read_table(spark, options.data_dir, "people")),
        options.output,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run the statements of a SQL file against the stored table."""
    people = read_table(spark, options.data_dir, "people")
    _output_results(
        spark, run_sql_file(people, options.file, options.view), options.output
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query."""
    _output_results(
        spark,
        {options.name: discover_queries()[options.name](spark, options.data_dir)},
        options.output,
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Replace a table of a relational database with the stored table."""
    login = {
        name: os.environ[variable]
        for name, variable in DATABASE_ENV_VARS.items()
        if variable in os.environ
    }
    target = DatabaseTable(spark, options.url, options.table, login)
    export_people(read_table(spark, options.data_dir, "people"), target)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the files that arrive in the dataset folder."""
    STREAM_JOBS[options.job].follow(
        spark, options.data_dir, options.location, options.every
    )


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="rollbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.add_argument("data_dir", help="the dataset folder")
        options.set_defaults(run=run, transport=http_get)
        if run in (load, lookup):
            options.add_argument(
                "--name-url",
                required=True,
                help=f"the name service; its key is ${API_KEY_ENV_VAR}",
            )
            options.add_argument(
                "--calls-per-second",
                type=float,
                help="limit for the name service, over all workers",
            )
            options.add_argument(
                "--workers",
                type=int,
                default=Caller.workers,
                help="tasks that call at once",
            )
        if run in (load, replay):
            options.add_argument(
                "--reports",
                metavar="FOLDER",
                help="then deliver the standard reports here",
            )
            options.add_argument(
                "--catalog-name",
                metavar="TABLE",
                help="then point this catalog table at the rows",
            )
        if run in (reports, sql, query):
            options.add_argument(
                "--output",
                metavar="FOLDER",
                help="publish all rows here instead of showing some",
            )
        return options

    options = command(load)
    options.add_argument("--person-url", required=True, help="the person service")
    options.add_argument("--count", type=int, help="records to fetch; 300 by default")
    options.add_argument(
        "--run-id",
        type=int,
        default=int(time.time()),
        help="give an earlier id to resume that run",
    )
    for plain in (replay, lookup, refresh, merge, reports):
        command(plain)
    options = command(sql)
    options.add_argument("file", help="the SQL file")
    options.add_argument(
        "--view", default="people", help="the name under which the file reads the table"
    )
    command(query).add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options = command(export)
    options.add_argument(
        "url",
        help="a JDBC URL; the login is $" + " and $".join(DATABASE_ENV_VARS.values()),
    )
    options.add_argument("table", help="the table to replace")
    options = command(stream)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "location", help="the folder for the job's tables and checkpoint"
    )
    options.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at an interval such as '1 minute'",
    )
    return parser


def run_command(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command and give its exit status."""
    try:
        options.run(spark, options)
    except (CommandFailed, MissingKeyError) as failure:
        logger.error("%s", failure)
        return 1
    return 0


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session() as spark, own_scratch(spark):
        return run_command(spark, options)


def _create_live_name_lookup(spark: SparkSession, options: Namespace) -> SavedReplies:
    caller = Caller(options.transport, options.workers, options.calls_per_second)
    journal = Journal(spark, options.data_dir, "name_calls")
    return create_throttled_lookup(
        options.name_url, os.environ.get(API_KEY_ENV_VAR), caller, journal
    )


def _start_run(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.count is not None and options.count < 0:
        raise CommandFailed("the number of records cannot be negative")
    return loader.record_run(
        Journal(spark, options.data_dir, "load_runs"), options.run_id, options.count
    )


def _run_post_load_steps(spark: SparkSession, options: Namespace) -> None:
    table = open_stored_table(spark, options.data_dir)
    if options.catalog_name:
        table.register(options.catalog_name)
    if options.reports:
        deliver_reports(table.read(), options.reports)


def _output_results(
    spark: SparkSession, results: Mapping[str, DataFrame], output: str | None
) -> None:
    if output:
        for name, folder in Delivery(spark, output).publish(results).folders().items():
            print(f"{name}: {folder}")
        return
    for name, rows in results.items():
        print(name)
        rows.show(_PREVIEW_ROWS, truncate=False)
