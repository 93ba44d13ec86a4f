"""Command-line interface with one subcommand per schedulable job."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bylines.plans import (
    catalog,
    deliveries,
    propagation,
    refresh,
    tables,
    update,
    validation,
)
from bylines.plans.run import Run
from bylines.plans.stored_run import FailedTestsError
from bylines.queries import (
    content,
    curation,
    identity,
    learning,
    loading,
    metrics,
    network,
    quality,
    reports,
    staging,
    star,
    streams,
)
from bylines.session import build_session
from bylines.sources.raw import SchemaError
from bylines.sources.store import MissingTableError, Warehouse
from bylines.streaming import jobs
from bylines.streaming.arrivals import read_file_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        staging,
        loading,
        identity,
        metrics,
        content,
        network,
        star,
        quality,
        curation,
        reports,
        learning,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = (
    "lookup-requests",
    "current-articles",
    "monthly-intake",
    "pair-totals",
    "research-areas",
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report. Return exit status 1 on a data error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bylines").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(dict(options.conf))
    try:
        report = options.command(spark, options)
    except (
        SchemaError,
        FailedTestsError,
        MissingTableError,
        refresh.ControlListError,
    ) as error:
        log.error("%s", error)
        return 1
    if report is not None:
        report.show(50, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bylines", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, reads_raw: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        if reads_raw:
            subparser.add_argument(
                "--data", required=True, help="the folder of the raw tables"
            )
        subparser.add_argument(
            "--output", required=True, help="the folder of the stored tables"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            type=_setting,
            metavar="NAME=VALUE",
            help="a Spark setting that overrides the library's own",
        )
        subparser.set_defaults(command=command, conf=[])
        return subparser

    add_command("validate", _validate)
    add_command("staging", _staging)
    star_parser = add_command("star", _star)
    star_parser.add_argument(
        "--reuse",
        action="store_true",
        help="read the earlier tables that are already stored",
    )
    refresh_parser = add_command("refresh", _refresh)
    refresh_mode = refresh_parser.add_mutually_exclusive_group()
    refresh_mode.add_argument(
        "--revision", default="", help="any text; a new one repeats a finished refresh"
    )
    refresh_mode.add_argument(
        "--archive",
        action="store_true",
        help="keep parsed records, and parse only new files",
    )
    for as_of_parser in (refresh_parser, star_parser, add_command("update", _update)):
        as_of_parser.add_argument(
            "--as-of",
            required=True,
            type=datetime.date.fromisoformat,
            metavar="YYYY-MM-DD",
        )
    add_command("switched", _switched).add_argument(
        "--control", required=True, help="a CSV file with the columns task and switch"
    )
    months_parser = add_command("months", _months)
    months_parser.add_argument("first", type=_month, metavar="YYYY-MM")
    months_parser.add_argument("last", type=_month, metavar="YYYY-MM", nargs="?")
    add_command("merge", _merge)
    add_command("deliver", _deliver).add_argument(
        "name", help="names the delivery in the change log"
    )
    add_command("harvest", _harvest)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--arrivals", required=True, help="the folder in which new files land"
    )
    stream_parser.add_argument(
        "--follow", action="store_true", help="keep running once caught up"
    )
    add_command("query", _query).add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME"
    )
    add_command("tables", _tables, reads_raw=False)
    add_command("sql", _sql, reads_raw=False).add_argument("statement")
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _month(text: str) -> datetime.date:
    return datetime.date.fromisoformat(f"{text}-01")


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate the raw JSON sources and quarantine bad records."""
    return validation.validate_raw_sources(spark, options.data, options.output)


def _staging(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the staging tables."""
    return refresh.build_staging_layer(spark, options.data, options.output)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume a full refresh of all tables up to the star schema."""
    if options.archive:
        return update.refresh_from_archive(
            spark, options.data, options.output, options.as_of
        )
    return refresh.full_refresh(
        spark, options.data, options.output, options.as_of, options.revision
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Harvest pending lookups, update an existing warehouse, and report the changes."""
    return update.update_warehouse(spark, options.data, options.output, options.as_of)


def _star(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild and test the dimension and fact tables."""
    return refresh.build_star_schema(
        spark,
        options.data,
        options.output,
        options.as_of,
        must_pass=True,
        reuse_stored=options.reuse,
    )


def _switched(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the refresh tasks enabled in a control list."""
    switches = dict(
        spark.read.csv(options.control, header=True).select("task", "switch").collect()
    )
    return refresh.run_switched_tasks(spark, options.data, options.output, switches)


def _months(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill the flattened archive for one index month or a range of months."""
    month_range = (options.first, options.last or options.first)
    return loading.backfill_index_months(
        spark, options.data, options.output, [month_range]
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the article records into the current records as a single delivery."""
    delivery = Run(spark, options.data).source("article_records")
    deliveries.merge_delivery(
        delivery, Warehouse(spark, options.output).table(deliveries.TABLE)
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Archive the article records as one delivery and incrementally update their staging tables."""
    run = Run(spark, options.data)
    warehouse = Warehouse(spark, options.output)
    article_staging = propagation.ArticleStaging(warehouse, run.keep(tables.members))
    article_staging.deliver(run.source("article_records"), options.name)
    changes = warehouse.table(propagation.CHANGE_LOG).read()
    return (
        changes.filter(changes.delivery == options.name).groupBy("change_kind").count()
    )


def _harvest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest the delivered registry responses for all pending DOIs and IDs."""
    run = Run(spark, options.data)
    warehouse = Warehouse(spark, options.output)
    return update.harvest_pending(run, warehouse)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived since its last run."""
    run = Run(spark, options.data)
    warehouse = Warehouse(spark, options.output)
    table_name = (
        "article_vectors" if options.job == "research-areas" else "article_records"
    )
    input_stream = read_file_stream(spark, options.arrivals, table_name)
    match options.job:
        case "lookup-requests":
            members = run.keep(tables.members)
            lookups = run.source("doi_lookups")
            job = jobs.lookup_requests(input_stream, members, lookups, warehouse)
        case "current-articles":
            job = jobs.current_articles(input_stream, warehouse)
        case "monthly-intake":
            job = jobs.monthly_intake(input_stream, warehouse)
        case "pair-totals":
            job = jobs.pair_totals(input_stream, run.keep(tables.members), warehouse)
        case _:
            job = jobs.research_areas(
                input_stream, run.source("exemplar_vectors"), warehouse
            )
    if options.follow:
        job.writer.start().awaitTermination()
    return job.catch_up()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query and write its result to the output directory."""
    query = QUERIES[options.name]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, options.data, options.output)
    table = Warehouse(spark, options.output).table(options.name)
    table.replace(query(spark, options.data))
    return table.read()


def _tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the stored tables."""
    return catalog.storage_overview(Warehouse(spark, options.output))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register every stored table as a view and run a Spark SQL statement."""
    catalog.create_views(Warehouse(spark, options.output))
    return spark.sql(options.statement)
