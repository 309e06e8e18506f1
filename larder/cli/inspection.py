"""Read-only commands for inspecting data."""

import inspect

from pyspark.sql import functions as F

from larder.cli.commands import (
    LAKE_OPTIONS,
    OUT_OPTION,
    TABLE_OPTIONS,
    CommandRegistry,
    Invocation,
    Option,
)
from larder.functions.dates import utc_now
from larder.operators.profile import describe_tables
from larder.queries import find_queries
from larder.sources.listing import list_files
from larder.warehouse.history import get_recent_attempts
from larder.warehouse.load import load_log
from larder.warehouse.models import publish_models
from larder.warehouse.settings import SOURCE_SCHEMAS

commands = CommandRegistry()


@commands.add()
def queries(_: Invocation) -> None:
    """List the available queries."""
    for name, query_fn in find_queries().items():
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")


@commands.add(
    Option("name", choices=find_queries(), metavar="NAME"),
    Option("--data", required=True, help="the folder to read"),
    OUT_OPTION,
)
def query(run: Invocation) -> None:
    """Run a query on an extract directory or a lakehouse home directory."""
    run.deliver(find_queries()[run.options.name](run.spark, run.options.data))


@commands.add(
    Option("statement"),
    Option(
        "--warehouse",
        action="store_true",
        help="offer the warehouse's tables and views too",
    ),
    *LAKE_OPTIONS,
    OUT_OPTION,
)
def sql(run: Invocation) -> None:
    """Run Spark SQL on the stored tables, which have names like prod_retail_silver.orders."""
    run.lake.publish()
    if run.options.warehouse:
        publish_models(run.warehouse)
    run.deliver(run.spark.sql(run.options.statement))


@commands.add(*LAKE_OPTIONS)
def tables(run: Invocation) -> None:
    """List the lakehouse tables with their latest version."""
    for table in run.lake.tables():
        latest = table.snapshot()
        print(
            f"{table.name:44}{latest.version:8}  {latest.published_at}  {latest.operation}"
        )


@commands.add(*TABLE_OPTIONS, OUT_OPTION)
def describe(run: Invocation) -> None:
    """Show a table's columns with their data types and null statistics."""
    run.deliver(describe_tables({run.table.name: run.table.read()}))


@commands.add(
    *TABLE_OPTIONS,
    Option("--last", type=int, default=20, help="the number of versions"),
)
def history(run: Invocation) -> None:
    """List a table's latest versions."""
    for snapshot in run.table.history(run.options.last):
        print(f"{snapshot.version:8}  {snapshot.published_at}  {snapshot.operation}")


@commands.add(
    *TABLE_OPTIONS,
    Option("--since", type=int, required=True, help="the version to compare with"),
    Option("--keys", nargs="+", default=(), help="the columns that identify a row"),
    OUT_OPTION,
)
def changes(run: Invocation) -> None:
    """Show the rows that have changed since a given table version."""
    run.deliver(run.table.changes(run.options.since, run.options.keys))


@commands.add(
    *LAKE_OPTIONS,
    Option("--keep", type=int, required=True, help="versions to keep readable"),
)
def unused(run: Invocation) -> None:
    """List data directories referenced only by older versions. Nothing is deleted."""
    for table in run.lake.tables():
        for path in table.unused_paths(run.options.keep):
            print(path)


@commands.add(Option("folder"), OUT_OPTION)
def files(run: Invocation) -> None:
    """List the files under a landing or stage directory, with size and checksum."""
    run.deliver(list_files(run.spark, run.options.folder))


@commands.add(
    Option("name", choices=SOURCE_SCHEMAS),
    Option("--hours", type=int, default=6),
    OUT_OPTION,
)
def loads(run: Invocation) -> None:
    """Show recent file load attempts for a warehouse table."""
    name = run.options.name
    now = F.lit(utc_now()).cast("timestamp_ntz")
    run.deliver(
        get_recent_attempts(load_log(run.warehouse, name), name, run.options.hours, now)
    )
