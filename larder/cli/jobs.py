"""Commands that modify tables. ``LARDER_WAREHOUSE_*`` variables configure the warehouse."""

import logging

from larder.cli.commands import (
    FEED_OPTIONS,
    LAKE_OPTIONS,
    TABLE_OPTIONS,
    CommandRegistry,
    Invocation,
    Option,
)
from larder.jobs.dimensions import run_dimensions_job
from larder.jobs.gold import run_gold_job, run_gold_lines_job, run_nightly
from larder.jobs.orders import release_quarantine, run_orders_job
from larder.jobs.pricing import run_pricing_job
from larder.jobs.withdrawal import withdraw_order_files
from larder.lakehouse import BRONZE_EXTRACTS
from larder.layers import StoredLayers
from larder.streaming.orders import OrderStreams
from larder.warehouse.checks import run_checks_job
from larder.warehouse.export import run_export_job
from larder.warehouse.load import run_load_job
from larder.warehouse.models import FACT_TABLE, build_models, mart_table
from larder.warehouse.rebuild import reconcile_counts, run_rebuild
from larder.warehouse.refresh import run_refresh
from larder.warehouse.remote import Connection, run_push_job
from larder.warehouse.restatement import restate_revenue
from larder.warehouse.settings import SOURCE_SCHEMAS

log = logging.getLogger(__name__)
commands = CommandRegistry()

_MAX_FILES_OPTION = Option(
    "--max-files", type=int, help="work through a backlog in batches of this size"
)
_STREAM_TARGET_OPTION = Option(
    "target", choices=["silver", "revenue", "distinct", "feed", "monitor"]
)


@commands.add(
    *LAKE_OPTIONS, Option("--data", required=True, help="the folder of extracts")
)
def adopt(run: Invocation) -> None:
    """Bootstrap the bronze tables from an extract directory."""
    run.lake.adopt_extracts(run.options.data, *BRONZE_EXTRACTS)


@commands.add(
    *TABLE_OPTIONS, Option("--data", required=True, help="a Parquet file or folder")
)
def append(run: Invocation) -> None:
    """Append a new extract to a table, adding any new columns."""
    run.table.append(run.spark.read.parquet(run.options.data))


@commands.add(*FEED_OPTIONS, _MAX_FILES_OPTION)
def orders(run: Invocation) -> None:
    """Process newly landed order files into silver and quarantine."""
    run_orders_job(run.lake, run.options.source, run.options.max_files)


@commands.add(*LAKE_OPTIONS)
def dimensions(run: Invocation) -> None:
    """Process newly landed customer and product files into silver."""
    run_dimensions_job(run.lake)


@commands.add(
    *LAKE_OPTIONS, Option("--from-bronze", action="store_true", help="read no new drop")
)
def pricing(run: Invocation) -> None:
    """Process the landed price files into yearly prices."""
    run_pricing_job(run.lake, run.options.from_bronze)


@commands.add(*FEED_OPTIONS)
def gold(run: Invocation) -> None:
    """Refresh the order-grain gold fact table."""
    run_gold_job(run.lake, run.options.source)


@commands.add(*FEED_OPTIONS)
def gold_lines(run: Invocation) -> None:
    """Refresh the line-grain gold fact table."""
    run_gold_lines_job(run.lake, run.options.source)


@commands.add(*FEED_OPTIONS)
def nightly(run: Invocation) -> None:
    """Run the orders job, then the gold job."""
    run_nightly(run.lake, run.options.source)


@commands.add(*FEED_OPTIONS)
def release(run: Invocation) -> None:
    """Release quarantined lines that have a valid version in silver."""
    release_quarantine(run.lake, run.options.source).groupBy("released").count().show()


@commands.add(*FEED_OPTIONS, Option("names", nargs="+", metavar="FILE_NAME"))
def withdraw(run: Invocation) -> None:
    """Permanently withdraw order files, and repair silver, quarantine and gold."""
    files = run.spark.createDataFrame(zip(run.options.names), "file_name string")
    withdraw_order_files(run.lake, files, run.options.source)


@commands.add(*FEED_OPTIONS, _STREAM_TARGET_OPTION, _MAX_FILES_OPTION)
def stream(run: Invocation) -> None:
    """Run a streaming query over the bronze orders it has not yet processed."""
    streams = OrderStreams(run.lake, run.options.source, run.options.max_files)
    layers = StoredLayers(run.lake)
    match run.options.target:
        case "silver":
            streams.to_silver()
        case "revenue":
            streams.to_daily_revenue(layers.silver_products, layers.yearly_prices)
        case "distinct":
            streams.to_distinct_rows()
        case "feed":
            streams.to_live_feed(
                layers.silver_customers, layers.silver_products, layers.yearly_prices
            )
        case "monitor":
            streams.to_ingest_monitor()


@commands.add(*LAKE_OPTIONS)
def export(run: Invocation) -> None:
    """Export four lakehouse tables to the warehouse stage, and print their paths."""
    run_export_job(run.lake, run.warehouse)
    for name in SOURCE_SCHEMAS:
        print(run.warehouse.staged_folder(name))


@commands.add(
    Option("--force", action="store_true", help="load files that were loaded before"),
    Option("--replace", action="store_true", help="empty the tables first"),
)
def load(run: Invocation) -> None:
    """Load the staged files into the warehouse."""
    log.info(
        "rows loaded: %s",
        run_load_job(run.warehouse, run.options.force, run.options.replace),
    )


@commands.add(
    Option("--replace", action="store_true", help="empty the outside tables first")
)
def push(run: Invocation) -> None:
    """Copy the exports to the remote warehouse configured by LARDER_REMOTE_* variables."""
    connection = Connection.from_environment()
    log.info(
        "rows copied: %s", run_push_job(run.warehouse, connection, run.options.replace)
    )


@commands.add()
def models(run: Invocation) -> None:
    """Build the staging views and the marts."""
    build_models(run.warehouse)


@commands.add()
def checks(run: Invocation) -> None:
    """Run data quality checks on the marts; exit with status 1 if any fail."""
    run_checks_job(run.warehouse)


@commands.add(*LAKE_OPTIONS)
def refresh(run: Invocation) -> None:
    """Export, fully reload the warehouse, then rebuild and validate the marts."""
    run_refresh(run.lake, run.warehouse)


@commands.add(*LAKE_OPTIONS)
def restate(run: Invocation) -> None:
    """Restate fact table revenue using the lakehouse's yearly prices."""
    restated = restate_revenue(
        mart_table(run.warehouse, FACT_TABLE), run.lake.parent_prices().read()
    )
    log.info("lines restated: %d", restated.count())


@commands.add(*LAKE_OPTIONS)
def rebuild(run: Invocation) -> None:
    """Drop and rebuild everything downstream of bronze."""
    run_rebuild(run.lake, run.warehouse)
    reconcile_counts(run.lake, run.warehouse).show()


@commands.add(*TABLE_OPTIONS)
def compact(run: Invocation) -> None:
    """Compact a table's monthly partitions that merges have fragmented across writes."""
    run.table.compact()


@commands.add(*TABLE_OPTIONS)
def drop(run: Invocation) -> None:
    """Drop a table so that its job rebuilds it from scratch. Data files are retained."""
    run.table.drop()


@commands.add(*TABLE_OPTIONS, Option("version", type=int))
def restore(run: Invocation) -> None:
    """Restore a table to an earlier version."""
    run.table.restore(run.options.version)
