"""Streaming jobs that maintain tables downstream of the bronze orders.

An order can be corrected months after it was placed, so no watermark is safe. The state of each
order line is therefore kept in the target table, partitioned by order month, rather than in an
unbounded state store. Each batch reads only the keys in the partitions it touches and rewrites
only the files that contain a corrected line.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.incremental import plan_refresh
from larder.lakehouse import BY_ORDER_MONTH, MAX_WRITES_PER_MONTH, ORDERS, Lakehouse
from larder.layers import open_layers
from larder.plans.feeds import (
    aggregate_daily_rejects,
    aggregate_daily_totals,
    feed_rows,
    build_priced_catalogue,
    aggregate_sliding_weeks,
)
from larder.plans.orders import (
    LINE_KEY,
    ORDER_COLUMNS,
    ORDER_DATE,
    parse_orders_with_quantity,
    split_valid_and_quarantined,
    validated_lines,
    get_version_order,
)
from larder.session import cached, materialize, run_concurrently
from larder.sources.tables import Table
from larder.streaming.sinks import append_stream, drain


class OrderStreams:
    """Streaming queries over one source's bronze table. Each method returns its target table."""

    def __init__(
        self,
        lake: Lakehouse,
        source: str = ORDERS,
        max_files_per_batch: int | None = None,
    ) -> None:
        self._lake = lake
        self._source = source
        self._bronze = lake.bronze(source)
        self._max_files_per_batch = max_files_per_batch
        self._no_rows = self._bronze.read(months=())

    def to_silver(self, after_batch: Callable[[], None] = lambda: None) -> Table:
        """Upsert each batch into silver and quarantine, keeping the latest version of each line.

        The stream and the batch orders job record progress in the same format, so either can
        resume from the other without reprocessing rows.
        """
        bronze = self._bronze
        bronze_version = self._bronze.version
        tables = [
            self._lake.silver_orders(self._source),
            self._lake.quarantine(self._source),
        ]
        for table, df in zip(
            tables, split_valid_and_quarantined(validated_lines(self._no_rows))
        ):
            table.create(df.schema)

        def write_batch(batch_df: DataFrame, _: int) -> None:
            with cached(validated_lines(batch_df)) as lines_df:
                merge_tasks = [
                    partial(
                        table.merge_latest, df, LINE_KEY, get_version_order(batch_df)
                    )
                    for table, df in zip(tables, split_valid_and_quarantined(lines_df))
                ]
                run_concurrently(self._lake.spark, merge_tasks)
            for table in tables:
                table.compact(MAX_WRITES_PER_MONTH)
            after_batch()

        processed_version = min(table.progress.get(bronze.name, 0) for table in tables)
        drain(self._stream(since=processed_version), "silver", tables, write_batch)
        if processed_version < bronze_version:
            for table in tables:
                table.record_progress({bronze.name: bronze_version})
        return tables[0]

    def to_daily_revenue(self, products: DataFrame, yearly_prices: DataFrame) -> Table:
        """Run :meth:`to_silver` and refresh the totals per day and division after each batch.

        Totals for changed days are recomputed rather than incremented, so a correction replaces
        the line it supersedes and replaying a batch is idempotent.
        """
        silver = self._lake.silver_orders(self._source)
        totals = self._lake.table(
            "gold", f"{self._source}_daily_revenue", BY_ORDER_MONTH
        )
        catalogue_df = materialize(build_priced_catalogue(products, yearly_prices))

        def refresh_totals() -> None:
            if refresh := plan_refresh(totals, [ORDER_DATE], silver):
                refresh.write(aggregate_daily_totals(refresh.facts, catalogue_df))
                totals.compact(MAX_WRITES_PER_MONTH)

        self.to_silver(after_batch=refresh_totals)
        refresh_totals()
        return totals

    def to_distinct_rows(self) -> Table:
        """Append deduplicated order rows, regardless of how late a duplicate arrives."""
        table = self._lake.table("silver", f"{self._source}_distinct", BY_ORDER_MONTH)
        table.create(
            parse_orders_with_quantity(self._no_rows).select(*ORDER_COLUMNS).schema
        )

        def write_batch(batch_df: DataFrame, _: int) -> None:
            with cached(parse_orders_with_quantity(batch_df).distinct()) as distinct_df:
                table.append_missing(distinct_df, ORDER_COLUMNS)

        drain(self._stream().select(*ORDER_COLUMNS), "distinct", [table], write_batch)
        return table

    def to_live_feed(
        self, customers: DataFrame, products: DataFrame, yearly_prices: DataFrame
    ) -> Table:
        """Append each valid row on arrival, enriched with its customer, product and price."""
        table = self._lake.table("gold", f"{self._source}_feed")
        catalogue_df = materialize(build_priced_catalogue(products, yearly_prices))
        enrich = partial(feed_rows, customers=customers, catalogue=catalogue_df)
        table.create(enrich(self._no_rows).schema)
        stream_df = self._stream().select(*ORDER_COLUMNS, "read_timestamp")
        append_stream(stream_df, "feed", table, enrich)
        return table

    def to_ingest_monitor(self) -> Table:
        """Track the row rejection rate over a sliding seven-day window of ingestion time.

        The streaming state holds one row of counts per day. Weekly totals are aggregated from
        those rows to avoid duplicating every order across seven windows.
        """
        table = self._lake.table("gold", f"{self._source}_ingest_monitor")
        table.create(
            aggregate_sliding_weeks(aggregate_daily_rejects(self._no_rows)).schema
        )
        drain(
            aggregate_daily_rejects(self._stream()),
            "monitor",
            [table],
            lambda daily_counts_df, _: table.overwrite(
                aggregate_sliding_weeks(daily_counts_df)
            ),
            output_mode="complete",
            state_partitions=4,
        )
        return table

    def _stream(self, since: int = 0) -> DataFrame:
        stream_df = self._bronze.read_stream(self._max_files_per_batch, since)
        return self._lake.without_withdrawn(stream_df, self._source)


def _create_scratch_streams(spark: SparkSession, data_dir: str) -> OrderStreams:
    return OrderStreams(Lakehouse.scratch(spark).adopt_extracts(data_dir, ORDERS))


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order extract into the silver table and return its rows."""
    return _create_scratch_streams(spark, data_dir).to_silver().read()


def stream_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order extract and return the deduplicated order rows."""
    return _create_scratch_streams(spark, data_dir).to_distinct_rows().read()


def stream_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order extract into the live feed and return the enriched rows."""
    layers = open_layers(spark, data_dir)
    dimensions = (layers.silver_customers, layers.silver_products, layers.yearly_prices)
    return _create_scratch_streams(spark, data_dir).to_live_feed(*dimensions).read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order extract and return the rejection rate per sliding seven-day window."""
    return _create_scratch_streams(spark, data_dir).to_ingest_monitor().read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order extract and return the totals per day and division."""
    layers = open_layers(spark, data_dir)
    streams = _create_scratch_streams(spark, data_dir)
    return streams.to_daily_revenue(layers.silver_products, layers.yearly_prices).read()
