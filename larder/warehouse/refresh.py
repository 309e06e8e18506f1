"""Run a full refresh of the warehouse from the lakehouse."""

from larder.lakehouse import Lakehouse
from larder.operators.checks import ChecksFailedError
from larder.operators.profile import count_table_rows
from larder.warehouse.checks import record_checks
from larder.warehouse.export import run_export_job
from larder.warehouse.load import run_load_job
from larder.warehouse.models import (
    FACT_TABLE,
    build_models,
    mart_table,
    staging_view_name,
)
from larder.warehouse.settings import Warehouse


def run_refresh(lake: Lakehouse, warehouse: Warehouse) -> None:
    """Export and reload the source tables, rebuild the marts and save the data quality report.

    Every step overwrites its previous output, so a refresh is safe to rerun. Failed checks are
    only reported, but an order line count mismatch between layers raises ``ChecksFailedError``.
    """
    run_export_job(lake, warehouse)
    run_load_job(warehouse, replace=True)
    build_models(warehouse)
    record_checks(warehouse)
    orders_by_layer = {
        "silver": lake.silver_orders().read(),
        "warehouse": warehouse.source("orders").read(),
        "staging": lake.spark.table(staging_view_name(warehouse, "orders")),
        "fact": mart_table(warehouse, FACT_TABLE).read(),
    }
    row_counts = dict(count_table_rows(orders_by_layer).collect())
    if len({*row_counts.values()}) > 1:
        raise ChecksFailedError(f"the numbers of order lines differ: {row_counts}")
