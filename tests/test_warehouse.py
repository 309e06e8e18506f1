"""Tests for warehouse exports, loads and models."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from larder.sources.catalog import publish_table
from larder.warehouse.export import export
from larder.warehouse.load import Loader, run_load_job
from larder.warehouse.models import FACT_TABLE, build_models, dim_products, mart_table
from larder.warehouse.restatement import restate_revenue
from larder.warehouse.settings import MARTS, MissingSettingsError, Warehouse
from tests.helpers import (
    arrow_table,
    row_multiset,
    make_df,
    write_landing_files,
    stopped_before_publishing,
)

PRICE_SCHEMA = "product_id string, year string, price_inr double"


def stage(warehouse: Warehouse, file_name: str, schema: str, rows: list[tuple]) -> None:
    path = Path(warehouse.staged_folder("pricing"), file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def export_all(warehouse: Warehouse, price: float) -> None:
    orders = [("A", date(2024, 5, 1), "P", 2.0), ("B", date(2025, 5, 1), "P", 3.0)]
    order_schema = "order_id string, order_placement_date date, product_id string, order_qty double"
    tables = {
        "orders": make_df(order_schema, orders),
        "customers": make_df("CUSTOMER_ID bigint", [(7,)]),
        "products": make_df("product_id string", []),
        "pricing": make_df(PRICE_SCHEMA, [("P", "2025", price)]),
    }
    export(warehouse, tables)


def test_error_lists_all_missing_settings(spark):
    with pytest.raises(MissingSettingsError, match="_DATABASE, .*_SCHEMA, .*_STAGE"):
        Warehouse.from_environment(
            spark, {"LARDER_WAREHOUSE_ROOT": "/w", "LARDER_WAREHOUSE_STAGE": ""}
        )


@pytest.mark.parametrize("role", ["database", "schema", "stage"])
@pytest.mark.parametrize("name", ["a b", "x'; --", "../up", "line\n", ""])
def test_unsafe_identifiers_are_rejected(spark, role, name):
    with pytest.raises(ValueError, match=role):
        Warehouse(spark, "/w", **{role: name})


def test_load_matches_columns_by_name_and_reads_only_parquet_files(warehouse):
    stage(
        warehouse,
        "a [1] 100%.parquet",
        "YEAR int, Product_Id string, surplus int",
        [(2025, "P", 1)],
    )
    stage(warehouse, "late/b.parquet", "product_id string", [("Q",), ("Q",)])
    stage(warehouse, "none.parquet", "product_id string", [])
    write_landing_files(warehouse.staged_folder("pricing"), {"notes.txt": "stray"})
    loader = Loader(warehouse, "pricing", files_per_step=2)
    assert loader.load() == 3
    assert row_multiset(loader.table.read()) == row_multiset(
        [("P", None, None, "2025"), *[("Q", None, None, None)] * 2]
    )
    assert row_multiset(loader.history().select("row_count")) == row_multiset(
        zip([0, 1, 2])
    )
    assert loader.history().select("load_id").distinct().count() == 3


def test_loaded_files_are_skipped_after_a_restart_unless_forced_or_changed(warehouse):
    stage(warehouse, "a.parquet", "product_id string", [("P",)])
    assert [
        Loader(warehouse, "pricing").load(force) for force in (False, False, True)
    ] == [1, 0, 1]
    stage(warehouse, "a.parquet", "product_id string", [("P",), ("longer",)])
    assert Loader(warehouse, "pricing").load() == 2
    assert row_multiset(
        Loader(warehouse, "pricing").history().select("forced")
    ) == row_multiset(zip([False, True, False]))


def test_load_includes_hidden_files_and_ignores_mtime_changes(warehouse):
    stage(warehouse, "_a.parquet", "product_id string", [("P",)])
    stage(warehouse, "_temporary/b.parquet", "product_id string", [("unfinished",)])
    loader = Loader(warehouse, "pricing")
    assert loader.load() == 1
    os.utime(f"{warehouse.staged_folder('pricing')}/_a.parquet", (1e9, 1e9))
    assert loader.load() == 0
    assert row_multiset(loader.table.read().select("product_id")) == row_multiset("P")


def test_failed_replace_preserves_rows_and_export_does_not_overwrite_unrelated_files(
    warehouse,
):
    prices_df = make_df(PRICE_SCHEMA, [("P", "2025", 1.0)])
    warehouse.source("pricing").overwrite(prices_df)
    stage(warehouse, "a.parquet", "price_inr string", [("not a number",)])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        Loader(warehouse, "pricing").replace()
    assert row_multiset(warehouse.source("pricing").read()) == row_multiset(prices_df)
    with pytest.raises(FileExistsError, match="not an export"):
        export(warehouse, {"pricing": prices_df})


def test_replace_reads_in_bounded_batches_and_commits_once(warehouse, monkeypatch):
    for name in "abc":
        stage(warehouse, f"{name}.parquet", "product_id string", [(name,)])
    original_parquet = DataFrameReader.parquet
    batch_sizes = []

    def parquet_spy(reader, *paths):
        batch_sizes.append(len(paths))
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    loader = Loader(warehouse, "pricing", files_per_step=2)
    initial_version = loader.table.version
    assert loader.replace() == 3
    assert (max(batch_sizes), loader.table.version) == (2, initial_version + 1)
    assert row_multiset(loader.table.read().select("product_id")) == row_multiset("abc")
    assert loader.history().select("load_id").distinct().count() == 3


def test_scratch_mart_leaves_no_schema_behind(spark, data_dirs):
    assert dim_products(spark, data_dirs["odd"]).count() > 0
    assert not spark.catalog.listDatabases("scratch_*")


def test_load_interrupted_between_log_and_data_commits_recovers_exactly_once(warehouse):
    loader = Loader(warehouse, "pricing")
    for name in ("a", "b"):
        stage(warehouse, f"{name}.parquet", "product_id string", [(name,)])
        with stopped_before_publishing(loader.table):
            loader.load()
        assert [loader.load(), loader.load()] == [1, 0]
    assert loader.table.read().count() == loader.history().count() == 2


def test_replace_from_missing_stage_does_not_truncate_tables(warehouse):
    warehouse.source("pricing").overwrite(make_df(PRICE_SCHEMA, [("P", "2025", 1.0)]))
    with pytest.raises(FileNotFoundError):
        run_load_job(warehouse, replace=True)
    assert warehouse.source("pricing").read().count() == 1


def test_corrupt_file_is_logged_as_failed_and_retried(warehouse):
    # Stage a deliberately corrupt Parquet file.
    write_landing_files(
        warehouse.staged_folder("pricing"), {"a.parquet": "not Parquet at all"}
    )
    loader = Loader(warehouse, "pricing")
    with pytest.raises(Exception, match="a.parquet"):
        loader.load()
    stage(warehouse, "a.parquet", "product_id string", [("P",)])
    assert loader.load() == 1
    attempts_df = loader.history().selectExpr(
        "status", "row_count", "first_error IS NULL"
    )
    assert row_multiset(attempts_df) == row_multiset(
        [("failed", None, False), ("loaded", 1, True)]
    )


def test_models_queried_in_sql_reflect_new_export_and_restatement(spark, warehouse):
    def get_revenue_by_order():
        return dict(
            spark.sql(
                f"SELECT order_id, revenue FROM {warehouse.database}_marts.{FACT_TABLE}"
            ).collect()
        )

    for price in (1.0, 10.0):
        export_all(warehouse, price)
        loaded_counts = run_load_job(warehouse, replace=True)
        build_models(warehouse)
        assert loaded_counts == {
            "orders": 2,
            "customers": 1,
            "products": 0,
            "pricing": 1,
        }
        assert get_revenue_by_order() == {"A": None, "B": 3 * price}
    stage_dir = warehouse.staged_folder("orders")
    assert spark.read.parquet(stage_dir).count() == len(pq.read_table(stage_dir)) == 2
    assert (
        sum(len(pq.read_table(file)) for file in Path(stage_dir).rglob("*.parquet"))
        == 2
    )
    assert (
        spark.catalog.getTable(f"{warehouse.database}_staging.stg_products").tableType
        == "VIEW"
    )

    fact = mart_table(warehouse, FACT_TABLE)
    initial_version = fact.version
    assert (
        restate_revenue(fact, make_df(PRICE_SCHEMA, [("P", "2024", 0.0)])).count() == 1
    )
    assert get_revenue_by_order() == {"A": 0.0, "B": 30.0}
    assert fact.changed_months(initial_version) == {202405}


def test_publishing_never_replaces_a_managed_table(spark, warehouse):
    table = warehouse.table(MARTS, "theirs")
    table.overwrite(spark.range(1))
    warehouse.create_namespace(MARTS)
    spark.sql(f"CREATE VIEW {table.name} AS SELECT 7")
    with pytest.raises(FileExistsError):
        publish_table(table)
