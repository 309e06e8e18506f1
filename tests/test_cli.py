"""End-to-end CLI tests, from source extracts to validated marts."""

import uuid

import pytest

from larder.cli import main
from larder.lakehouse import CUSTOMERS, ORDERS, PRICES, PRODUCTS
from larder.sources.extracts import EXTRACT_SCHEMAS, extract_path, read_extract
from larder.warehouse.checks import report_table
from larder.warehouse.models import FACT_TABLE, mart_table
from larder.warehouse.rebuild import reconcile_counts
from tests.comparison import assert_same_rows, run_reference_sql
from tests.helpers import (
    ORDER_HEADER,
    row_multiset,
    make_df,
    write_landing_files,
    stopped_before_publishing,
)


@pytest.fixture
def place(lake, warehouse, monkeypatch) -> list[str]:
    """Set the warehouse environment variables and return the CLI options for the lakehouse."""
    for setting in ("root", "database", "schema", "stage"):
        monkeypatch.setenv(
            f"LARDER_WAREHOUSE_{setting.upper()}", getattr(warehouse, setting)
        )
    return ["--root", lake.root, "--environment", lake.environment]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a CLI command and reads its Parquet output."""

    def run(*args: str):
        output_path = str(tmp_path / uuid.uuid4().hex)
        assert main([*args, "--out", output_path]) == 0
        return spark.read.parquet(output_path)

    return run


def test_interrupted_rebuild_can_be_rerun_and_its_tables_queried(
    spark, lake, warehouse, place, data_dirs, result_of
):
    extracts_dir = data_dirs["odd"]
    assert main(["adopt", *place, "--data", extracts_dir]) == 0
    lake.yearly_prices().overwrite(spark.range(3))
    parent_only_row = ("only the parent's", None, "2022", 1.0)
    lake.parent_prices().overwrite(
        make_df(EXTRACT_SCHEMAS["parent_prices"], [parent_only_row])
    )
    with stopped_before_publishing(report_table(warehouse)):
        main(["rebuild", *place])
    assert main(["rebuild", *place]) == 0
    assert_same_rows(
        reconcile_counts(lake, warehouse),
        run_reference_sql("full_rebuild", extracts_dir),
    )
    assert parent_only_row in row_multiset(lake.parent_prices().read())

    assert main(["checks"]) == 1
    assert_same_rows(
        report_table(warehouse).read(), run_reference_sql("mart_checks", extracts_dir)
    )

    cube = result_of("query", "revenue_cube", "--data", lake.home)
    assert_same_rows(cube, run_reference_sql("revenue_cube", extracts_dir))
    for name, table in {
        "silver_orders": "test_retail_silver.orders",
        "mart_fact_orders": f"{warehouse.database}_marts.mart_fact_orders",
    }.items():
        result = result_of("sql", f"SELECT * FROM {table}", "--warehouse", *place)
        assert_same_rows(result, run_reference_sql(name, extracts_dir))
    total_loaded = result_of("loads", "orders").groupBy().sum("row_count")
    assert row_multiset(total_loaded) == row_multiset(
        [(lake.silver_orders().read().count(),)]
    )


def test_routine_commands_build_and_restate_fact_from_landing_files(
    lake, warehouse, place
):
    def run(*commands: str) -> None:
        for command in commands:
            is_warehouse_command = command.startswith(("load", "models", "checks"))
            assert (
                main([*command.split(), *([] if is_warehouse_command else place)]) == 0
            )

    def write_price_file(price: int) -> None:
        write_landing_files(
            lake.landing(PRICES),
            {"a.csv": f"product_id,month,gross_price\nP,2025-01-01,{price}"},
        )

    write_landing_files(
        lake.landing(CUSTOMERS),
        {"a.csv": "customer_id,customer_name,city\n1,kiosk,NewDelhi"},
    )
    write_landing_files(
        lake.landing(PRODUCTS),
        {"a.csv": "product_id,product_name,category\nP,Bar,energy bars"},
    )
    write_landing_files(
        lake.landing(ORDERS),
        {"a.csv": f"{ORDER_HEADER}\nA,2025/01/05,1,P,3\nA,never,1,P,3"},
    )
    write_price_file(10)
    run("dimensions", "nightly", "pricing", "release", "stream revenue --max-files 1")
    run("export", "load --replace", "models", "checks")
    fact = mart_table(warehouse, FACT_TABLE)
    daily_revenue = lake.table("gold", "orders_daily_revenue")
    assert fact.read().first().revenue == daily_revenue.read().first().revenue == 30
    assert lake.gold_orders().read().first().city == "New Delhi"
    assert lake.quarantine().read().isEmpty()
    write_price_file(20)
    run("pricing", "restate")
    assert fact.read().first().revenue == 60
    run("withdraw a.csv", "compact silver.orders", "refresh")
    assert fact.read().isEmpty()


def test_sql_returns_both_adopted_and_appended_rows(
    spark, lake, place, data_dirs, result_of
):
    extracts_dir = data_dirs["sample"]
    lake.adopt_extracts(extracts_dir, CUSTOMERS)
    updates_path = extract_path(extracts_dir, "customer_updates")
    assert main(["append", "bronze.customers", "--data", updates_path, *place]) == 0
    result = result_of("sql", "SELECT * FROM test_retail_bronze.customers", *place)
    expected = run_reference_sql("append_evolving", extracts_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    profile = result_of("describe", "bronze.customers", *place)
    null_counts = dict(profile.select("column_name", "null_count").collect())
    assert (
        null_counts["customer_name"]
        >= read_extract(spark, extracts_dir, "customer_updates").count()
    )


def test_versions_can_be_listed_compared_and_restored(lake, place, result_of, capsys):
    def run_and_capture(*args: str) -> list[list[str]]:
        assert main([*args, *place]) == 0
        return [line.split() for line in capsys.readouterr().out.splitlines()]

    table = lake.table("gold", "notes")
    table.overwrite(make_df("id int, note string", [(1, "first")]))
    (first_version_path,) = table.data_paths()
    table.overwrite(make_df("id int, note string", [(1, "second")]))
    changes = result_of("changes", "gold.notes", *place, "--since", "1", "--keys", "id")
    assert row_multiset(changes) == row_multiset(
        [(1, "first", "update_preimage"), (1, "second", "update_postimage")]
    )
    assert [line[:2] for line in run_and_capture("tables")] == [
        ["retail.gold.notes", "2"]
    ]
    assert run_and_capture("unused", "--keep", "1") == [first_version_path.split()]
    assert run_and_capture("drop", "gold.notes") == run_and_capture("tables") == []
    run_and_capture("restore", "gold.notes", "1")
    assert row_multiset(table.read()) == row_multiset([(1, "first")])
    operations = [
        line[-1] for line in run_and_capture("history", "gold.notes", "--last", "3")
    ]
    assert operations == ["restore", "drop", "overwrite"]


def test_missing_settings_and_tables_are_reported_without_traceback(lake, caplog):
    assert main(["load"]) == 1
    assert "LARDER_WAREHOUSE_ROOT" in caplog.text
    assert main(["gold", "--root", lake.root]) == 1
    assert "retail.silver.orders does not exist" in caplog.text
    assert main(["drop", "../silver.orders", "--root", lake.root]) == 1
    assert "layer name" in caplog.text


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "The share of fact lines that found a price." in capsys.readouterr().out
