"""Tests for batch jobs on stored tables: incremental loads, idempotency and failure recovery."""

import re
from dataclasses import replace

import pytest

from larder.jobs.dimensions import (
    refresh_silver_customers,
    refresh_silver_products,
    run_dimensions_job,
)
from larder.jobs.gold import (
    repair_gold_lines,
    run_gold_job,
    run_gold_lines_job,
    run_nightly,
)
from larder.jobs.orders import (
    append_orders,
    refresh_silver_orders,
    release_quarantine,
    run_orders_job,
)
from larder.jobs.pricing import run_pricing_job
from larder.jobs.withdrawal import withdraw_order_files
from larder.lakehouse import CITY_FIXES, CUSTOMERS, ORDERS, PRICES, PRODUCTS, Lakehouse
from larder.operators.columns import conform_to_schema
from larder.operators.dedup import DuplicateKeyError
from larder.plans.gold import wide_lines, wide_orders
from larder.plans.orders import clean_orders
from larder.sources.extracts import EXTRACT_SCHEMAS
from larder.streaming.orders import OrderStreams
from tests.helpers import (
    ORDER_HEADER,
    row_multiset,
    bronze,
    make_df,
    write_landing_files,
    mean_file_range_coverage,
    physical_plan,
    session_settings,
    stopped_before_publishing,
    read_with_file_paths,
)

FIRST_BATCH_CSV = f"""{ORDER_HEADER}
A,2025/01/05,1,20,5
B,2025/02/05,2,20,1
C,2025/02/06,WALK-IN,20,1
,never,1,,1
"""
SECOND_BATCH_CSV = f"""{ORDER_HEADER},promo_code
B,05-02-2025,2,20,0.5,HALF
B,05-02-2025,2,10,3,
A,2025/01/05,nobody,20,9,
C,2025/02/06,1,20,1,
,never,1,,2,
"""


@pytest.fixture
def shop(lake: Lakehouse) -> Lakehouse:
    """Return a lakehouse with dimensions, one order batch loaded and a second in landing."""
    lake.bronze(CUSTOMERS).append(bronze("raw_customers", [(1, "kiosk", "NewDelhi")]))
    lake.bronze(PRODUCTS).append(bronze("raw_products", [("20", "Bar", "energy bars")]))
    refresh_silver_customers(lake)
    refresh_silver_products(lake)
    write_landing_files(lake.landing(ORDERS), {"z first.csv": FIRST_BATCH_CSV})
    run_nightly(lake)
    write_landing_files(lake.landing(ORDERS), {"a second.csv": SECOND_BATCH_CSV})
    return lake


def read_silver_tables(lake: Lakehouse):
    tables = (lake.silver_orders(), lake.silver_customers(), lake.silver_products())
    return [table.read() for table in tables]


def assert_second_batch_loaded(lake: Lakehouse) -> None:
    silver_df = lake.silver_orders().read()
    assert row_multiset(
        silver_df.select("order_id", "product_id", "order_qty", "promo_code")
    ) == row_multiset(
        [
            ("A", "20", 5.0, None),
            ("B", "20", 0.5, "HALF"),
            ("B", "10", 3.0, None),
            ("C", "20", 1.0, None),
        ]
    )
    quarantined_df = lake.quarantine().read().select("order_id", "order_qty")
    assert row_multiset(quarantined_df) == row_multiset(
        [("A", 9.0), ("C", 1.0), (None, 2.0)]
    )
    assert lake.bronze(ORDERS).read().count() == 9
    assert row_multiset(silver_df) == row_multiset(
        clean_orders(lake.bronze(ORDERS).read())
    )
    assert row_multiset(lake.gold_orders().read()) == row_multiset(
        wide_orders(*read_silver_tables(lake))
    )


def test_table_names_and_paths_derive_from_settings(spark):
    lake = Lakehouse(spark, "file:/lake", catalog="shop", environment="qa")
    assert lake.quarantine("returns").name == "shop.silver.returns_quarantine"
    assert lake.bronze("returns").path == "file:/lake/qa/shop/bronze/returns"
    assert lake.landing("returns") == "file:/lake/qa/shop/landing/returns"
    assert Lakehouse.at(spark, lake.home) == lake
    with pytest.raises(ValueError, match="environment"):
        Lakehouse(spark, "file:/lake", environment="../prod")


def test_nightly_run_is_incremental_and_idempotent(shop):
    tables = [
        shop.silver_orders(),
        shop.gold_orders(),
        shop.quarantine(),
        shop.bronze(ORDERS),
    ]
    versions_before = [table.version for table in tables]
    run_nightly(shop)
    assert_second_batch_loaded(shop)
    assert (
        tables[0].changed_months(versions_before[0])
        == tables[1].changed_months(versions_before[1])
        == {202502}
    )
    versions_after = [table.version for table in tables]
    run_nightly(shop)
    assert [table.version for table in tables] == versions_after


def test_nightly_run_recovers_from_interrupted_write_in_each_layer(shop):
    gold_version = shop.gold_orders().version
    for table in (shop.bronze(ORDERS), shop.silver_orders()):
        with stopped_before_publishing(table):
            run_nightly(shop)
        assert shop.gold_orders().version == gold_version
    with stopped_before_publishing(shop.gold_orders()):
        run_nightly(shop)
    run_nightly(shop)
    assert_second_batch_loaded(shop)
    assert shop.gold_orders().version == gold_version + 1


def test_small_batch_has_low_write_amplification_and_preserves_gold_clustering(
    spark, lake
):
    history_df = spark.range(15_000).selectExpr(
        "concat('O', id) AS order_id",
        "date_format(DATE '2025-01-01' + int(id % 150), 'yyyy/MM/dd') AS order_placement_date",
        "string(pmod(hash(id), 500)) AS customer_id",
        "'20' AS product_id",
        "'1' AS order_qty",
    )
    lake.bronze(ORDERS).append(
        conform_to_schema(history_df, EXTRACT_SCHEMAS["raw_orders"])
    )
    run_dimensions_job(lake)
    # Simulate production scale, where each month partition has many files.
    small_file_settings = {
        "spark.sql.shuffle.partitions": 60,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(small_file_settings):
        refresh_silver_orders(lake)
    run_gold_job(lake)
    silver = lake.silver_orders()
    gold = lake.gold_orders()
    silver_version = silver.version
    gold_version = gold.version

    csv_lines = [
        "O9,2025/01/10,1,20,7",
        *[f"N,2025/0{month}/15,1,20,1" for month in range(1, 6)],
    ]
    write_landing_files(
        lake.landing(ORDERS), {"night.csv": "\n".join([ORDER_HEADER, *csv_lines])}
    )
    run_nightly(lake)
    rows_per_month = 3_000
    assert 6 <= silver.read_added(silver_version).count() < rows_per_month / 6
    assert 6 <= gold.read_added(gold_version).count() < rows_per_month * 0.6
    assert gold.version == gold_version + 1
    assert silver.read().groupBy().sum("order_qty").first()[0] == 15_000 + 5 + 6
    assert row_multiset(gold.read()) == row_multiset(
        wide_orders(*read_silver_tables(lake))
    )
    stored_pdf = read_with_file_paths(gold).toArrow().to_pandas()
    assert (
        max(
            mean_file_range_coverage(stored_pdf, "order_placement_date"),
            mean_file_range_coverage(stored_pdf, "customer_id"),
        )
        < 0.6
    )


def test_catalog_tables_track_job_output_and_survive_failed_write(spark, shop):
    lake = replace(shop, named=True)
    reader_session = spark.newSession()

    def read_catalog_table(name: str):
        return reader_session.table(f"test_retail_{name}")

    with stopped_before_publishing(lake.silver_orders()):
        run_nightly(lake)
    assert (
        read_catalog_table("bronze.orders").count(),
        read_catalog_table("silver.orders").count(),
    ) == (9, 2)
    run_nightly(lake)
    assert "promo_code" in read_catalog_table("silver.orders").columns
    assert row_multiset(read_catalog_table("silver.orders")) == row_multiset(
        lake.silver_orders().read()
    )
    assert row_multiset(read_catalog_table("gold.fact_orders")) == row_multiset(
        lake.gold_orders().read()
    )
    for pruned_df in (
        read_catalog_table("gold.fact_orders").where(
            "order_placement_date = '2025-01-05'"
        ),
        read_catalog_table("gold.fact_orders_by_month").where("_month <= 202501"),
    ):
        assert re.search(r"PartitionFilters: \[[^]]*202501", physical_plan(pruned_df))
        assert pruned_df.count() == 1
    lake.gold_orders().drop()
    assert not reader_session.catalog.tableExists("test_retail_gold.fact_orders")


def test_withdrawn_file_is_rolled_back_and_never_reloaded(shop):
    tables = (shop.silver_orders(), shop.quarantine(), shop.gold_orders())

    def read_contents() -> list:
        return [row_multiset(table.read().drop("promo_code")) for table in tables]

    initial_contents = read_contents()
    run_nightly(shop)
    files_df = make_df("file_name string", [("a second.csv",), ("unknown.csv",)])
    with stopped_before_publishing(shop.quarantine()):
        withdraw_order_files(shop, files_df)
    withdraw_order_files(shop, files_df)
    assert read_contents() == initial_contents
    shop.silver_orders().drop()
    run_nightly(shop)
    assert read_contents() == initial_contents
    shop.silver_orders().drop()
    OrderStreams(shop).to_silver()
    assert read_contents() == initial_contents


def test_source_reason_column_is_preserved_in_silver_and_quarantine(lake):
    csv_lines = [
        f"{ORDER_HEADER},reason",
        "A,2025/01/05,1,20,5,gift",
        "B,never,1,20,5,sample",
    ]
    write_landing_files(lake.landing(ORDERS), {"a.csv": "\n".join(csv_lines)})
    run_orders_job(lake)
    assert lake.silver_orders().read().first().reason == "gift"
    quarantined_row = lake.quarantine().read().first()
    assert (quarantined_row.reason, quarantined_row.landed_reason) == (
        "bad_date",
        "sample",
    )


def test_dimensions_job_evolves_schema_for_string_ids_and_new_columns(lake):
    lake.bronze(CUSTOMERS).append(bronze("raw_customers", [(1, "kiosk", "NewDelhi")]))
    lake.bronze(CITY_FIXES).append(
        make_df(EXTRACT_SCHEMAS["city_fixes"], [(1, "Bengaluru")])
    )
    write_landing_files(
        lake.landing(CUSTOMERS),
        {"a.csv": "customer_id,city,size\nWALK-IN,Hyderbad,\n1,,small"},
    )
    write_landing_files(lake.landing(PRODUCTS), {"a.csv": "product_id,colour\n20,red"})
    run_dimensions_job(lake)
    assert row_multiset(
        lake.silver_customers().read().select("customer_id", "customer", "size")
    ) == row_multiset(
        [("1", "Kiosk-Bengaluru", "small"), ("WALK-IN", "Hyderabad", None)]
    )
    assert lake.silver_products().read().first().colour == "red"


def test_dropped_quarantine_is_rebuilt(shop):
    shop.quarantine().drop()
    run_nightly(shop)
    assert_second_batch_loaded(shop)


def test_release_deletes_corrected_lines_from_quarantine_only(shop):
    run_orders_job(shop)
    silver_version = shop.silver_orders().version
    release_status_df = release_quarantine(shop)
    assert dict(release_status_df.select("order_id", "released").collect()) == {
        "A": True,
        "C": True,
        None: False,
    }
    assert row_multiset(shop.quarantine().read().select("order_id")) == row_multiset(
        [(None,)]
    )
    assert shop.silver_orders().version == silver_version


def test_late_arriving_customer_is_backfilled_into_gold(shop):
    run_gold_lines_job(shop)
    shop.bronze(CUSTOMERS).append(
        bronze("raw_customers", [(2, "gym", "Hyderbad")], day=1)
    )
    refresh_silver_customers(shop)
    orders_df, customers_df, products_df = read_silver_tables(shop)
    repaired_df = repair_gold_lines(shop.gold_lines(), customers_df, products_df)
    assert row_multiset(
        repaired_df.select("order_id", "city", "customer_changed", "product_changed")
    ) == row_multiset([("B", "Hyderabad", True, False)])
    assert row_multiset(shop.gold_lines().read()) == row_multiset(
        wide_lines(orders_df, customers_df, products_df)
    )
    run_gold_job(shop)
    assert row_multiset(shop.gold_orders().read()) == row_multiset(
        wide_orders(orders_df, customers_df, products_df)
    )


def test_dimension_change_rewrites_only_affected_partitions(shop):
    gold = shop.gold_orders()

    def update_customer_and_get_changed_months(day: int, customer: tuple) -> set[int]:
        version = gold.version
        shop.bronze(CUSTOMERS).append(bronze("raw_customers", [customer], day))
        refresh_silver_customers(shop)
        run_gold_job(shop)
        assert row_multiset(gold.read()) == row_multiset(
            wide_orders(*read_silver_tables(shop))
        )
        return gold.changed_months(version)

    assert update_customer_and_get_changed_months(1, (1, "KIOSK", "New Delhi")) == set()
    assert update_customer_and_get_changed_months(2, (1, "kiosk", "Bengaluru")) == {
        202501
    }


def test_lakehouse_bootstraps_from_landed_dimension_files(lake):
    write_landing_files(
        lake.landing(CUSTOMERS),
        {"1.csv": "customer_id,customer_name,city\n1,kiosk,NewDelhi"},
    )
    run_dimensions_job(lake)
    write_landing_files(
        lake.landing(CUSTOMERS),
        {"0.csv": "CITY,customer_id,customer_name\nHyderbad,1,gym"},
    )
    write_landing_files(
        lake.landing(PRODUCTS),
        {"1.csv": "product_id,product_name,category\n20,Bar,energy bars"},
    )
    run_dimensions_job(lake)
    assert row_multiset(
        lake.silver_customers().read().select("customer")
    ) == row_multiset([("Gym-Hyderabad",)])
    assert row_multiset(
        lake.silver_products().read().select("division")
    ) == row_multiset([("Nutrition Bars",)])


def test_gold_jobs_reject_duplicate_dimension_keys(shop):
    shop.silver_products().append(shop.silver_products().read())
    for job in (run_gold_job, run_gold_lines_job):
        with pytest.raises(DuplicateKeyError, match="product dimension"):
            job(shop)


def test_append_orders_does_not_create_quarantine_without_rejects(lake):
    silver = lake.table("silver", "simple")
    quarantine = lake.table("silver", "simple_quarantine")
    append_orders(
        bronze("raw_orders", [("A", "never", "1", None, "1")]), silver, quarantine
    )
    assert (
        silver.read().count() == 1 and "is_valid_customer" not in silver.read().columns
    )
    assert not quarantine.exists()


def test_pricing_job_overwrites_owned_tables_and_upserts_parent_table(lake):
    lake.silver_products().overwrite(
        make_df("product_id string, product_code string", [("1", "new")])
    )
    schema = "product_id string, product_code string, year string, price_inr double, owner string"
    parent_rows = [
        ("1", "old", "2024", 7.0, "parent"),
        ("1", "old", "2025", 8.0, "parent"),
    ]
    lake.parent_prices().overwrite(make_df(schema, parent_rows))
    header = "product_id,month,gross_price\n"
    write_landing_files(
        lake.landing(PRICES),
        {"a.csv": header + "1,2025/03/01,10000000", "b.csv.bak": header + "1,,"},
    )
    with stopped_before_publishing(lake.parent_prices()):
        run_pricing_job(lake)
    write_landing_files(lake.landing(PRICES), {"c.csv": header + "1,2026/01/01,-9"})
    owned_tables = (lake.bronze(PRICES), lake.silver_prices(), lake.price_history())
    for _ in range(2):
        run_pricing_job(lake)
        assert row_multiset(lake.parent_prices().read()) == row_multiset(
            [
                parent_rows[0],
                ("1", "new", "2025", 1e7, "parent"),
                ("1", "new", "2026", 9.0, None),
            ]
        )
    for table in owned_tables:
        assert table.read().count() == 2
        changes_df = table.changes(since=1, view=lambda df: df.drop("read_timestamp"))
        assert row_multiset(changes_df.select("change_type", "copies")) == row_multiset(
            [("insert", 1)]
        )


def test_empty_price_file_clears_bronze_and_preserves_parent_table(lake):
    lake.silver_products().overwrite(
        make_df("product_id string, product_code string", [("1", "c")])
    )
    lake.bronze(PRICES).append(bronze("raw_prices", [("1", "2025/03/01", "4")]))
    write_landing_files(
        lake.landing(PRICES), {"a.csv": "product_id,month,gross_price\n"}
    )
    for from_bronze, expected_bronze_count in ((True, 1), (False, 0)):
        run_pricing_job(lake, from_bronze)
        assert lake.bronze(PRICES).read().count() == expected_bronze_count
        assert row_multiset(lake.parent_prices().read()) == row_multiset(
            [("1", "c", "2025", 4.0)]
        )
