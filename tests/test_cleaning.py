"""Tests for the cleaning rules, using small inputs that are easy to verify by hand."""

import hashlib
from datetime import date

from larder.plans.customers import clean_customers
from larder.plans.gold import wide_lines, wide_orders
from larder.plans.marts import build_fact
from larder.plans.orders import (
    clean_orders,
    distinct_orders,
    split_valid_and_quarantined,
    validated_lines,
)
from larder.plans.prices import clean_prices, select_yearly_prices
from larder.plans.products import clean_products
from larder.sources.extracts import EXTRACT_SCHEMAS
from tests.helpers import row_multiset, bronze, make_df, ingest_metadata

JULY_1 = date(2025, 7, 1)


def test_rows_with_valid_quantity_go_to_silver_or_quarantine_with_first_failure_reason():
    rows = [
        ("ok", "2025/07/01", "1", "P", "2"),
        ("null customer", "never", None, None, "2"),
        ("line break", "2025/07/01", "1\n", "P", "2"),
        ("iso date", "2025-07-01", "1", None, "2"),
        ("no product", "2025/07/01", "1", None, "2"),
        ("no quantity", "never", None, None, "abc"),
    ]
    silver, quarantined = split_valid_and_quarantined(
        validated_lines(bronze("raw_orders", rows))
    )
    assert row_multiset(silver) == row_multiset(
        [("ok", JULY_1, "1", "P", 2.0, *ingest_metadata())]
    )
    assert dict(quarantined.select("order_id", "reason").collect()) == {
        "null customer": "bad_customer",
        "line break": "bad_customer",
        "iso date": "bad_date",
        "no product": "missing_key",
    }


def test_clean_orders_keeps_latest_valid_version_of_each_line():
    rows = [
        ("A", "2025/07/01", "1", "P", "99", *ingest_metadata(0, "z.csv")),
        ("A", "01-07-2025", "1", "P", "9", *ingest_metadata(1)),
        ("A", "01/07/2025", "1", "P", "10", *ingest_metadata(1)),
        ("A", "01/07/2025", "WALK-IN", "P", "1", *ingest_metadata(2)),
        ("A", "01/07/2025", "1", "Q", "3", *ingest_metadata(0)),
    ]
    silver = clean_orders(make_df(EXTRACT_SCHEMAS["raw_orders"], rows))
    assert dict(silver.select("product_id", "order_qty").collect()) == {
        "P": 10.0,
        "Q": 3.0,
    }


def test_distinct_orders_deduplicates_reformatted_rows_but_keeps_corrections():
    rows = [
        ("A", "2025/07/01", None, "P", "10"),
        ("A", "July 01, 2025", None, "P", "10.0"),
        ("A", "2025/07/01", "1", "P", "10"),
    ]
    deduplicated = distinct_orders(bronze("raw_orders", rows))
    assert row_multiset(
        deduplicated.select("customer_id", "is_valid_customer")
    ) == row_multiset([(None, False), ("1", True)])


def test_customers_are_normalized_and_city_fixes_apply_only_to_missing_cities():
    rows = [
        (1, "  o'NEIL-smith  café ", "Bengalore"),
        (2, None, "bengaluru"),
        (3, "x", None),
        (None, "", ""),
    ]
    city_fixes = make_df(
        EXTRACT_SCHEMAS["city_fixes"],
        [(1, "Agra"), (3, "Pune"), (3, "Goa"), (None, "Agra")],
    )
    customers = clean_customers(bronze("raw_customers", rows), city_fixes)
    assert dict(customers.select("customer_id", "customer").collect()) == {
        "1": "O'neil-smith  Café-Bengaluru",
        "2": "Unknown",
        "3": "X-Goa",
        None: "-Unknown",
    }
    without_fixes = clean_customers(bronze("raw_customers", rows))
    assert without_fixes.filter("customer_id = '3'").first().city is None


def test_product_typos_are_corrected_before_hashing_and_classification():
    rows = [("1", "PROTIEN Bar (25g)", "protien BARS"), ("TMP-2", None, " Energy Bars")]
    product_code = hashlib.sha256(b"Protein Bar (25g)").hexdigest()
    assert row_multiset(clean_products(bronze("raw_products", rows))) == row_multiset(
        [
            (
                "1",
                product_code,
                "Protein Bar (25g)",
                "25g",
                "Protein Bars",
                "Nutrition Bars",
                True,
                *ingest_metadata(),
            ),
            (
                "TMP-2",
                None,
                None,
                None,
                " Energy Bars",
                "Other",
                False,
                *ingest_metadata(),
            ),
        ]
    )


def test_yearly_price_prefers_latest_nonzero_price():
    rows = [
        ("1", "2024/01/01", "50"),
        ("1", "01/06/2024", "-12"),
        ("1", "2024-06-01", "11"),
        ("1", "01-12-2024", "unknown"),
        ("1", "2025/01/01", "0"),
        ("1", "Jan-26", "99"),
        ("unknown", "2024/01/01", "5"),
    ]
    products = make_df(
        "product_id string, product_code string", [("1", "c"), (None, "d")]
    )
    prices = clean_prices(bronze("raw_prices", rows), products)
    assert (prices.count(), prices.filter("price_imputed").count()) == (6, 1)
    assert row_multiset(select_yearly_prices(prices)) == row_multiset(
        [("1", "c", "2024", 12.0), ("1", "c", "2025", 0.0)]
    )


def test_gold_keeps_unmatched_lines_and_fills_defaults():
    rows = [("A", "2025/07/01", "007", "10", "1"), ("A", "2025/07/01", "7", "9", "2")]
    orders = clean_orders(bronze("raw_orders", rows))
    customers = clean_customers(bronze("raw_customers", [(7, "", None)]))
    products = clean_products(bronze("raw_products", [("9", "Bar", None)]))
    unmatched = (
        "A",
        JULY_1,
        "007",
        "10",
        1.0,
        "Unassigned",
        *["Unknown"] * 2,
        *["Unassigned"] * 3,
    )
    matched = (
        "A",
        JULY_1,
        "7",
        "9",
        2.0,
        "",
        "Unknown",
        "India",
        "Bar",
        "Unassigned",
        "Other",
    )
    assert row_multiset(wide_lines(orders, customers, products)) == row_multiset(
        [unmatched, matched]
    )
    assert row_multiset(wide_orders(orders, customers, products)) == row_multiset(
        [unmatched]
    )


def test_fact_joins_prices_on_exact_order_year():
    rows = [("A", "2025/07/01", "1", "P", "2"), ("A", "2024/07/01", "1", "P", "2")]
    prices = make_df(
        "product_id string, year string, price_inr double", [("P", "2025", 1.5)]
    )
    fact = build_fact(clean_orders(bronze("raw_orders", rows)), prices)
    assert row_multiset(fact.select("order_line_id", "revenue")) == row_multiset(
        [("A-P", 3.0), ("A-P", None)]
    )
