"""Small synthetic test extracts with a high rate of edge-case values and ties."""

import csv
import io
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from larder.sources.extracts import EXTRACT_SCHEMAS, extract_path
from tests.helpers import ORDER_HEADER, arrow_table

CUSTOMER_IDS = [1, 2, 3, 7, 10, 11, 12, 13, 14, -5, 5_000_000_000, None]
CUSTOMER_ID_STRINGS = [*"1112237", "10", "11", "007", "5000000000", "9" * 25, "404"]
BAD_CUSTOMER_ID_STRINGS = [None, "", "7\n", " 7", "٧", "WALK-IN"]
CUSTOMER_NAMES = [
    "  corner  shop ",
    "CORNER SHOP",
    "corner shap",
    "\tcafé o'neil",
    "cafe o'neil",
    "भंडार",
    "भंडा",
    "x" * 300,
    "  ",
    "",
    None,
]
CITIES = [
    "Bengaluru",
    "Bengalore",
    "NewDheli",
    "Hyderabad",
    "hydrabad ",
    "Bèngaluru",
    "",
    None,
]
PRODUCT_IDS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "6",
    "10",
    "TMP-1",
    "é",
    "\U0001f36b",
    "Ａ",
    "",
    None,
]
PRODUCT_NAMES = [
    "PROTIEN bar (25g)",
    "Protein bar (25g)",
    "Oat (Box (65g))",
    "Mix (1\n2) (3)",
    "Tin (40g",
    ") (",
    "",
    None,
]
CATEGORIES = [
    "protien bars",
    "ENERGY BARS",
    "granola & cereals",
    " Other",
    "misc",
    "",
    None,
]
QUANTITIES = ["1", "2", "10", "10.0", " 3 ", "0.5", "007", "4000"]
BAD_QUANTITIES = [
    None,
    "",
    "0",
    "0.0",
    "-3",
    "NaN",
    "1e3",
    "5.",
    ".5",
    "3\n",
    "\t3",
    "10d",
]
DATE_FORMATS = [
    "%Y/%m/%d",
    "%d-%m-%Y",
    "%d/%m/%Y",
    "%B %d, %Y",
    "%A, %B %d, %Y",
    " %a. %d/%m/%Y",
]
BAD_DATES = [
    None,
    "",
    "2025-07-01",
    "31/02/2025",
    "2025/7/1",
    "Jul 01, 2025",
    "0000/01/01",
    "Sunday",
]
PRICES = [
    "10",
    "10.0",
    "12.5",
    "-12.5",
    "15",
    "20",
    "0",
    "-0",
    "1250",
    "0.01",
    "10000000",
]
BAD_PRICES = [None, "", "unknown", "1e3", "+4", " 7 ", "1,200"]
MONTH_FORMATS = ["%Y/%m/%d", "%d/%m/%Y", "%Y-%m-%d", "%d-%m-%Y", "%Y-%m-15", "%b-%y"]

DAYS = [
    date(2023, 12, 31) + timedelta(days)
    for days in (0, 1, 7, 28, 60, 366, 367, 425, 700)
]
READ_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 6, 30, 23, 59, 59, 999_999),
    datetime(2025, 7, 1),
    datetime(2025, 7, 4, 12),
    datetime(2099, 1, 1),
]


def generate_edge_case_extracts(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for each extract, keyed by extract name."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_corrupt(value: object, bad_values: list) -> object:
        return value if rng.random() < 0.85 else choice(bad_values)

    def make_order() -> tuple:
        date_str = choice(DAYS).strftime(choice(DATE_FORMATS))
        return (
            maybe_corrupt(choice(["A", "A-1", "B", "C", "D", "E", "é", ""]), [None]),
            maybe_corrupt(
                choice([date_str, date_str.upper(), date_str.lower()]), BAD_DATES
            ),
            maybe_corrupt(choice(CUSTOMER_ID_STRINGS), BAD_CUSTOMER_ID_STRINGS),
            maybe_corrupt(choice(PRODUCT_IDS), ["88888888", "404", "1-1"]),
            maybe_corrupt(choice(QUANTITIES), BAD_QUANTITIES),
        )

    def make_price() -> tuple:
        month = maybe_corrupt(
            choice(DAYS).replace(day=1).strftime(choice(MONTH_FORMATS)), [None, ""]
        )
        return (
            maybe_corrupt(choice(PRODUCT_IDS[1:]), ["404"]),
            month,
            maybe_corrupt(choice(PRICES), BAD_PRICES),
        )

    def make_bronze_rows(rows: list[tuple]) -> list[tuple]:
        bronze_rows = [
            (
                *row,
                choice(READ_TIMES),
                choice(["a.csv", "b.csv", "é.csv"]),
                choice([1, 2]),
            )
            for row in rows
        ]
        return bronze_rows + bronze_rows[::9]

    def make_csv_file(
        name: str, header: str, rows: list[tuple], line_ending: str = "\n"
    ) -> tuple:
        buffer = io.StringIO()
        ragged_rows = [
            maybe_corrupt(row, [row[:2], (*row, "surplus"), ()]) for row in rows
        ]
        csv.writer(buffer, lineterminator=line_ending).writerows(
            row
            for row in ragged_rows
            if not any("\n" in (value or "") for value in row)
        )
        return name, choice(READ_TIMES[:2]), header + line_ending + buffer.getvalue()

    def make_promo_order() -> tuple:
        return (
            *make_order()[::-1],
            choice([None, "2,FOR,1", 'THE "BIG" ONE', "back\\slash"]),
            "note",
        )

    redelivered_orders = [make_order() for _ in range(4)]
    reversed_header = (
        ",".join(ORDER_HEADER.split(",")[::-1]) + ",Promo_Code,delivery_note"
    )
    price_header = "product_id,month,gross_price"
    paths = [
        f"{directory}/{name}"
        for directory in ("orders", "orders/late", "pricing", "Orders", "returns")
        for name in ("1.parquet", "2.parquet", "3.PARQUET", "_SUCCESS")
    ]
    return {
        "raw_orders": make_bronze_rows([make_order() for _ in range(900)])
        + [(*row, READ_TIMES[1], "first.csv", 9) for row in redelivered_orders]
        + [
            (*row, READ_TIMES[2], "again.csv", 9)
            for row in reversed(redelivered_orders)
        ]
        + [
            (*row, READ_TIMES[2], "longer.csv", 9)
            for row in [*redelivered_orders, redelivered_orders[0]]
        ],
        "raw_customers": make_bronze_rows(
            [
                (choice(CUSTOMER_IDS), choice(CUSTOMER_NAMES), choice(CITIES))
                for _ in range(50)
            ]
            + [
                (100 + index, choice(CUSTOMER_NAMES), choice(CITIES[:4]))
                for index in range(30)
            ]
        ),
        "city_fixes": [
            (choice(CUSTOMER_IDS), choice(["Pune", "Agra", "", None]))
            for _ in range(12)
        ],
        "customer_updates": make_bronze_rows(
            [
                (choice([*CUSTOMER_IDS[4:], 99]), choice(CITIES), choice(["gym", None]))
                for _ in range(16)
            ]
        ),
        "raw_products": make_bronze_rows(
            [
                (choice(PRODUCT_IDS), choice(PRODUCT_NAMES), choice(CATEGORIES))
                for _ in range(26)
            ]
        ),
        "raw_prices": make_bronze_rows([make_price() for _ in range(130)]),
        "parent_prices": [
            ("2", None, "2024", 0.0),
            ("2", "ab", "2022", 5.0),
            ("77", "c", "2025", 1.0),
        ],
        "order_files": [
            make_csv_file("plain.csv", ORDER_HEADER, [make_order() for _ in range(60)]),
            make_csv_file(
                "100% a+b é.csv",
                "\N{BYTE ORDER MARK}" + ORDER_HEADER.upper(),
                [make_order() for _ in range(30)],
                "\r\n",
            ),
            make_csv_file(
                "promo [1].csv",
                reversed_header,
                [make_promo_order() for _ in range(60)],
            ),
            make_csv_file(
                "twice.csv",
                f"{ORDER_HEADER},order_qty,,a.b",
                [(*row, "9", "x", "y") for row in redelivered_orders],
            ),
            ("header.csv", READ_TIMES[0], ORDER_HEADER + ",unused"),
            ("empty.csv", READ_TIMES[0], ""),
        ],
        "price_files": [
            make_csv_file(
                name,
                price_header,
                [make_price() for _ in range(25)],
                choice(["\n", "\r\n"]),
            )
            for name in ("a.csv", "b c.csv", "c.CSV", "d.csv.bak")
        ]
        + [
            (
                "typed.csv",
                READ_TIMES[0],
                f"{price_header}\n2,2025-01-01,1\n3,2025-02-01,1.5",
            ),
            ("short.csv", READ_TIMES[0], f"{price_header}\n{'9' * 19}\n"),
            ("header.csv", READ_TIMES[0], price_header),
        ],
        "staged_files": [
            (path, 10, choice("xy"), READ_TIMES[0])
            for path in [*paths, "orders.parquet"]
        ],
        "load_log": [
            (
                load_id,
                choice(["orders", "ORDERS", "Pricing", "orders "]),
                choice(paths),
                choice("xy"),
                READ_TIMES[3]
                - timedelta(hours=choice([0, 3, 6, 9]), microseconds=choice([0, 0, 1])),
                choice(["loaded", "failed"]),
                choice([5, None]),
                choice([True, False]),
                choice([None, "two\nlines"]),
            )
            for load_id in range(70)
        ],
    }


def write_extracts(data_dir: Path, rows_by_extract: Mapping[str, list[tuple]]) -> str:
    """Write each extract as a two-file Parquet directory, empty if not in ``rows_by_extract``."""
    for name, schema in EXTRACT_SCHEMAS.items():
        table_dir = Path(extract_path(str(data_dir), name))
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                arrow_table(schema, rows_by_extract.get(name, [])[part::2]),
                table_dir / f"{part}.parquet",
            )
    return str(data_dir)
