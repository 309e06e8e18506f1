"""Check that column expressions parse valid input and return null, not an error, for bad input."""

from collections.abc import Callable
from datetime import date, timedelta

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.dates import parse_date, strip_weekday
from larder.functions.numbers import magnitude, positive_number
from larder.functions.text import is_digits, parenthesised, shape_of, wide_hash
from larder.plans.orders import ORDER_DATE_FORMATS
from tests.helpers import make_df, session_settings


def assert_maps(expression: Callable[[Column], Column], expected: dict) -> None:
    df = make_df("text string", [(text,) for text in expected])
    assert dict(df.select("text", expression(F.col("text"))).collect()) == expected


def order_date(text: Column) -> Column:
    return parse_date(strip_weekday(text), ORDER_DATE_FORMATS)


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request):
    with session_settings({"spark.sql.ansi.enabled": request.param}):
        yield


def test_order_dates_parse_in_all_supported_formats():
    date_strings = [
        "2025/07/01",
        "01-07-2025",
        "01/07/2025",
        "July 01, 2025",
        "JULY 01, 2025",
    ]
    date_strings += [
        "Tuesday, July 01, 2025",
        "tues. july 01, 2025",
        " TUE 01/07/2025",
        "Tue01-07-2025",
    ]
    assert_maps(order_date, dict.fromkeys(date_strings, date(2025, 7, 1)))
    assert_maps(
        order_date, {"29/02/2024": date(2024, 2, 29), "0001/01/01": date(1, 1, 1)}
    )


def test_unsupported_formats_and_invalid_dates_return_null():
    invalid = [
        "2025-07-01",
        "2025/7/1",
        "July 1, 2025",
        "Jul 01, 2025",
        "01-07/2025",
        "29/02/2025",
    ]
    invalid += [
        " 2025/07/01",
        "2025/07/01 ",
        "2025/07/01\n",
        "2025/07/01 10:30",
        "0000/01/01",
        "",
        None,
    ]
    assert_maps(order_date, dict.fromkeys(invalid))


def test_parse_date_supports_custom_formats():
    assert_maps(
        lambda text: parse_date(text, ["MMM d, yyyy"]),
        {"Jul 1, 2025": date(2025, 7, 1)},
    )
    formats = ["M/d/yyyy", "d MMMM yyyy", "yyyyMMdd", "yyyy.M.d"]
    valid = ["7/1/2025", "07/01/2025", "1 july 2025", "20250701", "2025.7.01"]
    invalid = ["13/1/2025", "7/0/2025", "31 June 2025", "2025x7x1"]
    expected = dict.fromkeys(valid, date(2025, 7, 1)) | dict.fromkeys(invalid)
    assert_maps(lambda text: parse_date(text, formats), expected)
    with pytest.raises(ValueError, match="HH"):
        parse_date(F.col("text"), ["yyyy-MM-dd HH"])
    with pytest.raises(ValueError, match="one year, month and day"):
        parse_date(F.col("text"), ["yyyy-MM"])


def test_every_date_in_leap_year_round_trips():
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    formats = ["%Y/%m/%d", "%d-%m-%Y", "%d/%m/%Y", "%B %d, %Y", "%A, %B %d, %Y"]
    assert_maps(order_date, {day.strftime(fmt): day for day in days for fmt in formats})


def test_positive_number_accepts_only_positive_plain_decimals():
    assert_maps(positive_number, {"10": 10.0, "10.0": 10.0, " 0.5 ": 0.5, "007": 7.0})
    invalid = [
        "0",
        "0.00",
        "-3",
        "+3",
        "1e3",
        "NaN",
        "10d",
        "5.",
        ".5",
        "3\n",
        "\t3",
        "٣",
        "",
        None,
    ]
    assert_maps(positive_number, dict.fromkeys(invalid))


def test_magnitude_returns_absolute_value_of_plain_decimals():
    assert_maps(
        magnitude,
        {"12.5": 12.5, "-3": 3.0, "10000000": 1e7, "0.0005": 0.0005, "-0": 0.0},
    )
    assert_maps(
        magnitude, dict.fromkeys(["1e3", "+4", ".5", " 7 ", "1,200", "unknown", None])
    )


def test_is_digits_rejects_newlines_and_non_ascii_digits():
    invalid = dict.fromkeys(["123\n", " 12", "12a", "١٢", "", None], False)
    assert_maps(is_digits, {"123": True, "007": True, **invalid})


def test_parenthesised_extracts_text_from_first_parentheses():
    assert_maps(
        parenthesised,
        {
            "a (1) (2)": "1",
            "a (b (c))": "b (c",
            "a (1": "",
            ") (x\ny)": "x\ny",
            "a": "",
            None: None,
        },
    )


def test_shape_of_masks_only_ascii_letters_and_digits():
    assert_maps(shape_of, {"Oct-25 é٣\t": "aaa-99 é٣\t", "": "", None: None})


def test_wide_hash_distinguishes_null_positions_and_column_boundaries():
    df = make_df(
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), ("xy", "")],
    )
    assert df.select(*wide_hash(F.col("a"), F.col("b"))).distinct().count() == 5
