"""Tests for declarative data quality checks."""

import logging

import pytest

from larder.operators.checks import (
    Check,
    ChecksFailedError,
    check_report,
    enforce_checks,
    find_violations,
)
from tests.helpers import row_multiset, make_df


@pytest.fixture
def tables():
    return {
        "shops": make_df("id int", [(1,), (2,)]),
        "sales": make_df(
            "id int", [(1,), (1,), (1,), (9,), (9,), (None,), (None,), (None,), (None,)]
        ),
    }


CHECKS = [
    Check("shops", "id", "unique"),
    Check("sales", "id", "unique"),
    Check("sales", "id", "not_null"),
    Check("sales", "id", "relationships", parent="shops", severity="warn"),
]


def test_unique_check_counts_values_and_other_checks_count_rows(tables):
    assert row_multiset(check_report(tables, CHECKS)) == row_multiset(
        [
            ("shops", "id", "unique", "fail", 0, "pass"),
            ("sales", "id", "unique", "fail", 2, "fail"),
            ("sales", "id", "not_null", "fail", 4, "fail"),
            ("sales", "id", "relationships", "warn", 2, "warn"),
        ]
    )


def test_find_violations_returns_values_with_row_counts(tables):
    violations = find_violations(tables, CHECKS).select(
        "check_name", "value", "row_count"
    )
    assert row_multiset(violations) == row_multiset(
        [
            ("unique", "1", 3),
            ("unique", "9", 2),
            ("not_null", None, 4),
            ("relationships", "9", 2),
        ]
    )


def test_enforce_checks_logs_warnings_and_raises_only_on_failures(tables, caplog):
    with caplog.at_level(logging.WARNING):
        enforce_checks(check_report(tables, [CHECKS[0], CHECKS[3]]))
    assert "relationships on sales.id: 2 failures" in caplog.text
    with pytest.raises(ChecksFailedError, match="not_null on sales.id"):
        enforce_checks(check_report(tables, [CHECKS[2]]))


@pytest.mark.parametrize(
    "fields",
    [
        {"name": "uniqe"},
        {"name": "relationships"},
        {"name": "unique", "severity": "error"},
    ],
)
def test_invalid_check_definition_is_rejected(fields):
    with pytest.raises(ValueError):
        Check("sales", "id", **fields)
