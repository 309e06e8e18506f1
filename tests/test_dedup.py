"""Tests for deduplication by key and uniqueness validation."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.operators.dedup import (
    DuplicateKeyError,
    first_by,
    latest_by,
    require_unique,
)
from tests.helpers import row_multiset, make_df

small = st.none() | st.integers(0, 2)


def test_latest_by_keeps_latest_row_and_first_by_keeps_earliest():
    df = make_df(
        "id string, sent string, note string",
        [("A", "09:00", "old"), ("A", "17:30", "new")],
    )
    assert row_multiset(latest_by(df, ["id"], ["sent"])) == row_multiset(
        [("A", "17:30", "new")]
    )
    assert row_multiset(first_by(df, ["id"], ["sent"])) == row_multiset(
        [("A", "09:00", "old")]
    )


@given(st.lists(st.tuples(small, small, small), min_size=8), st.integers(1, 4))
def test_latest_by_is_independent_of_row_order_and_partitioning(rows, num_partitions):
    def sort_key(row):
        return [-1 if value is None else value for value in (row[2], row[1])]

    expected = {row[0]: row for row in sorted(rows, key=sort_key)}
    df = make_df("key int, other int, version int", rows).repartition(num_partitions)
    assert row_multiset(latest_by(df, ["key"], ["version"])) == row_multiset(
        expected.values()
    )


def test_latest_by_supports_dotted_column_names_and_key_only_schemas():
    df = make_df("key int, `a.b` int", [(1, 1), (1, 2), (1, 2)])
    assert row_multiset(latest_by(df, ["key"], [])) == row_multiset([(1, 2)])
    assert row_multiset(latest_by(df.select("key"), ["key"], [])) == row_multiset(
        [(1,)]
    )


def test_require_unique_reports_duplicate_key():
    require_unique(make_df("id int", [(1,), (None,)]), ["id"], "shops")
    with pytest.raises(DuplicateKeyError, match="shops.*'id': 7"):
        require_unique(make_df("id int", [(1,), (7,), (7,)]), ["id"], "shops")
