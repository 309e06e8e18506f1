"""Tests for dimension lookups, anti joins and as-of joins."""

from datetime import date

from hypothesis import given
from hypothesis import strategies as st

from larder.operators.joins import as_of_join, join_dimension, without_keys
from tests.helpers import row_multiset, make_df

keys = st.none() | st.integers(0, 2)
days = st.dates(date(2024, 11, 1), date(2025, 3, 1)) | st.sampled_from(
    [date(1990, 1, 1), date(2025, 1, 1), date(2999, 6, 1), date(9999, 12, 31)]
)


def test_join_dimension_fills_unmatched_and_null_values_but_not_empty_strings():
    fact_df = make_df("id int", [(1,), (1,), (2,), (3,), (None,)])
    dimension_df = make_df(
        "id int, name string", [(1, ""), (2, None), (None, "nobody")]
    )
    joined_df = join_dimension(fact_df, dimension_df, ["id"], {"name": "?"})
    assert row_multiset(joined_df) == row_multiset(
        [(1, ""), (1, ""), (2, "?"), (3, "?"), (None, "?")]
    )


def test_without_keys_treats_nulls_as_equal():
    df = make_df("id int", [(1,), (2,), (None,)])
    assert row_multiset(
        without_keys(df, make_df("id int", [(None,), (2,)]), ["id"])
    ) == row_multiset([(1,)])


@given(
    st.lists(st.tuples(keys, st.none() | days), min_size=20),
    st.sets(st.tuples(keys, days), min_size=6),
)
def test_as_of_join_matches_brute_force_search(rows, history):
    def get_latest_effective_date(key, day):
        has_key_and_date = key is not None and day is not None
        return max(
            (
                since
                for k, since in history
                if has_key_and_date and k == key and since <= day
            ),
            default=None,
        )

    joined_df = as_of_join(
        make_df("key int, day date", rows),
        make_df("key int, since date", history),
        ["key"],
        "day",
        "since",
    )
    assert row_multiset(joined_df) == row_multiset(
        (key, day, get_latest_effective_date(key, day)) for key, day in rows
    )
