"""Tests for upserts and change feeds."""

from hypothesis import given
from hypothesis import strategies as st

from larder.operators.merge import (
    compute_change_feed,
    compute_keyless_change_feed,
    upsert,
)
from tests.helpers import row_multiset, make_df

SCHEMA = "k int, v int"
KEYED_ROWS = st.dictionaries(
    st.none() | st.integers(0, 6), st.none() | st.integers(0, 1), min_size=3
)


def test_upsert_evolves_schema_and_overwrites_with_source_nulls():
    target_df = make_df(
        "k int, v string, kept string",
        [(1, "old", "x"), (2, "old", "y"), (None, "old", "z")],
    )
    source_df = make_df(
        "added int, V string, k int", [(7, None, 1), (8, "new", 3), (9, "new", None)]
    )
    merged_df = upsert(target_df, source_df, ["k"])
    assert merged_df.columns == ["k", "v", "kept", "added"]
    assert row_multiset(merged_df) == row_multiset(
        [
            (1, None, "x", 7),
            (2, "old", "y", None),
            (3, "new", None, 8),
            (None, "new", "z", 9),
        ]
    )


def test_upsert_updates_only_the_listed_columns_but_inserts_whole_rows():
    schema = "k int, price int, owner string"
    target_df = make_df(schema, [(1, 1, "them")])
    source_df = make_df(schema, [(1, 2, "us"), (2, 3, "us")])
    assert row_multiset(upsert(target_df, source_df, ["k"], ["price"])) == row_multiset(
        [(1, 2, "them"), (2, 3, "us")]
    )


@given(KEYED_ROWS, KEYED_ROWS)
def test_upsert_matches_dict_update_and_is_idempotent(target, source):
    source_df = make_df(SCHEMA, source.items())
    merged_df = upsert(make_df(SCHEMA, target.items()), source_df, ["k"])
    assert (
        row_multiset(merged_df)
        == row_multiset(upsert(merged_df, source_df, ["k"]))
        == row_multiset((target | source).items())
    )


@given(KEYED_ROWS, KEYED_ROWS)
def test_change_feed_is_minimal_diff_between_snapshots(before, after):
    removed = before.items() - after.items()
    added = after.items() - before.items()
    expected = [
        (k, v, "update_preimage" if k in after else "delete") for k, v in removed
    ]
    expected += [
        (k, v, "update_postimage" if k in before else "insert") for k, v in added
    ]
    changes_df = compute_change_feed(
        make_df(SCHEMA, before.items()), make_df(SCHEMA, after.items()), ["k"]
    )
    assert row_multiset(changes_df) == row_multiset(expected)


def test_keyless_change_feed_counts_duplicate_rows():
    before_df = make_df("v int", [(1,), (1,), (1,), (2,), (None,)])
    after_df = make_df("v int", [(1,), (2,), (None,), (None,)])
    assert row_multiset(
        compute_keyless_change_feed(before_df, after_df)
    ) == row_multiset([(1, "delete", 2), (None, "insert", 1)])
