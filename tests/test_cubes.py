"""Subtotals with an exact distinct count."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators.cubes import cube_with_distinct_count
from tests.helpers import row_multiset, make_df

labels = st.sampled_from(["", "a", "b", "ab"])


@given(
    st.lists(
        st.tuples(st.integers(0, 9), labels, labels, st.integers(-3, 3)), min_size=20
    )
)
def test_cube_equals_the_one_that_copies_every_row(rows):
    sales = make_df("sale int, x string, y string, amount int", rows)
    cube = cube_with_distinct_count(
        sales, ["x", "y"], {"amount": F.sum("amount")}, "sale"
    )
    assert row_multiset(cube) == row_multiset(
        sales.cube("x", "y").agg(F.sum("amount"), F.count_distinct("sale"))
    )
