"""Verify that each query with reference SQL returns exactly the same rows as DuckDB."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from larder.queries import find_queries
from tests.comparison import SPECS, assert_same_rows, run_reference_sql
from tests.helpers import physical_plan

QUERIES = find_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|collect_list|collect_set"
)
# The only collect_list used by any job. Its size is bounded by the number of years.
ALLOWED_YEARLY_PRICE_COLLECT = "collect_list(struct(year"

# Estimation and data layout queries have no single correct result, so tests check their
# properties instead.
QUERIES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_quantity_quantiles",
    "category_suggestions",
    "clustered_orders",
    "customer_segments",
    "demand_forecast",
    "zorder_gold",
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle.

    The physical plans of intermediate writes and final results are checked for unscalable
    operators.
    """
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = physical_plan(writer._df).replace(ALLOWED_YEARLY_PRICE_COLLECT, "")
        assert not re.search(UNSCALABLE_OPERATORS, plan)
        write_parquet(writer, path)

    def compare_with_reference(query_name: str, dataset: str) -> None:
        result_df = QUERIES[query_name](spark, data_dirs[dataset])
        assert_same_rows(result_df, run_reference_sql(query_name, data_dirs[dataset]))
        assert not re.search(UNSCALABLE_OPERATORS, physical_plan(result_df))

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        pool = ThreadPoolExecutor(4)
        yield {
            case: pool.submit(compare_with_reference, *case) for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_equals_its_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, data_dirs, name):
    assert name not in SPECS
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []
