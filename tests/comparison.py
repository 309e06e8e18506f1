"""Compare Spark results with reference results computed by DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.sources.extracts import EXTRACT_SCHEMAS, extract_path
from larder.sql_specs import LIBRARY_FOLDER, SqlSpecs

SPECS = SqlSpecs(LIBRARY_FOLDER)


def run_reference_sql(name: str, data_dir: str, specs: SqlSpecs = SPECS) -> pa.Table:
    """Run the named SQL statement in DuckDB, with each extract registered as a view."""
    with duckdb.connect() as connection:
        for extract in EXTRACT_SCHEMAS:
            path = Path(extract_path(data_dir, extract))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(extract)
        return connection.sql(specs.statement(name)).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in expected.column_names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in [*exact_columns, *float_columns]]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        matches = pc.equal(actual[name].is_null(), expected[name].is_null()).to_numpy()
        if name in float_columns:
            values = (actual[name].to_numpy(), expected[name].to_numpy())
            matches = matches & np.isclose(
                *values, rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            matches = (
                matches
                & pc.equal(actual[name], expected[name]).fill_null(True).to_numpy()
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert matches.all(), (
            name,
            [table.take(mismatches).to_pylist() for table in (actual, expected)],
        )
