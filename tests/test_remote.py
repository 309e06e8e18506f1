"""Tests for copying exports to a remote warehouse, faked with a directory of text files."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from larder.warehouse.export import export
from larder.warehouse.remote import Connection, IncompleteCopyError, run_push_job
from larder.warehouse.settings import SOURCE_SCHEMAS, MissingSettingsError
from tests.helpers import make_df

# Dummy URL and credentials, used only for testing.
ENVIRONMENT = {
    "LARDER_REMOTE_URL": "jdbc:example://warehouse.invalid",
    "LARDER_REMOTE_USER": "loader",
    "LARDER_REMOTE_PASSWORD": "made-up",
}


def make_folder_data_source() -> type[DataSource]:
    """Return a data source class that stores each table in its own directory.

    The classes are defined locally so that Spark pickles them by value.
    """

    class FolderWriter(DataSourceWriter):
        def __init__(self, table_dir: Path, copies: int) -> None:
            self.table, self.copies = table_dir, copies

        def write(self, rows):
            lines = "".join(f"{row.asDict()}\n" for row in rows)
            (self.table / uuid.uuid4().hex).write_text(lines * self.copies)
            return WriterCommitMessage()

    class RowCountReader(DataSourceReader):
        def __init__(self, table_dir: Path) -> None:
            self.table = table_dir

        def read(self, partition):
            yield (sum(file.read_text().count("\n") for file in self.table.glob("*")),)

    class FolderWarehouse(DataSource):
        def schema(self):
            return "row_total bigint"

        def reader(self, schema):
            return RowCountReader(
                Path(self.options["folder"], self.options["query"].split()[-1])
            )

        def writer(self, schema, overwrite):
            table_dir = Path(self.options["folder"], self.options["dbtable"])
            table_dir.mkdir(exist_ok=True)
            for file in table_dir.iterdir() if overwrite else ():
                file.write_text("")
            return FolderWriter(table_dir, int(self.options["copies"]))

    return FolderWarehouse


def test_connection_loads_from_environment_and_hides_password():
    connection = Connection.from_environment(
        {**ENVIRONMENT, "LARDER_REMOTE_OPTION_ROLE": "writer"}
    )
    assert (connection.format, connection.options["role"]) == ("jdbc", "writer")
    assert "made-up" not in repr(connection)
    with pytest.raises(MissingSettingsError, match="_URL, .*_USER, .*_PASSWORD"):
        Connection.from_environment({})


def test_push_detects_duplicate_writes_and_recovers_with_replace(
    spark, warehouse, tmp_path
):
    def make_connection(copies: int) -> Connection:
        return Connection(
            "FolderWarehouse", {"folder": str(tmp_path), "copies": str(copies)}
        )

    spark.dataSource.register(make_folder_data_source())
    df = make_df("PRODUCT_ID string, surplus int", [("P", 1), (None, 2)]).coalesce(1)
    export(warehouse, dict.fromkeys(SOURCE_SCHEMAS, df))
    with pytest.raises(IncompleteCopyError, match="orders gained 4 rows instead of 2"):
        run_push_job(warehouse, make_connection(copies=2))
    row_counts = run_push_job(warehouse, make_connection(copies=1), replace=True)
    assert row_counts == dict.fromkeys(SOURCE_SCHEMAS, 2)
    (pricing_file,) = (tmp_path / f"{warehouse.database}.raw.pricing").iterdir()
    expected_row = {
        "product_id": "P",
        "product_code": None,
        "price_inr": None,
        "year": None,
    }
    assert str(expected_row) in pricing_file.read_text().splitlines()
