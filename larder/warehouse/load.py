"""Load staged Parquet files into typed warehouse tables exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_now
from larder.operators.columns import conform_to_schema, empty_dataframe, union_all
from larder.operators.joins import without_keys
from larder.session import materialize, run_concurrently
from larder.sources.extracts import EXTRACT_SCHEMAS
from larder.sources.files import Location, literal_path
from larder.sources.hidden_files import read_hidden_parquet
from larder.sources.listing import inspect_parquet_files, list_parquet_files
from larder.sources.tables import Table
from larder.warehouse.history import with_load_state
from larder.warehouse.settings import SOURCE_SCHEMAS, Warehouse

_LOG_SCHEMA = f"{EXTRACT_SCHEMAS['load_log']}, size_and_time string"
_LOG_VERSION_KEY = "load log version"


def run_load_job(
    warehouse: Warehouse, force: bool = False, replace: bool = False
) -> dict[str, int]:
    """Load the four stage directories and return the number of rows added to each table.

    Args:
        force: reload files that were already loaded.
        replace: overwrite each table with all its staged files. Use this after a new export.
    """
    for name in SOURCE_SCHEMAS:
        if not Location(warehouse.spark, warehouse.staged_folder(name)).exists():
            raise FileNotFoundError(
                f"nothing has been staged in {warehouse.staged_folder(name)}"
            )

    def load_table(name: str) -> int:
        loader = Loader(warehouse, name)
        return loader.replace() if replace else loader.load(force)

    row_counts = run_concurrently(
        warehouse.spark, [partial(load_table, name) for name in SOURCE_SCHEMAS]
    )
    return dict(zip(SOURCE_SCHEMAS, row_counts))


def load_log(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the table's committed load log, with one row per file load attempt."""
    if version := warehouse.source(name).progress.get(_LOG_VERSION_KEY):
        return _log_table(warehouse, name).read(version)
    return empty_dataframe(warehouse.spark, _LOG_SCHEMA)


def _log_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(warehouse.schema, f"{name}_load_log")


class Loader:
    """Loads one warehouse table, creating it if needed, and maintains its load log.

    A load writes its log entries first, then appends the data and records the log version in the
    target table in a single commit. Log entries after the committed version come from an
    interrupted load and are ignored.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, files_per_step: int = 20_000
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._folder = warehouse.staged_folder(name)
        self._files_per_step = files_per_step
        self._log = _log_table(warehouse, name)
        self.table = warehouse.source(name)
        self.table.create(SOURCE_SCHEMAS[name])

    def history(self) -> DataFrame:
        """Return one row per file load attempt."""
        return load_log(self._warehouse, self._name)

    def load(self, force: bool = False) -> int:
        """Append pending staged files (all with ``force``) and return the number of rows added.

        Columns are matched by name, ignoring case. Files are loaded in bounded batches, each
        committed separately, so an interrupted load of a large directory keeps its progress.
        """
        batches = self._steps(_with_file_numbers(self._waiting_files(force)))
        return sum(
            self._publish(batch, [batch], self.table.append, force) for batch in batches
        )

    def replace(self) -> int:
        """Overwrite the table with all staged files, leaving existing rows intact on failure."""
        files = _with_file_numbers(self._waiting_files(force=True))
        return self._publish(
            files, self._steps(files), self.table.overwrite, forced=True
        )

    def _waiting_files(self, force: bool) -> DataFrame:
        """Find pending files by checksum, skipping those loaded with the same size and mtime."""
        files = list_parquet_files(self.table.spark, self._folder).select(
            "path",
            F.lit(self._name).alias("table_name"),
            F.concat(F.lit(f"{self._name}/"), "path").alias("file_path"),
            F.concat_ws(" at ", "file_size", "modified_at").alias("size_and_time"),
        )
        if force or _LOG_VERSION_KEY not in self.table.progress:
            return materialize(inspect_parquet_files(files, self._folder))
        loaded_files = self.history().filter("status = 'loaded'")
        candidate_files = without_keys(
            files, loaded_files, ["file_path", "size_and_time"]
        )
        inspected_files = inspect_parquet_files(candidate_files, self._folder)
        return materialize(
            with_load_state(inspected_files, self.history()).filter("must_load")
        )

    def _steps(self, files: DataFrame) -> list[DataFrame]:
        size = self._files_per_step
        starts = range(1, files.count() + 1, size)
        return [
            files.filter(F.col("number").between(start, start + size - 1))
            for start in starts
        ]

    def _publish(
        self,
        files: DataFrame,
        batches: list[DataFrame],
        write: Callable[..., None],
        forced: bool,
    ) -> int:
        """Commit one version, materializing multiple batches first so no plan lists every file."""
        log_attempt = partial(self._record, files, forced=F.lit(forced))
        empty_df = empty_dataframe(self.table.spark, self.table.snapshot().schema)
        try:
            dfs = map(self._typed_rows, batches)
            combined_df = union_all(
                [empty_df, *(map(materialize, dfs) if len(batches) > 1 else dfs)]
            )
            write(combined_df, log_attempt("loaded"))
        except Exception as error:
            first_error = F.lit(str(error).strip().partition("\n\tat ")[0])
            progress = log_attempt(
                "failed", row_count=F.lit(None), first_error=first_error
            )
            self.table.record_progress(progress)
            raise
        return files.agg(F.sum("row_count")).first()[0] or 0

    def _typed_rows(self, files: DataFrame) -> DataFrame:
        """Read files in groups that share a schema, avoiding per-file schema inference."""
        spark = self.table.spark
        target_schema = self.table.snapshot().schema
        files_by_schema = files.groupBy(
            "arrow_schema", F.col("path").rlike("(^|/)[_.]")
        )
        groups = files_by_schema.agg(F.collect_list("path")).collect()
        if invalid_paths := [
            min(paths) for file_schema, _, paths in groups if file_schema is None
        ]:
            raise ValueError(f"{self._name}/{min(invalid_paths)} is not a Parquet file")
        dfs = [
            (
                read_hidden_parquet(spark, self._folder, paths, bytes(file_schema))
                if is_hidden
                else spark.read.parquet(
                    *[literal_path(f"{self._folder}/{path}") for path in paths]
                )
            )
            for file_schema, is_hidden, paths in groups
        ]
        return union_all(conform_to_schema(df, target_schema) for df in dfs)

    def _record(
        self, files: DataFrame, status: str, **log_columns: Column
    ) -> dict[str, int]:
        """Log an attempt per file and return the progress metadata needed to commit the entries."""
        committed_version = self.table.progress.get(_LOG_VERSION_KEY, 0)
        if self._log.version != committed_version:
            self._log.restore(committed_version)
        if files.isEmpty():
            return {_LOG_VERSION_KEY: committed_version}
        load_id = F.lit(self._log.version + 1 << 32) + F.col("number")
        log_columns |= {
            "load_id": load_id,
            "loaded_at": F.lit(utc_now()),
            "status": F.lit(status),
        }
        self._log.append(
            conform_to_schema(files.withColumns(log_columns), _LOG_SCHEMA).coalesce(1)
        )
        return {_LOG_VERSION_KEY: self._log.version}


def _with_file_numbers(files: DataFrame) -> DataFrame:
    return materialize(
        files.withColumn("number", F.row_number().over(Window.orderBy("path")))
    )
