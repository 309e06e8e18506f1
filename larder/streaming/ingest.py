"""Streaming ingestion of CSV files from a landing folder into a bronze table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.dates import utc_now
from larder.functions.text import quoted
from larder.operators.joins import without_keys
from larder.session import overriding
from larder.sources.csv_files import (
    LINE_OPTIONS,
    select_file_lines,
    read_hidden_file_lines,
    parsed_by_header,
    text_schema,
)
from larder.sources.extracts import FILE_COLUMNS, INGEST_COLUMNS, INGEST_SCHEMA
from larder.sources.files import Location, literal_path
from larder.sources.hidden_files import hidden_files
from larder.sources.tables import Progress, Table
from larder.streaming.sinks import drain, unwritten_batch

_OPEN_RUN_KEY = "open ingest run"
_HIDDEN_FILES_KEY = "hidden files"
_HIDDEN_FILES_VERSION_KEY = "hidden files version"

# By default Spark ignores files a week older than the newest one, which can skip copied files.
_LANDING_OPTIONS = {**LINE_OPTIONS, "maxFileAge": "36500d"}

# Spark runs one listing task per file in a batch, which for small files takes longer than
# reading them.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 32


def ingest_landing(
    folder: str,
    bronze: Table,
    columns: Sequence[str],
    max_files_per_batch: int | None = None,
    note_file_columns: bool = False,
) -> None:
    """Append rows from the files in ``folder`` that have not been ingested yet.

    The table is created with ``columns`` if it does not exist. Each file is parsed using its own
    header, and new columns are added to the table schema. ``note_file_columns`` also records the
    columns of each row's source file, to distinguish a missing column from a null value.

    The stream skips file names starting with ``_`` or ``.``. These are ingested afterwards and
    logged in a separate table, whose valid version number is committed with their rows.

    All rows in a run share one ``read_timestamp``. A multi-batch run preserves it across restarts,
    because it determines which version of a line takes precedence.
    """
    spark = bronze.spark
    bronze.create(f"{text_schema(columns)}, {INGEST_SCHEMA}")
    _migrate_to_string_columns(bronze)
    Location(spark, folder).make_folder()
    file_log = _recover_hidden_file_log(bronze)
    hidden_files_df = hidden_files(spark, folder, subfolders=True)
    if file_log.exists():
        hidden_files_df = without_keys(hidden_files_df, file_log.read(), ["path"])
    has_hidden_files = not hidden_files_df.isEmpty()
    read_timestamp = bronze.progress.get(_OPEN_RUN_KEY) or utc_now()
    run_progress = (
        {_OPEN_RUN_KEY: read_timestamp}
        if max_files_per_batch or has_hidden_files
        else {}
    )

    def parse_and_append(lines_df: DataFrame, progress: Progress) -> None:
        with parsed_by_header(lines_df, columns, read_timestamp) as parsed_df:
            parsed_df = parsed_df if note_file_columns else parsed_df.drop(FILE_COLUMNS)
            bronze.append(parsed_df, {**progress, **run_progress})

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        if progress := unwritten_batch(bronze, batch_id):
            parse_and_append(lines_df, progress)

    reader = spark.readStream.options(**_LANDING_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    listing_parallelism = max(
        spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM
    )
    with overriding(spark, {_LISTING_PARALLELISM_KEY: listing_parallelism}):
        landing_df = select_file_lines(reader.text(literal_path(folder)))
        drain(landing_df, "ingest", [bronze], write_batch, repeatable=False)
    if has_hidden_files:
        file_log.append(hidden_files_df)
        parse_and_append(
            read_hidden_file_lines(spark, folder, hidden_files_df),
            {_HIDDEN_FILES_VERSION_KEY: file_log.version},
        )
    if bronze.progress.get(_OPEN_RUN_KEY):
        bronze.record_progress({_OPEN_RUN_KEY: None})


def _recover_hidden_file_log(bronze: Table) -> Table:
    """Return the table that logs the ``path`` of each hidden file ingested into ``bronze``.

    Rolls back entries from an interrupted run and migrates any paths listed in a legacy manifest.
    """
    file_log = Table(bronze.spark, f"{bronze.path}/hidden_files")
    progress = bronze.progress
    committed_version = progress.get(_HIDDEN_FILES_VERSION_KEY, 0)
    if file_log.snapshot().folders != file_log.snapshot(committed_version).folders:
        file_log.restore(committed_version)
    if legacy_paths := progress.get(_HIDDEN_FILES_KEY):
        file_log.append(bronze.spark.createDataFrame(zip(legacy_paths), "path string"))
        bronze.record_progress(
            {_HIDDEN_FILES_KEY: None, _HIDDEN_FILES_VERSION_KEY: file_log.version}
        )
    return file_log


def _migrate_to_string_columns(bronze: Table) -> None:
    """Cast the data columns of a table initialized from external data to strings.

    This one-time rewrite is needed because incoming values may not match the original types.
    """
    df = bronze.read()
    payload_df = df.drop(*INGEST_COLUMNS, FILE_COLUMNS)
    if non_string_columns := [
        name for name, dtype in payload_df.dtypes if dtype != "string"
    ]:
        bronze.overwrite(
            df.withColumns(
                {c: df[quoted(c)].cast("string") for c in non_string_columns}
            )
        )
