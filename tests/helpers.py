"""Helpers for building test inputs and inspecting results."""

import itertools
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.session import overriding
from larder.sources.extracts import EXTRACT_SCHEMAS
from larder.sources.files import Location
from larder.sources.tables import Table

ORDER_HEADER = "order_id,order_placement_date,customer_id,product_id,order_qty"


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def ingest_metadata(
    day: int = 0, file_name: str = "a.csv"
) -> tuple[datetime, str, int]:
    """Return the metadata values for a row ingested ``day`` days after 2025-08-01."""
    return datetime(2025, 8, 1) + timedelta(days=day), file_name, 100


def bronze(extract: str, rows: Iterable[tuple], day: int = 0) -> DataFrame:
    """Build a bronze DataFrame whose rows were all ingested on the same day."""
    return make_df(
        EXTRACT_SCHEMAS[extract], [(*row, *ingest_metadata(day)) for row in rows]
    )


def write_landing_files(landing_dir: str | Path, files: Mapping[str, str]) -> None:
    for name, content in files.items():
        path = Path(landing_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def read_with_file_paths(table: Table) -> DataFrame:
    return table.read().withColumn("data_file", F.col("_metadata.file_path"))


def mean_file_range_coverage(pdf: pd.DataFrame, column: str) -> float:
    """Return the fraction of all rows within each file's min/max range, averaged over files."""
    ranges = (
        pdf.groupby("data_file")[column].agg(["min", "max"]).itertuples(index=False)
    )
    return pd.Series([pdf[column].between(*bounds).mean() for bounds in ranges]).mean()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def finished_stages() -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = SparkSession.active().sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))


def total_shuffle_bytes(stages: Iterable) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


def session_settings(settings: Mapping[str, object]) -> AbstractContextManager[None]:
    return overriding(SparkSession.active(), settings)


@contextmanager
def stopped_before_publishing(table: Table, after_writes: int = 0) -> Iterator[None]:
    """Inject a failure between a ``table`` write and its commit, and expect the block to raise."""
    write_counter = itertools.count(1)
    original_rename = Location.rename

    def rename_or_fail(source: Location, target: Location) -> None:
        if (
            str(target).startswith(f"{table.path}/")
            and next(write_counter) > after_writes
        ):
            raise OSError("stopped for the test")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename", rename_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
