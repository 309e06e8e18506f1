"""Session settings, shared scratch space, and caching and concurrency helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from larder.sources.files import Location, literal_path

# These settings only improve performance and stability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that the 256m default is about 20 million rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting when every dimension partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Landed files are tiny, and a few megabytes of Parquet hold a million rows.
    "spark.sql.files.openCostInBytes": "512k",
}

# Order lines are about 20 times larger in memory than in Parquet, so with Spark's default sizes a
# task that sorts or aggregates them would hold gigabytes.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARQUET_BYTES_PER_PARTITION = 4 << 20

# Static settings, which must be set before the session starts.
_STARTUP_SETTINGS = {
    # Batches and iterations repeat the same plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "larder",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with recommended defaults; ``settings`` and cluster config override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def bound_task_sizes(spark: SparkSession) -> None:
    """Cap partition sizes so larger inputs produce more tasks, keeping any sizes already set.

    The settings are not restored, because Spark only reads them when a DataFrame is executed.
    """
    for key, value in _TASK_SIZE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def override_task_sizes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the :func:`bound_task_sizes` settings, overriding any already set.

    Intended for writes whose tasks sort their entire input. Enter it outside any worker threads.
    """
    return overriding(spark, _TASK_SIZE_SETTINGS)


def scale_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Raise the initial shuffle partition count to suit the input size; never lower it.

    Spark coalesces small partitions, but does not split large ones for a sort or an aggregation.
    As with :func:`bound_task_sizes`, the setting is not restored.
    """
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if (required_partitions := 1 + parquet_bytes // _PARQUET_BYTES_PER_PARTITION) > int(
        current_partitions
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            checkpoint_dir or _create_temp_folder(spark, tempfile.gettempdir())
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark))


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    folder = Location(spark, f"{parent}/larder-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    return str(folder)


def compressed_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression unless the session sets a Parquet codec."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return rows.write.option("compression", codec or "zstd")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it survives executor loss.

    Uses Parquet instead of ``checkpoint``, which stores whole rows uncompressed and retains their
    size estimate. Each join multiplies these estimates, so in a loop they soon grow to millions of
    digits, and planning takes longer than execution.
    """
    folder = f"{create_scratch_folder(rows.sparkSession)}/rows"
    compressed_parquet_writer(rows).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder))


def coalesce_output_files(rows: DataFrame) -> DataFrame:
    """Coalesce up to eight shuffle partitions of narrow rows per file, keeping all cores busy."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(
        max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions // 8)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Without this, a nightly batch keeps as many partitions as the full history would need.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with overriding(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently, so small Spark jobs use cores left idle by large ones.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
