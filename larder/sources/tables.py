"""Parquet tables that can be appended to, merged into and read at an earlier version.

Spark can neither merge into a Parquet table nor overwrite one that it is reading. These tables
compute each new state with ordinary DataFrame operators and publish it as a snapshot.
"""

import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import date
from functools import partial, wraps
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from larder.operators.columns import as_schema, conform_to_schema, widen_schema
from larder.operators.dedup import latest_by, require_unique, deduplicate_hot_keys
from larder.operators.joins import semi_join, without_keys
from larder.operators.layout import MONTH_COLUMN, NULL_MONTH_PARTITION, Layout
from larder.operators.merge import (
    append_with_schema_evolution,
    compute_change_feed,
    compute_keyless_change_feed,
    upsert,
)
from larder.operators.positions import (
    FILE_PATH_COLUMN,
    build_position_bitmaps,
    without_marked,
)
from larder.session import (
    bound_task_sizes,
    cached,
    materialize,
    scale_shuffle_partitions,
)
from larder.sources.files import Location, build_glob_pattern, literal_path
from larder.sources.snapshots import (
    DATA_FOLDER,
    Snapshot,
    TableNotFoundError,
    publish_snapshot,
    read_snapshot,
    find_unreferenced_folders,
)

log = logging.getLogger(__name__)

type Progress = Mapping[str, Any] | None

_MANAGED_FILE_PATTERN = re.compile(
    rf".*/({DATA_FOLDER}/\d+-\w+(?:/{MONTH_COLUMN}=-?\d+)?)/([^/]+)"
)


def _reporting_failure(write: Callable[..., None]) -> Callable[..., None]:
    @wraps(write)
    def reported(table: "Table", *arguments: Any, **options: Any) -> None:
        try:
            write(table, *arguments, **options)
        except Exception:
            log.error("%s failed on %s", write.__name__, table.name)
            raise

    return reported


class Table:
    """A versioned Parquet table in a folder.

    Any write creates an absent table, with the ``layout`` given here; an existing table keeps the
    layout it was created with. A write can also record ``progress``, such as the last input that it
    covers. Rows and progress are published together, so a restart loses and repeats nothing.
    ``on_change`` is called after each new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        layout: Layout = Layout(),
        on_change: Callable[[Self], None] = lambda table: None,
    ) -> None:
        bound_task_sizes(spark)
        self.spark = spark
        self._location = Location(spark, path)
        self.path = str(self._location)
        self.name = name or self.path
        self._initial_layout = layout
        self._on_change = on_change

    # Reading

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The description of a version, by default the latest."""
        found = read_snapshot(self._location, version)
        return (
            found
            if found.schema is not None
            else replace(found, layout=self._initial_layout)
        )

    @property
    def version(self) -> int:
        return self.snapshot().version

    @property
    def progress(self) -> dict[str, Any]:
        return self.snapshot().progress

    def exists(self) -> bool:
        return self.snapshot().schema is not None

    def data_paths(self) -> list[str]:
        """The folders and files with the current rows; if there are none, an empty folder."""
        snapshot = self._existing()
        return self._paths(snapshot) or [self._address(snapshot.home)]

    def scan_settings(self, snapshot: Snapshot) -> tuple[StructType, dict[str, str]]:
        """The schema and options under which the month folders are a partition column."""
        if snapshot.layout.month_of is None:
            return snapshot.schema, {}
        schema = StructType(
            [*snapshot.schema, StructField(MONTH_COLUMN, IntegerType())]
        )
        options = {
            "basePath": self._address(DATA_FOLDER),
            "ignoreInvalidPartitionPaths": "true",
        }
        return schema, options if snapshot.folders else {}

    def history(self, count: int) -> list[Snapshot]:
        """The latest ``count`` versions, newest first."""
        return [
            self.snapshot(version) for version in range(self.version, 0, -1)[:count]
        ]

    def unused_paths(self, keep_versions: int) -> list[str]:
        """The data folders that none of the latest versions needs, for a retention job to remove.

        Keep enough versions to cover the longest pause of any job that follows the table's changes.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        return [
            *map(
                self._address,
                find_unreferenced_folders(self._location, self.history(keep_versions)),
            )
        ]

    def read(
        self, version: int | None = None, months: Collection[int] | None = None
    ) -> DataFrame:
        """The rows of a version, by default the latest, or only those filed under some months.

        Spark is told how the month follows from the date, so a filter on one day skips the folders
        of other months. For longer spans there are :meth:`read_by_month` and :meth:`read_between`.
        """
        snapshot = self._existing(version)
        if months is not None or snapshot.layout.month_of is None:
            return self._scan(
                snapshot if months is None else snapshot.in_months(months)
            )
        in_own_folder = F.col(MONTH_COLUMN) == snapshot.layout.month()
        return (
            self.read_by_month(snapshot.version)
            .filter(in_own_folder)
            .drop(MONTH_COLUMN)
        )

    def read_by_month(self, version: int | None = None) -> DataFrame:
        """The rows with their partition column ``_month``, which holds numbers like 202501."""
        snapshot = self._existing(version)
        schema, options = self.scan_settings(snapshot)
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*map(literal_path, self._paths(snapshot)))

    def read_between(self, first: date, last: date) -> DataFrame:
        """The rows of a range of days, both included, without listing the files of other months."""
        snapshot = self._existing()
        if snapshot.layout.month_of is None:
            raise ValueError(f"table {self.name} is not filed by a date")
        months = range(int(f"{first:%Y%m}"), int(f"{last:%Y%m}") + 1)
        in_range = F.col(snapshot.layout.month_of).between(first, last)
        return self.read(snapshot.version, months).filter(in_range)

    def read_added(self, since: int, version: int | None = None) -> DataFrame:
        """The rows written after version ``since``: of an append-only table, the new ones."""
        return self._scan(self._existing(version), unless_in=self.snapshot(since))

    def read_stream(
        self, max_files_per_batch: int | None = None, since: int = 0
    ) -> DataFrame:
        """The rows of :meth:`read_added` as a stream, for a run that takes what is available.

        The stream names only published folders. Its checkpoint remembers the files that it has
        read, so a later run under the same checkpoint takes just the new ones.
        """
        snapshot = self._existing()
        wanted = snapshot.folders.keys() - self.snapshot(since).folders.keys()
        reader = self.spark.readStream.schema(snapshot.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        stream = reader.parquet(
            build_glob_pattern(self.path, [f for f in wanted if not _is_adopted(f)])
        )
        # A checkpoint expects the same number of sources on every run, even if one is not wanted.
        for adopted in filter(_is_adopted, snapshot.folders):
            parent, _, name = adopted.rpartition("/")
            names = [name] if adopted in wanted else []
            stream = stream.union(reader.parquet(build_glob_pattern(parent, names)))
        return stream

    def months_of(self, rows: DataFrame) -> set[int]:
        """The months under which this table would file the rows, which the calendar keeps few."""
        layout = self.snapshot().layout
        if layout.month_of is None:
            return {NULL_MONTH_PARTITION}
        return {month for (month,) in rows.select(layout.month()).distinct().collect()}

    def changed_months(self, since: int, version: int | None = None) -> set[int]:
        """The months in which anything was written or removed after version ``since``."""
        before, after = (
            {
                (month, f, *each.superseded.get(f, ()))
                for f, month in each.folders.items()
            }
            for each in (self.snapshot(since), self.snapshot(version))
        )
        return {month for month, *_ in before ^ after}

    def changes(
        self,
        since: int,
        keys: Sequence[str] = (),
        view: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        until: int | None = None,
    ) -> DataFrame:
        """The row changes from version ``since`` to ``until``, by default the latest.

        With ``keys`` this is a :func:`change_feed`, without them :func:`row_changes`. Both versions
        pass through ``view`` first, for example to leave out audit columns. Only the files that
        differ are read.
        """
        before, after = map(view, self.read_differing(since, until))
        return (
            compute_change_feed(before, after, keys)
            if keys
            else compute_keyless_change_feed(before, after)
        )

    def read_differing(
        self, since: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """The rows of the files that only version ``since`` has, and of those only in ``until``."""
        earlier = self.snapshot(since)
        later = self._existing(until)
        after = self._scan(later, unless_in=earlier)
        before = (
            after.limit(0)
            if earlier.schema is None
            else self._scan(earlier, unless_in=later)
        )
        return before, after

    # Writing rows

    @_reporting_failure
    def append(self, rows: DataFrame, progress: Progress = None) -> None:
        """Add rows, matching columns by name and adding those that the table lacks."""
        self._write(self.snapshot(), "append", rows, progress)

    @_reporting_failure
    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Add the rows whose key is not stored yet, without rewriting any that are."""
        base = self.snapshot()
        if (candidates := self._months_holding(base, rows, keys)).folders:
            rows = without_keys(rows, self._scan(candidates), keys)
        self._write(base, "append", rows)

    @_reporting_failure
    def overwrite(self, rows: DataFrame, progress: Progress = None) -> None:
        """Replace the rows and the schema."""
        self._write(
            replace(self.snapshot().only(()), schema=None), "overwrite", rows, progress
        )

    @_reporting_failure
    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        *,
        update: Sequence[str] | None = None,
        known_unique: bool = False,
        progress: Progress = None,
    ) -> None:
        """Update matching rows and insert the others, as :func:`upsert` describes.

        Only the files that hold a matching key are rewritten; new keys cost no rewrite at all.
        A source that holds a key twice is refused, unless ``known_unique`` spares that check.
        """
        base = self.snapshot()
        with _materialize_merge_source(source, base):
            if not known_unique:
                require_unique(source, keys, f"the source of a merge into {self.name}")
            stored = base.schema or StructType()
            whole_rows = update is None and {*stored.names} <= {*source.columns}
            if whole_rows and base.layout.as_computed:
                typed = conform_to_schema(source, widen_schema(stored, source.schema))
                self._replace_keys(base, typed, keys, typed, progress)
                return
            rest, matched = self._split(base, source, keys)
            if matched is None:
                self._write(rest, "merge", source, progress)
            elif whole_rows:
                self._write_replacing(rest, matched, source, keys, progress)
            else:
                self._write(
                    rest, "merge", upsert(matched, source, keys, update), progress
                )

    @_reporting_failure
    def merge_versions(
        self,
        source: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        progress: Progress = None,
    ) -> None:
        """Merge the greatest of the source's rows of each key, whatever row is stored for it.

        Where the layout allows, the shuffle that clusters the rows also chooses among them. The
        source is read several times, so it should be cached or stored.
        """
        base = self.snapshot()
        schema = widen_schema(base.schema or StructType(), source.schema)
        same_columns = {f.name: f.dataType.simpleString() for f in schema} == dict(
            source.dtypes
        )
        if not (same_columns and base.layout.gathers(keys)):
            latest = latest_by(source, keys, order_by)
            self.merge(latest, keys, known_unique=True, progress=progress)
            return
        rest, matched = self._split(base, source, keys)
        rows = conform_to_schema(
            deduplicate_hot_keys(source, keys, order_by), schema
        ).withColumn("_new", F.lit(1))
        if matched is not None:
            rows = rows.union(
                conform_to_schema(matched, schema).withColumn("_new", F.lit(0))
            )
        merged = base.layout.arrange_latest(
            rows, keys, ["_new", *order_by, *source.columns]
        )
        self._publish(rest, "merge", merged.drop("_new"), progress)

    @_reporting_failure
    def merge_latest(
        self, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Merge a source with one row per key, replacing a stored row only by a greater one.

        Sources can thus arrive in any order and any number of times.
        """
        base = self.snapshot()
        with _materialize_merge_source(source, base):
            rest, matched = self._split(base, source, keys)
            if matched is None:
                self._write(rest, "merge", source)
            else:
                contenders = append_with_schema_evolution(matched, source)
                self._publish(
                    rest,
                    "merge",
                    base.layout.arrange_latest(contenders, keys, order_by),
                )

    @_reporting_failure
    def replace_keys(
        self,
        stale: DataFrame,
        keys: Sequence[str],
        rows: DataFrame,
        progress: Progress = None,
    ) -> None:
        """In one step, remove the rows that have a key of ``stale`` and add ``rows``."""
        self._replace_keys(self.snapshot(), stale, keys, rows, progress)

    @_reporting_failure
    def delete(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Remove the stored rows that have the key of one of ``rows``."""
        rest, matched = self._split(self._existing(), rows, keys)
        if matched is not None:
            self._write(rest, "delete", without_keys(matched, rows, keys))

    @_reporting_failure
    def compact(self, max_writes: int = 1) -> None:
        """Rewrite, in the table's layout, the months that are spread over more writes than this."""
        base = self._existing()
        writes = Counter(base.folders.values())
        if months := {month for month, count in writes.items() if count > max_writes}:
            gathered = replace(base.layout, as_computed=False)
            rows = gathered.arrange(self._scan(base.in_months(months)))
            self._publish(base.outside_months(months), "compact", rows)

    @_reporting_failure
    def optimize(self, zorder_by: Sequence[str], files: int | None = None) -> None:
        """Compact the table into files of similar size that are narrow in all the given columns.

        Months that have not changed since the same call was last made are left alone.
        """
        base = self._existing()
        request = {"zorder_by": list(zorder_by), "files": files}
        last = base.progress.get("optimize", {})
        since = last["version"] if last.get("request") == request else 0
        if months := self.changed_months(since, base.version):
            layout = Layout(
                base.layout.month_of, files=files, zorder_by=tuple(zorder_by)
            )
            rows = layout.arrange(self._scan(base.in_months(months)))
            done = {"optimize": {"request": request, "version": base.version + 1}}
            self._publish(base.outside_months(months), "optimize", rows, done)

    # Changing the table without writing rows

    def create(self, schema: StructType | str) -> None:
        """Create the table empty, unless it exists."""
        base = self.snapshot()
        if base.schema is None:
            self._publish(replace(base, schema=as_schema(schema)), "create")

    def adopt(self, path: str, schema: StructType | str) -> None:
        """Start the table from Parquet data that lies elsewhere, without copying or changing it.

        Nothing happens if the table was already started from there.
        """
        base = self.snapshot()
        data = Location(self.spark, path)
        if base.progress.get("adopt") == str(data):
            return
        if base.schema is not None:
            raise FileExistsError(f"table {self.name} already exists")
        if not data.exists():
            raise FileNotFoundError(f"there is nothing to adopt at {data}")
        scale_shuffle_partitions(self.spark, data.size())
        started = replace(
            base,
            schema=as_schema(schema),
            layout=Layout(),
            folders={str(data): NULL_MONTH_PARTITION},
        )
        self._publish(started, "adopt", progress={"adopt": str(data)})

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._publish(self._existing().only(()), "truncate")

    def drop(self) -> None:
        """Forget the table's rows, schema and progress, if it exists. Its files stay."""
        base = self.snapshot()
        if base.schema is not None:
            self._publish(Snapshot(base.version, dropped_at=base.version + 1), "drop")

    def restore(self, version: int) -> None:
        """Make an earlier version the current one again.

        Jobs that merge then repeat what they wrote since. Rows that were appended stay taken back.
        """
        latest = self.version
        restored = replace(
            self.snapshot(version), version=latest, restored_at=latest + 1
        )
        self._publish(restored, "restore")

    def record_progress(self, progress: Progress) -> None:
        """Record progress that comes without new rows."""
        self._publish(self._existing(), "progress", progress=progress)

    def _existing(self, version: int | None = None) -> Snapshot:
        snapshot = self.snapshot(version)
        if snapshot.schema is None:
            raise TableNotFoundError(f"table {self.name} does not exist")
        return snapshot

    def _address(self, folder: str) -> str:
        return folder if _is_adopted(folder) else f"{self.path}/{folder}"

    def _file_names(self, folder: str) -> set[str]:
        return {
            name
            for name in (self._location / folder).child_names()
            if name[0] not in "_."
        }

    def _paths(self, snapshot: Snapshot, unless_in: Snapshot = Snapshot()) -> list[str]:
        """The folders and files that one version reads and the other does not."""
        paths = []
        for folder in snapshot.folders:
            gone = {*snapshot.superseded.get(folder, ())}
            if folder in unless_in.folders:
                names = {*unless_in.superseded.get(folder, ())}
            elif gone:
                names = self._file_names(folder)
            else:
                paths.append(self._address(folder))
                continue
            paths += [
                self._address(f"{folder}/{name}") for name in sorted(names - gone)
            ]
        return paths

    def _scan(self, snapshot: Snapshot, unless_in: Snapshot = Snapshot()) -> DataFrame:
        paths = map(literal_path, self._paths(snapshot, unless_in))
        return self.spark.read.schema(snapshot.schema).parquet(*paths)

    def _months_holding(
        self, base: Snapshot, rows: DataFrame, keys: Sequence[str]
    ) -> Snapshot:
        """The version, narrowed to the months that can hold a key of the rows."""
        if base.folders and base.layout.month_of in keys:
            return base.in_months(self.months_of(rows))
        return base

    def _split(
        self, base: Snapshot, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[Snapshot, DataFrame | None]:
        """The version without the files that hold a key of ``rows``, and the rows of those files.

        The files are found from the key columns alone.
        """
        candidates = self._months_holding(base, rows, keys)
        if base.layout.disjoint or not candidates.folders:
            rest = base.outside_months(candidates.folders.values())
        else:
            stored = self._scan(candidates).withColumn(
                "_file", F.col("_metadata.file_path")
            )
            files = semi_join(stored, rows, keys).select("_file").distinct().collect()
            rest = self._without_files(base, [uri for (uri,) in files])
        return rest, None if rest == base else self._scan(base, unless_in=rest)

    def _replace_keys(
        self,
        base: Snapshot,
        stale: DataFrame,
        keys: Sequence[str],
        rows: DataFrame,
        progress: Progress,
    ) -> None:
        """The join that finds the files to rewrite also marks the rows to leave out of them."""
        candidates = self._months_holding(base, stale, keys)
        if base.layout.disjoint or not candidates.folders:
            rest = base.outside_months(candidates.folders.values())
            kept = partial(without_keys, others=stale, keys=keys)
        else:
            marks = materialize(
                build_position_bitmaps(self._scan(candidates), stale, keys)
            )
            blocks = dict(marks.groupBy(FILE_PATH_COLUMN).count().collect())
            rest = self._without_files(base, blocks)
            kept = partial(without_marked, marks=marks, blocks=sum(blocks.values()))
        if rest != base:
            rows = append_with_schema_evolution(
                kept(self._scan(base, unless_in=rest)), rows
            )
        self._write(rest, "merge", rows, progress)

    def _without_files(self, base: Snapshot, uris: Collection[str]) -> Snapshot:
        """A folder goes with its last file, and adopted data with its first."""
        gone, emptied = {}, set()
        for own in map(_MANAGED_FILE_PATTERN.fullmatch, uris):
            if own and own[1] in base.folders:
                gone.setdefault(own[1], [*base.superseded.get(own[1], ())]).append(
                    own[2]
                )
            else:
                emptied.update(filter(_is_adopted, base.folders))
        emptied.update(
            f for f, names in gone.items() if self._file_names(f) <= {*names}
        )
        return replace(base, superseded=base.superseded | gone).only(
            base.folders.keys() - emptied
        )

    def _write_replacing(
        self,
        rest: Snapshot,
        matched: DataFrame,
        source: DataFrame,
        keys: Sequence[str],
        progress: Progress,
    ) -> None:
        """Merge whole rows, if possible within the one shuffle that clusters them."""
        if rest.layout.gathers(keys):
            old = matched.withColumn("_new", F.lit(0))
            new = source.withColumn("_new", F.lit(1))
            merged = rest.layout.arrange_latest(
                append_with_schema_evolution(old, new), keys, ["_new"]
            )
            self._publish(rest, "merge", merged.drop("_new"), progress)
        else:
            self._write(rest, "merge", upsert(matched, source, keys), progress)

    def _write(
        self, base: Snapshot, operation: str, rows: DataFrame, progress: Progress = None
    ) -> None:
        rows = conform_to_schema(
            rows, widen_schema(base.schema or StructType(), rows.schema)
        )
        with cached(rows) if base.layout.zorder_by else nullcontext():
            self._publish(base, operation, base.layout.arrange(rows), progress)

    def _publish(
        self,
        base: Snapshot,
        operation: str,
        rows: DataFrame | None = None,
        progress: Progress = None,
    ) -> None:
        """Publish what is left of a version together with newly arranged rows."""
        snapshot = replace(
            base,
            version=base.version + 1,
            operation=operation,
            schema=(
                base.schema
                if rows is None
                else rows.drop(MONTH_COLUMN).schema.toNullable()
            ),
            progress={**base.progress, **(progress or {})},
        )
        publish_snapshot(self._location, snapshot, rows)
        log.info(
            "%s published version %d of %s", operation, snapshot.version, self.name
        )
        self._on_change(self)


def _materialize_merge_source(
    source: DataFrame, base: Snapshot
) -> AbstractContextManager:
    """A source that must be matched against stored rows is computed only once."""
    return cached(source) if base.folders else nullcontext()


def _is_adopted(folder: str) -> bool:
    return ":" in folder
