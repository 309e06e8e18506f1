"""Versioned manifests that list the data folders in each snapshot of a table.

A write stages its rows in a new folder that is invisible to readers, then commits a small manifest
under the next version number. Partial writes are therefore never visible, and existing data is
never moved, modified or deleted::

    orders/data/1-9f3c.../_month=202501/part-....parquet
    orders/data/1-9f3c.../_month=202502/part-....parquet
    orders/data/2-07ab.../_month=202502/part-....parquet
    orders/versions/000001/_table.json
    orders/versions/000002/_table.json        both writes, excluding files superseded by the second
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larder.operators.layout import MONTH_COLUMN, NULL_MONTH_PARTITION, Layout
from larder.session import compressed_parquet_writer
from larder.sources.files import Location

_MANIFEST = "_table.json"
_VERSIONS = "versions"
DATA_FOLDER = "data"
# A row group is the smallest unit a task can read, regardless of the split size.
_ROW_GROUP_BYTES = 8 << 20


class TableNotFoundError(LookupError):
    """Raised when a table or version was never written, or the table has been dropped."""


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one version of a table.

    Attributes:
        published_at: UTC time at which the version's data finished writing.
        schema: table schema, or ``None`` before the first write and after a drop.
        folders: partition month of each data folder, keyed by table-relative path or full URI.
        superseded: names of the files replaced by later writes, keyed by folder.
        progress: writer checkpoints, committed atomically with the data.
        dropped_at: version of the latest drop; distinguishes a recreated table from earlier ones.
        restored_at: version of the latest restore.
    """

    version: int = 0
    operation: str = "none"
    published_at: str = ""
    schema: StructType | None = None
    layout: Layout = Layout()
    folders: dict[str, int] = field(default_factory=dict)
    superseded: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    dropped_at: int = 0
    restored_at: int = 0

    @property
    def home(self) -> str:
        """The folder containing this version's manifest."""
        return f"{_VERSIONS}/{self.version:06d}"

    def only(self, folders: Iterable[str]) -> Self:
        """Return a copy of this snapshot restricted to the given folders."""
        requested = set(folders)
        selected = {
            folder: month
            for folder, month in self.folders.items()
            if folder in requested
        }
        superseded = {
            folder: names
            for folder, names in self.superseded.items()
            if folder in selected
        }
        return replace(self, folders=selected, superseded=superseded)

    def in_months(self, months: Collection[int]) -> Self:
        return self.only(
            folder for folder, month in self.folders.items() if month in months
        )

    def outside_months(self, months: Collection[int]) -> Self:
        return self.in_months({*self.folders.values()} - {*months})

    def to_json(self) -> str:
        schema = None if self.schema is None else self.schema.jsonValue()
        return json.dumps({**vars(self), "schema": schema, "layout": vars(self.layout)})

    @classmethod
    def from_json(cls, text: str) -> Self:
        fields = json.loads(text)
        schema = fields.pop("schema")
        layout = fields.pop("layout")
        return cls(
            schema=None if schema is None else StructType.fromJson(schema),
            layout=Layout(
                **{k: tuple(v) if isinstance(v, list) else v for k, v in layout.items()}
            ),
            **fields,
        )


def read_snapshot(table: Location, version: int | None = None) -> Snapshot:
    """Read a snapshot, defaulting to the latest. Version 0 is the table before any write."""
    if version is None:
        version = max(
            map(int, filter(str.isdigit, (table / _VERSIONS).child_names())), default=0
        )
    if version == 0:
        return Snapshot()
    manifest = table / f"{Snapshot(version).home}/{_MANIFEST}"
    if not manifest.exists():
        raise TableNotFoundError(f"table {table} has no version {version}")
    return Snapshot.from_json(manifest.read_text())


def publish_snapshot(
    table: Location, snapshot: Snapshot, df: DataFrame | None = None
) -> None:
    """Commit a version containing the snapshot's folders and, if given, the rows of ``df``.

    For a table partitioned by month, ``df`` must include ``MONTH_COLUMN``. If two writers start
    from the same version, the second to commit gets ``FileExistsError``.
    """
    new_folders = {} if df is None else _write_rows(table, snapshot, df)
    now = datetime.now(UTC).isoformat(timespec="seconds")
    final_snapshot = replace(
        snapshot, published_at=now, folders={**snapshot.folders, **new_folders}
    )
    staging_folder = table / f"{_VERSIONS}/_pending-{uuid.uuid4().hex}"
    (staging_folder / _MANIFEST).write_text(final_snapshot.to_json())
    staging_folder.rename(table / snapshot.home)


def _write_rows(table: Location, snapshot: Snapshot, df: DataFrame) -> dict[str, int]:
    write_path = f"{DATA_FOLDER}/{snapshot.version}-{uuid.uuid4().hex[:12]}"
    folder = table / write_path
    if snapshot.layout.month_of is None:
        compressed_parquet_writer(df).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(str(folder))
        return {write_path: NULL_MONTH_PARTITION}
    compressed_parquet_writer(df).partitionBy(MONTH_COLUMN).parquet(str(folder))
    return _list_month_partitions(table, write_path)


def _list_month_partitions(table: Location, write_path: str) -> dict[str, int]:
    partitions = sorted(
        child
        for child in (table / write_path).child_names()
        if child.startswith(MONTH_COLUMN)
    )
    return {
        f"{write_path}/{child}": int(child.removeprefix(f"{MONTH_COLUMN}="))
        for child in partitions
    }


def find_unreferenced_folders(
    table: Location, retained_snapshots: Sequence[Snapshot]
) -> Iterator[str]:
    """Yield data folders that no retained snapshot references, skipping possible in-flight writes."""
    referenced = {
        folder for snapshot in retained_snapshots for folder in snapshot.folders
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
    latest_version = max(
        (snapshot.version for snapshot in retained_snapshots), default=0
    )
    matches = [
        re.fullmatch(r"(\d+)-\w+", child)
        for child in (table / DATA_FOLDER).child_names()
    ]
    for version, child in sorted(
        (int(match[1]), match[0]) for match in matches if match
    ):
        write_path = f"{DATA_FOLDER}/{child}"
        if write_path in referenced_parents:
            yield from (
                path
                for path in _list_month_partitions(table, write_path)
                if path not in referenced
            )
        elif write_path not in referenced and version <= latest_version:
            yield write_path
