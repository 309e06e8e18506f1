"""File system operations missing from the DataFrame API, for any storage the session can access."""

import re
from collections.abc import Iterable
from typing import Self
from urllib.parse import quote

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_glob_pattern(parent: str, names: Iterable[str]) -> str:
    """Build a glob matching exactly the given entries under ``parent``; ``names`` may be empty."""
    escaped_names = [literal_path(name).replace(",", r"\,") for name in sorted(names)]
    return f"{literal_path(parent)}/{{{','.join(escaped_names) or '_nothing'}}}"


class Location:
    """A file or folder, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> Self:
        return type(self)(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def arrow_uri(self) -> str:
        """Return the URI that tasks use to access this location through Arrow. It must exist."""
        resolved_path = self._files.resolvePath(self._path).toString()
        return quote(resolved_path, safe=":/@").replace("s3a://", "s3://", 1)

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the files in this folder that end in ``old_suffix`` to end in ``new_suffix``."""
        for name in self.child_names():
            if name.endswith(old_suffix):
                target = self / (name.removesuffix(old_suffix) + new_suffix)
                if not self._files.rename((self / name)._path, target._path):
                    raise OSError(f"cannot create {target}")

    def rename(self, target: Self) -> None:
        """Rename this folder to ``target``, or raise ``FileExistsError`` if the target exists."""
        # If the target is created concurrently, the rename succeeds but nests this folder in it.
        if (
            target.exists()
            or not self._files.rename(self._path, target._path)
            or (target / self._path.getName()).exists()
        ):
            raise FileExistsError(f"another writer has already made {target}")
