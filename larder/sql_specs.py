"""Independent DuckDB SQL reference queries that define each query's expected result.

The statements live in each package's ``sql`` folder, one file per result. The library never runs
them; the tests compare against them.
"""

import re
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).parent


class SqlSpecs:
    """A registry of the ``.sql`` files under the given folders, keyed by file stem."""

    def __init__(self, *folders: Path) -> None:
        self._files = {
            file.stem: file for folder in folders for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Return the named statement, expanding each ``${other}`` reference into a subquery.

        A statement can reuse another on different input by defining the table that the other reads.
        """
        sql = self._files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{self.statement(match[1])})", sql
        )
