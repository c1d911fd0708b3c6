"""Reference implementations of each job's output in plain DuckDB SQL over the raw tables.

The queries are stored in ``sql`` folders next to the jobs, one file per result, and the tests
compare job output against them. They favour clarity over scalability. A query may reference another
by its file name; these references are resolved here as common table expressions.
"""

import re
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """SQL queries loaded from this package and any additional folders."""

    def __init__(self, *extra_folders: Path):
        folders = [Path(__file__).parent, *extra_folders]
        files = [file for folder in folders for file in sorted(folder.rglob("*.sql"))]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query that depends only on the raw tables."""
        ctes = [f"{cte} AS (\n{self._texts[cte]})" for cte in self._with_inputs(name)]
        return "WITH RECURSIVE " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _with_inputs(self, name: str) -> list[str]:
        """Return a query's transitive dependencies in topological order, followed by its name."""
        direct_deps = [
            n for n in _TABLE_NAME.findall(self._texts[name]) if n in self and n != name
        ]
        all_deps = [cte for dep in direct_deps for cte in self._with_inputs(dep)]
        return [*dict.fromkeys(all_deps), name]
