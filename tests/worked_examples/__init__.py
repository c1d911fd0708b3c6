"""Small synthetic job inputs with hand-computed expected rows."""

from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class Example:
    """Raw input tables and a job's expected output, with dates and timestamps as ISO strings.

    ``where`` filters a large result before comparison, and ``without`` lists columns to drop
    because they only identify input rows.
    """

    tables: dict[str, list[dict]]
    rows: list[tuple]
    options: dict[str, Any] = field(default_factory=dict)
    where: str = "true"
    without: tuple[str, ...] = ()
