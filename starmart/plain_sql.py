"""Reference SQL (DuckDB dialect) that the tests compare query results against.

Each query's SQL is in `sql/<function name>.sql` next to its module. It reads the landed extracts
as views of the same name, either directly or through the shared CTEs in `sources/sql/` and
`plans/sql/`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEFINITION_FILES = (
    _PACKAGE_DIR / "sources" / "sql" / "cleaned_extracts.sql",
    _PACKAGE_DIR / "plans" / "sql" / "conformed_tables.sql",
)


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs to a query to make it self-contained."""
    definitions = ",\n".join(
        path.read_text(encoding="utf-8") for path in _DEFINITION_FILES
    )
    return f"WITH\n{definitions}\nSELECT * FROM (\n{query}\n)"


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_definitions(path.read_text(encoding="utf-8")) if path.exists() else None
