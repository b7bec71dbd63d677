"""Helpers for writing landing directories and querying them with DuckDB."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmart.plain_sql import with_definitions
from starmart.sources.layouts import EXTRACT_SCHEMAS, SESSION_FILES, ColumnKind

_ARROW_TYPES = {ColumnKind.INTEGER: pa.int64(), ColumnKind.ARRIVAL: pa.timestamp("us")}
_COLUMNS = {name: schema.columns for name, schema in EXTRACT_SCHEMAS.items()} | {
    SESSION_FILES: {
        "file_name": ColumnKind.TEXT,
        "csv_text": ColumnKind.TEXT,
        "received_at": ColumnKind.ARRIVAL,
    }
}
SCHEMAS = {
    name: pa.schema(
        [
            (column, _ARROW_TYPES.get(kind, pa.string()))
            for column, kind in columns.items()
        ]
    )
    for name, columns in _COLUMNS.items()
}


def make_landing_table(name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with an extract's landing schema from rows that may omit columns."""
    defaults = {"received_at": datetime(2024, 1, 1)}
    records = [
        {"line_no": line_no, **defaults, **row}
        for line_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, SCHEMAS[name])


def write_landing(
    folder: Path, extracts: dict[str, list[dict]], part: str = "part-0"
) -> str:
    """Write one Parquet file to each extract's directory. Omitted extracts get an empty file."""
    for name in SCHEMAS:
        extract_dir = folder / f"{name}.parquet"
        extract_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_landing_table(name, extracts.get(name, [])),
            extract_dir / f"{part}.parquet",
        )
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the extracts in the directory registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(name)
        return connection.sql(statement).to_arrow_table()


def select(folder: str, query: str) -> list[tuple]:
    """Run a query that may reference the library's shared SQL definitions and return its rows."""
    table = run_sql(folder, with_definitions(query))
    return list(zip(*(column.to_pylist() for column in table.columns)))
