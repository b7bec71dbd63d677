"""Jobs, organized by subject area.

Each subpackage contains modules of DataFrame transformations. `queries` runs them on a directory
of landed Parquet extracts, and `sql/` holds the reference SQL for the tests. Queries that write
take an `output` directory, which defaults to a new one in shared storage.
"""

ANALYSIS_YEAR = 2024
