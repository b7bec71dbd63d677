"""Parsing of small session CSV files from hosting sites, ingested as one row per file.

Each file has its own header, but Spark's CSV source applies one header to all files in a read.
Records and fields are therefore extracted with regular expressions, and columns are resolved by
name per file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_text import split_fields, unquote
from starmart.functions.text import header_name, null_if_missing
from starmart.functions.value_types import compatible_type_mask, narrowest_type
from starmart.operators.cleaning import (
    coerce_integers,
    coerce_timestamps,
    nullify_missing_markers,
)
from starmart.operators.skew import salted_lookup
from starmart.runtime.workspace import stage_as_table
from starmart.sources.formats import ACCEPTED, write_with_quarantine
from starmart.sources.layouts import (
    EXTRACT_SCHEMAS,
    SESSION_CONTENT_COLUMNS,
    SESSIONS,
    ColumnKind,
)

EXPECTED_COLUMNS = (
    "play_session_id",
    "start_datetime",
    "end_datetime",
    "channel_code",
    "status_code",
)
REASON_HEADER_COLLISION = "header names collide"
REASON_TOO_MANY_FIELDS = "more fields than the header"

_SESSION_SCHEMA = EXTRACT_SCHEMAS[SESSIONS]

# Possessive quantifiers never backtrack, so long fields cannot cause a stack overflow.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n)'
_RECORD_PATTERN = rf"(?!\r?\n|\z|\A\ufeff)(?:{_UNQUOTED_LINE_PATTERN}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's normalized header `names` and a `has_collision` flag for duplicate names."""
    header, names = F.col("_header"), F.col("names")
    fields = split_fields(header)
    parsed_names = F.when(
        header != "", F.transform(fields, lambda field: header_name(unquote(field)))
    )
    return (
        files_df.withColumn("_header", F.regexp_extract("csv_text", _RECORD_PATTERN, 0))
        .withColumn("names", parsed_names.otherwise(F.array()))
        .withColumn("has_collision", F.size(F.array_distinct(names)) < F.size(names))
    )


def _place(column: str) -> Column:
    """Return a column's 1-based header position, falling back to its alias, or 0 if not found."""
    position = F.array_position("names", column)
    if column in _SESSION_SCHEMA.aliases:
        alias_position = F.array_position("names", _SESSION_SCHEMA.aliases[column])
        position = F.when(position > 0, position).otherwise(alias_position)
    return position.cast("int")


def audit_headers(files_df: DataFrame) -> DataFrame:
    """Report each file's normalized header, missing expected columns and name collisions."""
    missing_columns = [
        F.when(_place(column) == 0, column) for column in EXPECTED_COLUMNS
    ]
    return _with_header(files_df).select(
        "file_name",
        F.size("names").alias("column_count"),
        F.array_join("names", ",").alias("header"),
        F.concat_ws(",", *missing_columns).alias("missing_columns"),
        "has_collision",
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse files into one cleaned session row per record, numbered within each file.

    Missing columns and the missing fields of short records are null. Malformed input gets a
    `reason` and its `raw_text` instead of values. This applies to records with more fields than
    their header, and to files with duplicate header names, which yield a single unnumbered row.
    """
    has_collision = F.col("has_collision")
    reason = F.col("reason")
    all_records = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
    records = F.when(has_collision, F.array("csv_text")).otherwise(all_records)
    has_extra_fields = F.size("fields") > F.col("width")
    field_values = {
        name: F.when(reason.isNull(), F.get("fields", F.col("places")[index] - 1))
        for index, name in enumerate(SESSION_CONTENT_COLUMNS)
    }
    parsed_df = (
        _with_header(files_df)
        .select(
            "file_name",
            "has_collision",
            F.size("names").alias("width"),
            F.array(*map(_place, SESSION_CONTENT_COLUMNS)).alias("places"),
            records.alias("records"),
        )
        # A non-outer explode makes Spark filter on the array first, running the regex twice more.
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .filter(has_collision | (F.col("record_no") > 0))
        .withColumn("fields", F.when(~has_collision, split_fields(F.col("record"))))
        .withColumn(
            "reason",
            F.when(has_collision, REASON_HEADER_COLLISION).when(
                has_extra_fields, REASON_TOO_MANY_FIELDS
            ),
        )
        .withColumns(field_values)
        .select(
            "file_name",
            F.when(~has_collision, F.col("record_no").cast("bigint")).alias(
                "record_no"
            ),
            *(unquote(F.col(name)).alias(name) for name in SESSION_CONTENT_COLUMNS),
            "reason",
            F.when(reason.isNotNull(), F.col("record")).alias("raw_text"),
        )
    )
    typed_df = coerce_integers(parsed_df, _SESSION_SCHEMA.of_kind(ColumnKind.INTEGER))
    typed_df = coerce_timestamps(typed_df, _SESSION_SCHEMA.of_kind(ColumnKind.TIME))
    return nullify_missing_markers(typed_df, _SESSION_SCHEMA.of_kind(ColumnKind.TEXT))


def load_session_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write parsed records to a folder, quarantining malformed ones, and return the valid sessions."""
    written_df = write_with_quarantine(
        parse_records(files_df), F.col("reason").isNull(), folder
    )
    sessions_df = written_df.filter(F.col("outcome") == ACCEPTED)
    return sessions_df.select("file_name", "record_no", *SESSION_CONTENT_COLUMNS)


def infer_file_column_types(files_df: DataFrame) -> DataFrame:
    """Return value and null counts, inferred type and common cross-file type per file and column.

    Files with duplicate header names and records with too many fields are ignored. A column with
    no values has a null type.
    """
    is_data_row = F.col("record_no") > 0
    value = F.col("value")
    type_mask = F.col("fitting")
    records = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
    # Keep the header as record 0, so that a header-only file still reports its columns.
    stats_df = (
        _with_header(files_df)
        .filter(~F.col("has_collision"))
        .select(
            "file_name", "names", F.posexplode(records).alias("record_no", "record")
        )
        .withColumn("fields", split_fields(F.col("record")))
        .filter(F.size("fields") <= F.size("names"))
        .select(
            "*", F.inline(F.arrays_zip("names", "fields")).alias("column_name", "field")
        )
        .withColumn(
            "value", F.when(is_data_row, null_if_missing(unquote(F.col("field"))))
        )
        .groupBy("file_name", "column_name")
        .agg(
            F.count(value).alias("value_count"),
            F.count_if(is_data_row & value.isNull()).alias("null_count"),
            F.bit_and(compatible_type_mask(value)).alias("fitting"),
        )
    )
    stats_df = stage_as_table(stats_df, "column-types")
    common_type = narrowest_type(F.bit_and(type_mask)).alias("common_type")
    types_df = stats_df.withColumn("data_type", narrowest_type(type_mask)).drop(
        "fitting"
    )
    return salted_lookup(
        types_df, stats_df.groupBy("column_name").agg(common_type), "column_name"
    )
