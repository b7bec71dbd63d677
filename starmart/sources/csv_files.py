"""A splittable CSV reader that applies the same parsing rules to files of any size.

Spark's built-in reader either splits a file and breaks records with quoted newlines, or reads each
file in a single task and infers one line ending for it. This reader scans files as lines, in splits.
For multiline records, each split's initial quote state is derived from the preceding splits, which
requires staging the lines. Files with one record per line can be read directly, without staging.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.csv_text import (
    count_fields,
    ends_in_quotes,
    split_fields,
    unquote,
)
from starmart.operators.columns import SchemaError, normalize_names, existing_columns
from starmart.operators.keys import assign_surrogate_keys, number_in_file_order
from starmart.operators.versions import LINE_NO
from starmart.runtime.lineage import input_size_bytes
from starmart.runtime.sizing import SMALL_BYTES, is_small, coalesce_if_small
from starmart.runtime.workspace import stage_as_table

_SPLIT_KEY = ["file", "block"]
_POSITION_KEY = [*_SPLIT_KEY, "serial"]


class MalformedCsvError(ValueError):
    """Raised when a record cannot be parsed without losing or misaligning values."""


def _record() -> Column:
    """Return the text of a line or merged record, stripping the CR of a trailing CRLF."""
    text = F.col("text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _store(records: DataFrame) -> DataFrame:
    """Stage records with their field count (`width`), keeping positions stable for later passes."""
    return stage_as_table(
        records.withColumn("width", count_fields(_record())), "csv-records"
    )


def _track_quote_state(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `before` and `after` flags for whether each line or split starts and ends inside quotes.

    Each row is a state transition: `opens` and `stays` say whether it ends inside quotes when it
    starts outside or inside them, respectively. If the two are equal, the row resets the state to
    that value; otherwise it preserves or toggles the state.
    """
    opens = F.col("opens")
    stays = F.col("stays")
    flipped = F.col("flipped")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_reset = F.last(
        F.when(opens == stays, opens != flipped), ignorenulls=True
    ).over(running_window)
    return (
        transitions_df.withColumn(
            "flipped", F.count_if(opens & ~stays).over(running_window) % 2 == 1
        )
        .withColumn("after", F.coalesce(last_reset, initial_state) != flipped)
        .withColumn("before", F.coalesce(F.lag("after").over(window), initial_state))
    )


def _find_multiline_splits(lines_df: DataFrame) -> DataFrame:
    """Return the splits that contain part of a multiline record, with their initial quote state.

    `entry` is whether the split starts inside quotes, and `opened_at` is the position of the last
    line of the split where that record started. `own_end` is the position of this split's last line.
    """
    opens, stays = F.col("opens"), F.col("stays")
    transitions = F.collect_list(
        F.when(opens | ~stays, F.struct("serial", "opens", "stays"))
    )

    def compute_final_state(initial_state: bool) -> Column:
        def apply_transition(in_quotes: Column, transition: Column) -> Column:
            return F.when(in_quotes, transition["stays"]).otherwise(transition["opens"])

        return F.aggregate("turns", F.lit(initial_state), apply_transition)

    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.sort_array(transitions).alias("turns"),
        F.bool_or(opens).alias("any_opens"),
        F.bool_and(stays).alias("all_stay"),
        F.struct("block", F.max("serial").alias("serial")).alias("own_end"),
    )
    splits_df = splits_df.withColumns(
        {"opens": compute_final_state(False), "stays": compute_final_state(True)}
    )
    file_window = Window.partitionBy("file").orderBy("block")
    splits_df = _track_quote_state(splits_df.drop("turns"), file_window, F.lit(False))

    end_if_starts_record = F.when(
        ~(F.col("before") & F.col("all_stay")), F.col("own_end")
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_states_df = splits_df.select(
        *_SPLIT_KEY,
        "own_end",
        "any_opens",
        F.col("before").alias("entry"),
        F.last(end_if_starts_record, ignorenulls=True)
        .over(preceding_window)
        .alias("opened_at"),
        (F.col("after") & F.lead("block").over(file_window).isNull()).alias(
            "never_closed"
        ),
    )
    return stage_as_table(
        split_states_df.filter(F.col("entry") | F.col("any_opens")), "csv-splits"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into one row per record, shuffling only the splits with multiline records."""
    text = F.col("text")
    lines_df = lines_df.withColumns(
        {
            "opens": ends_in_quotes(text, begins_in_quotes=False),
            "stays": ~text.contains('"') | ends_in_quotes(text, begins_in_quotes=True),
        }
    )
    splits_df = _find_multiline_splits(lines_df)
    if unclosed_split := splits_df.filter("never_closed").first():
        raise MalformedCsvError(
            f"{unclosed_split['file']} has a quote that is never closed"
        )

    # Safe to broadcast: `splits_df` has at most one row per input split.
    passthrough_df = lines_df.join(F.broadcast(splits_df), _SPLIT_KEY, "anti")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("serial")
    quote_state_df = _track_quote_state(
        lines_df.join(F.broadcast(splits_df), _SPLIT_KEY), split_window, F.col("entry")
    )

    # Key each record by the position of its last line within the split where it starts.
    record_end = F.when(~F.col("after"), F.struct("block", "serial"))
    reverse_window = Window.partitionBy(*_SPLIT_KEY).orderBy(F.desc("serial"))
    is_continuation = F.bool_and("before").over(split_window)
    local_position = F.coalesce(
        F.last(record_end, ignorenulls=True).over(reverse_window), "own_end"
    )
    keyed_df = quote_state_df.withColumn(
        "at", F.when(is_continuation, F.col("opened_at")).otherwise(local_position)
    )

    is_fragment = F.col("before") | F.col("after")
    fragments = F.sort_array(F.collect_list(F.struct("block", "serial", "text")))[
        "text"
    ]
    by_record = keyed_df.filter(is_fragment).groupBy("file", "at")
    merged_df = by_record.agg(F.array_join(fragments, "\n").alias("text"))
    single_line_df = passthrough_df.select(*_POSITION_KEY, "text").union(
        keyed_df.filter(~is_fragment).select(*_POSITION_KEY, "text")
    )
    return single_line_df.union(merged_df.select("file", "at.*", "text"))


def _parse_fields(record: Column) -> Column:
    return F.transform(split_fields(record), unquote)


def _normalize_header(names: list[str]) -> list[str]:
    return list(normalize_names(name or f"unnamed_{i}" for i, name in enumerate(names)))


def _detect_simple_header(lines_df: DataFrame) -> Row | None:
    """Return the header's `text` and `names` if every other non-empty line is a record, else None.

    Every file must start with the same header line and not repeat it, and every line must be a
    complete record with no more fields than the header.
    """
    non_empty_df = lines_df.withColumn("record", _record()).filter(
        F.col("record") != ""
    )
    record = F.col("record")
    header = non_empty_df.select(
        record.alias("text"), _parse_fields(record).alias("names")
    ).first()
    if header is None:
        return None
    is_header = record == header["text"]
    fits_header = (count_fields(record) <= len(header["names"])).eqNullSafe(True)
    splits_df = non_empty_df.groupBy(*_SPLIT_KEY).agg(
        F.min_by(is_header, "serial").alias("has_header_first"),
        F.count_if(is_header).alias("headers"),
        F.bool_and(fits_header).alias("fits"),
    )
    is_simple = (
        F.min_by("has_header_first", "block")
        & (F.sum("headers") == 1)
        & F.bool_and("fits")
    )
    files_df = splits_df.groupBy("file").agg(is_simple.alias("is_plain"))
    return header if files_df.filter(~F.col("is_plain")).isEmpty() else None


def _collect_headers(records: DataFrame) -> list[Row]:
    """Collect each distinct header's `names`, line positions, widest file and any malformed file."""
    by_file = coalesce_if_small(records).filter(_record() != "").groupBy("file")
    first_record = F.min(F.struct("block", "serial", _record().alias("text")))
    files_df = by_file.agg(
        first_record.alias("header"),
        F.max("width").alias("width"),
        F.bool_or(F.col("width").isNull()).alias("is_broken"),
    )
    names = _parse_fields(F.col("header.text")).alias("names")
    headers_df = files_df.groupBy(names).agg(
        F.concat_ws(",", F.collect_list("header.serial")).alias("serials"),
        F.max(F.struct("width", "file")).alias("widest"),
        F.min(F.when(F.col("is_broken"), F.col("file"))).alias("broken_file"),
    )
    return headers_df.collect()


def _resolve_column_names(headers: list[Row], path: str) -> list[str]:
    """Return the normalized column names, raising on malformed records or mismatched headers."""
    distinct_headers = set()
    for header in headers:
        names, widest = header["names"], header["widest"]
        if header["broken_file"]:
            raise MalformedCsvError(
                f"{header['broken_file']} has text after a closing quote"
            )
        if widest["width"] > len(names):
            raise MalformedCsvError(
                f"{widest['file']} has a record of {widest['width']} fields"
                f" under a header of {len(names)}"
            )
        distinct_headers.add(tuple(_normalize_header(names)))
    if len(distinct_headers) > 1:
        raise SchemaError(f"the files of {path} differ in their header")
    return list(distinct_headers.pop()) if distinct_headers else []


def _records_to_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    """Parse records into the named columns, keeping `line_no` as the first column if present."""
    line_no_cols = existing_columns(rows, [LINE_NO])
    values = (unquote(F.get("fields", i)) for i in range(len(names)))
    fields_df = rows.withColumn("fields", split_fields(_record()))
    return fields_df.select(
        *line_no_cols, *(F.nullif(v, F.lit("")) for v in values)
    ).toDF(*line_no_cols, *names)


def _read_direct(raw_df: DataFrame, header: Row, numbered: bool) -> DataFrame:
    """Parse files accepted by `_detect_simple_header`. Splits are in order, so no sort is needed."""
    names = _normalize_header(header["names"])
    rows = raw_df.filter(~_record().isin("", header["text"]))
    if numbered and LINE_NO not in names:
        rows = number_in_file_order(rows, LINE_NO)
    return _records_to_columns(rows, names)


def _read_via_staging(lines_df: DataFrame, path: str, numbered: bool) -> DataFrame:
    """Parse arbitrary CSV files through a staging table, raising an error if they are invalid."""
    records = _store(lines_df)
    headers = _collect_headers(records)
    if any(header["broken_file"] for header in headers):
        records = _store(_merge_multiline_records(records))
        headers = _collect_headers(records)
    names = _resolve_column_names(headers, path)

    header_serials = ",".join(["-1", *(header["serials"] for header in headers)])
    rows = records.filter(f"serial NOT IN ({header_serials})").filter(_record() != "")
    if numbered and LINE_NO not in names:
        rows = assign_surrogate_keys(
            rows, LINE_NO, _POSITION_KEY, small=is_small(records)
        )
    return _records_to_columns(rows, names)


def read_csv(spark: SparkSession, path: str, *, numbered: bool = False) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of them, as string columns with normalized names.

    Records may end in any mix of LF and CRLF, and empty lines are skipped. Empty fields and missing
    trailing fields become null. Records with more fields than the header, malformed quoting and
    mismatched headers across files raise an error eagerly, rather than in a later job.

    With `numbered`, `line_no` is added as the first column unless it already exists. It holds each
    record's position across the files, ordered by file name. The files must not change while the
    DataFrame is in use.
    """
    raw_df = spark.read.schema("text string").text(path, lineSep="\n")
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        "text",
    )
    # Always stage small inputs: it is cheap, and the staged row count can qualify them for broadcast.
    if (input_size_bytes(raw_df) or 0) > SMALL_BYTES and (
        header := _detect_simple_header(lines_df)
    ):
        return _read_direct(raw_df, header, numbered)
    return _read_via_staging(lines_df, path, numbered)
