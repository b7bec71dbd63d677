"""Access to the source extracts of one delivery, in raw and cleaned form."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange
from starmart.functions.numbers import parse_whole_number
from starmart.functions.times import is_date_text_between
from starmart.operators import cleaning
from starmart.operators.columns import (
    conform_columns,
    prevent_filter_pushdown,
    normalize_columns,
    existing_columns,
    require_columns,
)
from starmart.operators.versions import LINE_NO
from starmart.runtime import filesystem
from starmart.runtime.parallel import map_concurrently
from starmart.runtime.sizing import coalesce_if_small
from starmart.sources.conventions import DEFAULT_CONVENTIONS, SourceConventions
from starmart.sources.csv_files import read_csv
from starmart.sources.formats import add_line_numbers
from starmart.sources.layouts import (
    LOOKUP_EXTRACTS,
    EXTRACT_SCHEMAS,
    REGISTRATIONS,
    SESSIONS,
    START_COLUMNS,
    START_MONTH,
    SUBSCRIPTIONS,
    ColumnKind,
)


def standardize_extract(
    name: str, df: DataFrame, conventions: SourceConventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Standardize a file scan's column names, cast its IDs and add line numbers where needed.

    Source-specific conventions are normalized here, so downstream steps do not depend on them.
    """
    schema = EXTRACT_SCHEMAS[name]
    df = normalize_columns(df)
    if LINE_NO in schema.columns and LINE_NO not in df.columns:
        df = add_line_numbers(df)
    df = conform_columns(
        df,
        {canonical: (canonical, alias) for canonical, alias in schema.aliases.items()},
    )
    if conventions.missing_markers:
        df = cleaning.nullify_missing_markers(df, markers=conventions.missing_markers)
    temporal_columns = schema.of_kind(
        ColumnKind.TIME, ColumnKind.DATE, ColumnKind.ARRIVAL
    )
    df = cleaning.normalize_timestamp_formats(
        df, temporal_columns, conventions.time_formats
    )
    for arrival_column in existing_columns(df, schema.of_kind(ColumnKind.ARRIVAL)):
        if dict(df.dtypes)[arrival_column] != "timestamp_ntz":
            df = df.withColumn(
                arrival_column, F.col(arrival_column).try_cast("timestamp_ntz")
            )
    integer_columns = [
        c for c in schema.of_kind(ColumnKind.INTEGER) if c not in conventions.text_ids
    ]
    if schema.matched_id in integer_columns:
        df = cleaning.coerce_key(df, schema.matched_id, name)
    df = cleaning.coerce_integers(df, integer_columns, parse_whole_number)
    if conventions.infer_types:
        df = cleaning.infer_types(
            df, [c for c in df.columns if c not in schema.columns]
        )
    return coalesce_if_small(df) if name in LOOKUP_EXTRACTS else df


def clean_extract(name: str, landed: DataFrame) -> DataFrame:
    """Cast a raw extract to its column types, nullifying missing markers and invalid values.

    The operation is idempotent and drops no rows.
    """
    schema = EXTRACT_SCHEMAS[name]
    df = cleaning.coerce_timestamps(landed, schema.of_kind(ColumnKind.TIME))
    df = cleaning.coerce_dates(df, schema.of_kind(ColumnKind.DATE))
    df = cleaning.coerce_expiry(df, schema.of_kind(ColumnKind.EXPIRY))
    df = cleaning.coerce_numeric(df, schema.of_kind(ColumnKind.MONEY))
    df = cleaning.nullify_missing_markers(df)
    return cleaning.mask_emails(df) if name == REGISTRATIONS else df


def clean_sessions(landed: DataFrame) -> DataFrame:
    """Clean batch or streaming sessions and add the columns from `add_durations`."""
    if START_MONTH in landed.columns:
        return landed.drop(START_MONTH)
    if "start_datetime" not in landed.columns:
        return clean_extract(SESSIONS, landed)
    if "end_datetime" not in landed.columns:
        return prevent_filter_pushdown(
            clean_extract(SESSIONS, landed), "start_datetime"
        )
    durations_df = cleaning.add_durations(landed, "start_datetime", "end_datetime")
    return cleaning.nullify_missing_markers(durations_df)


def clean_session_dates(landed: DataFrame) -> DataFrame:
    """Clean batch or streaming sessions for jobs that need no time of day, end time or duration.

    `start_datetime` is parsed as a date only, which is much cheaper.
    """
    dates_df = cleaning.coerce_dates(landed.drop("end_datetime"), ["start_datetime"])
    return prevent_filter_pushdown(
        cleaning.nullify_missing_markers(dates_df), "start_datetime"
    )


def clean_subscriptions(landed: DataFrame) -> DataFrame:
    """Clean batch or streaming subscriptions for jobs that filter on the start date."""
    return prevent_filter_pushdown(clean_extract(SUBSCRIPTIONS, landed), "start_date")


def find_extract_path(
    spark: SparkSession, folder: str, name: str, extension: str
) -> str | None:
    """Return an extract's file or folder path under any of its names, or None if it is missing."""
    names = (name, *EXTRACT_SCHEMAS[name].other_names)
    paths = (
        f"{folder}/{stem}{suffix}" for suffix in (f".{extension}", "") for stem in names
    )
    return next((path for path in paths if filesystem.exists(spark, path)), None)


class Extracts:
    """A collection of extracts, loaded lazily by name. Any extract may be missing."""

    def __init__(
        self,
        spark: SparkSession,
        open_extract: Callable[[str], DataFrame | None],
        conventions: SourceConventions = DEFAULT_CONVENTIONS,
    ):
        self.spark = spark
        self.conventions = conventions
        self._open_extract = open_extract
        self._landed: dict[str, DataFrame | None] = {}

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        conventions: SourceConventions = DEFAULT_CONVENTIONS,
    ) -> "Extracts":
        """Create extracts from existing DataFrames."""
        return cls(spark, tables.get, conventions)

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        folder: str,
        conventions: SourceConventions = DEFAULT_CONVENTIONS,
    ) -> "Extracts":
        """Load from a folder with one Parquet file or folder per extract, e.g. `user_plan.parquet`.

        The folder can hold raw extracts or the output of `write_prepared`.
        """

        def open_extract(name: str) -> DataFrame | None:
            path = find_extract_path(spark, folder, name, "parquet")
            return spark.read.parquet(path) if path else None

        return cls(spark, open_extract, conventions)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        conventions: SourceConventions = DEFAULT_CONVENTIONS,
    ) -> "Extracts":
        """Load from a folder with one CSV file or folder per extract, e.g. `user_plan.csv`.

        Headers and records are validated eagerly, so a malformed file fails before anything is
        published. See `read_csv`.
        """

        def open_extract(name: str) -> DataFrame | None:
            path = find_extract_path(spark, folder, name, "csv")
            needs_line_numbers = LINE_NO in EXTRACT_SCHEMAS[name].columns
            return read_csv(spark, path, numbered=needs_line_numbers) if path else None

        extracts = cls(spark, open_extract, conventions)
        optional_columns = (
            () if conventions.sessions_need_start else (START_COLUMNS[SESSIONS],)
        )
        for name in extracts.delivered():
            required = [
                column
                for column in EXTRACT_SCHEMAS[name].required
                if column not in optional_columns
            ]
            require_columns(extracts.raw(name), required, name)
        return extracts

    def open(self, names: Iterable[str]) -> "Extracts":
        """Open several extracts concurrently, for a job that needs all of them."""
        map_concurrently(
            self.spark, self._find, [name for name in names if name not in self._landed]
        )
        return self

    def delivered(self) -> list[str]:
        """Return the names of the extracts present in the delivery."""
        self.open(EXTRACT_SCHEMAS)
        return [name for name in EXTRACT_SCHEMAS if name in self]

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def raw(self, name: str) -> DataFrame:
        """Return a standardized extract with its string values not yet cleaned."""
        raw_df = self._find(name)
        if raw_df is None:
            raise FileNotFoundError(f"the extract {name} was not delivered")
        return raw_df

    def cleaned(self, name: str) -> DataFrame:
        """Return an extract cleaned with `clean_extract`."""
        return clean_extract(name, _drop_start_month(self.raw(name)))

    def values(self, name: str, column: str) -> DataFrame:
        """Return a single column of an extract, cleaned with `clean_extract`."""
        return clean_extract(name, self.raw(name).select(column))

    def optional(self, name: str) -> DataFrame | None:
        """Return a cleaned extract, or None if it is missing."""
        return self.cleaned(name) if name in self else None

    def all_cleaned(self) -> dict[str, DataFrame]:
        """Return all delivered extracts, cleaned and keyed by name."""
        return map_concurrently(self.spark, self.cleaned, self.delivered())

    def sessions(self, date_range: DateRange | None = None) -> DataFrame:
        """Return sessions cleaned with `clean_sessions`, optionally filtered by start date."""
        return self._starting(SESSIONS, date_range, clean_sessions)

    def session_dates(self, date_range: DateRange | None = None) -> DataFrame:
        """Like `sessions`, but use the cheaper `clean_session_dates`."""
        return self._starting(SESSIONS, date_range, clean_session_dates)

    def subscriptions(self, date_range: DateRange | None = None) -> DataFrame:
        """Return cleaned subscriptions, optionally filtered by start date."""
        return self._starting(SUBSCRIPTIONS, date_range, clean_subscriptions)

    def _find(self, name: str) -> DataFrame | None:
        if name not in self._landed:
            df = self._open_extract(name)
            self._landed[name] = (
                None if df is None else standardize_extract(name, df, self.conventions)
            )
        return self._landed[name]

    def _starting(
        self,
        name: str,
        date_range: DateRange | None,
        clean_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        raw_df = self.raw(name)
        start_column = START_COLUMNS[name]
        if date_range is None:
            return _drop_start_month(clean_fn(raw_df))
        cleaned_df = _drop_start_month(
            clean_fn(_prefilter_by_date_range(raw_df, start_column, date_range))
        )
        return cleaned_df.filter(date_range.holds(F.col(start_column)))


def _drop_start_month(df: DataFrame) -> DataFrame:
    return df.drop(START_MONTH) if START_MONTH in df.columns else df


def _prefilter_by_date_range(
    landed: DataFrame, column: str, date_range: DateRange
) -> DataFrame:
    """Apply a pushdown-friendly filter that keeps a superset of the rows starting in the range."""
    if START_MONTH in landed.columns:
        return landed.filter(date_range.from_month_start().holds(F.col(START_MONTH)))
    if column in cleaning.text_columns(landed):
        # Strings with leading spaces do not sort by date, so leave them to the exact filter.
        date_text = F.col(column)
        return landed.filter(
            is_date_text_between(date_text, *date_range) | date_text.startswith(" ")
        )
    return landed.filter(date_range.holds(F.col(column)))
