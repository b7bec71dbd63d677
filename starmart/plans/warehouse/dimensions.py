"""The five dimensions, built from cleaned extracts. Surrogate keys follow first-seen order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.calendars import add_calendar_attributes, union_observed_dates
from starmart.operators.columns import (
    conform_columns,
    existing_columns,
    select_available,
)
from starmart.operators.joins import left_join_suffixed
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.versions import LINE_NO, deduplicate_keep_first
from starmart.runtime.sizing import broadcast_if_small, is_small

CALENDAR_COLUMNS = (
    "start_datetime",
    "end_datetime",
    "start_date",
    "end_date",
    "registration_date",
)

# The only PII columns loaded into the warehouse: no raw email, address or handle.
PROFILE_COLUMNS = ("username", "email_masked", "first_name", "last_name")


def get_data_columns(df: DataFrame) -> list[str]:
    """Return an extract's columns in file order, excluding the line number."""
    return [name for name in df.columns if name != LINE_NO]


def dim_date(spark: SparkSession, tables: Iterable[DataFrame]) -> DataFrame:
    """Build the date dimension from the dates observed in `tables`. Gaps are not filled."""
    observed_dates = union_observed_dates(
        spark, [(table, CALENDAR_COLUMNS) for table in tables]
    )
    return add_calendar_attributes(observed_dates, "full_date")


def sample_calendar_day(spark: SparkSession, tables: Iterable[DataFrame]) -> DataFrame:
    """Build a minimal `dim_date` from the first row with a date, if any, avoiding a full scan."""
    for table in tables:
        dates = select_available(table, CALENDAR_COLUMNS).dropna(how="all")
        if dates.columns and not dates.isEmpty():
            return dim_date(spark, [dates.limit(1)])
    return dim_date(spark, [])


def _build_code_dimension(
    df: DataFrame, prefix: str, fallbacks: dict[str, str]
) -> DataFrame:
    code_col = f"{prefix}_code"
    name_col = f"{prefix}_name"
    aliases = {
        code_col: (f"play_session_{code_col}", code_col),
        name_col: ("english_description", name_col),
    }
    deduped_df = deduplicate_keep_first(
        conform_columns(df, aliases, fallbacks), [code_col, name_col]
    )
    keyed_df = assign_surrogate_keys(
        deduped_df, f"{prefix}_key", [LINE_NO], small=is_small(df)
    )
    return keyed_df.drop(LINE_NO)


def dim_channel(channels: DataFrame) -> DataFrame:
    """Build the channel dimension, with one row per distinct code and name.

    A missing name column falls back to the first column.
    """
    return _build_code_dimension(
        channels, "channel", {"channel_name": get_data_columns(channels)[0]}
    )


def dim_status(statuses: DataFrame) -> DataFrame:
    """Build the status dimension, with one row per distinct code and name.

    A missing code column falls back to the first column, and a missing name column to the code.
    """
    fallbacks = {
        "status_code": get_data_columns(statuses)[0],
        "status_name": "status_code",
    }
    return _build_code_dimension(statuses, "status", fallbacks)


def dim_plan(plans: DataFrame, frequencies: DataFrame | None = None) -> DataFrame:
    """Build the plan dimension by left-joining the price list to its billing frequency labels.

    Neither side is deduplicated, so the quality checks can detect duplicate plans. A duplicate
    frequency code fans out the matching plan rows.
    """
    order_columns = [LINE_NO]
    if frequencies is not None:
        order_columns.append("_frequency_line")
        labels = frequencies.withColumnsRenamed(
            {
                LINE_NO: "_frequency_line",
                "english_description": "payment_frequency_desc_en",
                "french_description": "payment_frequency_desc_fr",
            }
        )
        plans = left_join_suffixed(
            plans, broadcast_if_small(labels), "payment_frequency_code"
        )
    return assign_surrogate_keys(
        plans, "plan_key", order_columns, small=is_small(plans)
    ).drop(*order_columns)


def dim_user(
    accounts: DataFrame, registrations: DataFrame, *, small: bool = False
) -> DataFrame:
    """Build the user dimension, with one row per distinct profile of each user with an account.

    Unregistered users get a null profile. Both sides are deduplicated before the join, to one row
    per user and per profile, so duplicates cannot cause fan-out. The left join is written as an
    inner join plus an anti join so that adaptive query execution can split the skewed partition
    of a user with many profiles. Set `small` if the result is known to fit in a single task.
    """
    account_columns = existing_columns(accounts, PROFILE_COLUMNS)
    registration_columns = [
        name
        for name in existing_columns(registrations, PROFILE_COLUMNS)
        if name not in account_columns
    ]
    users = deduplicate_keep_first(accounts, ["user_id", *account_columns])
    profiles = deduplicate_keep_first(
        registrations, ["user_id", *registration_columns]
    ).withColumnsRenamed({"user_id": "_registered_user", LINE_NO: "_registration_line"})
    join_condition = users["user_id"].eqNullSafe(profiles["_registered_user"])
    joined_df = users.join(profiles, join_condition).unionByName(
        users.join(
            profiles.select("_registered_user").distinct(), join_condition, "left_anti"
        ),
        allowMissingColumns=True,
    )
    keyed_df = assign_surrogate_keys(
        joined_df, "user_key", [LINE_NO, "_registration_line"], small=small
    )
    return select_available(keyed_df, ["user_key", "user_id", *PROFILE_COLUMNS])
