"""The three fact tables. Each has exactly one row per source row; unknown columns pass through.

If a dimension is not provided, its foreign key is omitted. Date keys are numeric dates and are
computed without a join, since the warehouse's date dimension contains every observed date. Pass
`calendar` to look them up in a different date dimension instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.functions.text import named
from starmart.operators.calendars import add_date_keys
from starmart.operators.columns import existing_columns
from starmart.operators.joins import (
    left_join_suffixed,
    lookup_date_keys,
    lookup_label,
    lookup_surrogate_key,
)
from starmart.operators.versions import LINE_NO
from starmart.plans.warehouse.dimensions import get_data_columns
from starmart.runtime.sizing import broadcast_if_small

_SESSION_DATE_KEYS = {
    "start_datetime": "start_datetime_date_key",
    "end_datetime": "end_datetime_date_key",
}
_PERIOD_DATE_KEYS = {"start_date": "start_date_key", "end_date": "end_date_key"}


def _with_date_keys(
    df: DataFrame, date_keys: Mapping[str, str], calendar: DataFrame | None
) -> DataFrame:
    return (
        add_date_keys(df, date_keys)
        if calendar is None
        else lookup_date_keys(df, calendar, date_keys)
    )


def _with_surrogate_key(
    df: DataFrame, dim: DataFrame | None, natural_key: str, surrogate_key: str
) -> DataFrame:
    if dim is None or natural_key not in df.columns:
        return df
    return lookup_surrogate_key(df, broadcast_if_small(dim), natural_key, surrogate_key)


def with_frequency_labels(df: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add `payment_frequency_desc` from the lookup's English label, or else its second column."""
    code_col = "payment_frequency_code"
    label_col = "payment_frequency_desc"
    source_col = existing_columns(
        frequencies,
        ["english_description", *get_data_columns(frequencies)[1:], code_col],
    )[0]
    labels = frequencies.select(LINE_NO, code_col, named(source_col).alias(label_col))
    return lookup_label(df, broadcast_if_small(labels), code_col, label_col)


def fact_play_session(
    sessions: DataFrame,
    dim_channel: DataFrame | None = None,
    dim_status: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Build the session fact (batch or streaming) with duration and date, channel and status keys."""
    fact = _with_date_keys(
        sessions.drop("start_instant", "elapsed"), _SESSION_DATE_KEYS, calendar
    )
    fact = _with_surrogate_key(fact, dim_channel, "channel_code", "channel_key")
    fact = _with_surrogate_key(fact, dim_status, "status_code", "status_key")
    ordered_columns = sorted(fact.columns, key=lambda name: name == "duration_minutes")
    fact = fact.select(*map(named, ordered_columns))
    return fact.withColumnRenamed("play_session_id", "play_session_key")


def fact_subscription(
    subscriptions: DataFrame,
    dim_plan: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Build the subscription fact with plan and date keys.

    `user_registration_key` is the registration's natural key. It must not be joined to `user_key`.
    """
    fact = _with_surrogate_key(subscriptions, dim_plan, "plan_id", "plan_key")
    fact = _with_date_keys(fact, _PERIOD_DATE_KEYS, calendar)
    return fact.withColumnRenamed("user_registration_id", "user_registration_key")


def fact_payments(
    subscription_fact: DataFrame,
    dim_plan: DataFrame,
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """Build the payments fact by adding plan cost and billing frequency to the subscription fact.

    The grain is one row per subscription row, not per charge. `plan_id_x` comes from the
    subscription and `plan_id_y` from the price list.
    """
    plan_terms = dim_plan.select(
        "plan_key", "plan_id", "payment_frequency_code", "cost_amount"
    )
    fact = left_join_suffixed(
        subscription_fact, broadcast_if_small(plan_terms), "plan_key"
    )
    return fact if frequencies is None else with_frequency_labels(fact, frequencies)
