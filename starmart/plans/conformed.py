"""Conformed definitions shared by all jobs: code labels, plan terms, owners and current periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange
from starmart.operators.calendars import fill_missing_days
from starmart.operators.cleaning import classify_plans
from starmart.operators.joins import left_enrich, lookup_label
from starmart.operators.versions import deduplicate_keep_last, get_latest_versions
from starmart.plans.warehouse.dimensions import dim_channel, dim_status
from starmart.plans.warehouse.facts import with_frequency_labels
from starmart.runtime.sizing import broadcast_if_small

# Subscription rows with the same key are versions of the same period.
PERIOD_KEY = ("user_registration_id", "plan_id", "start_date")
PERIOD_PRECEDENCE = ("received_at", "end_date", "payment_detail_id")


def with_channel_names(rows: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the latest `channel_name` for each row's code, consistent with the session fact's key."""
    channel_dim = broadcast_if_small(dim_channel(channels))
    return lookup_label(
        rows, channel_dim, "channel_code", "channel_name", order="channel_key"
    )


def with_status_names(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add `status_name`, using the same lookup rule as `with_channel_names`."""
    status_dim = broadcast_if_small(dim_status(statuses))
    return lookup_label(
        rows, status_dim, "status_code", "status_name", order="status_key"
    )


def get_plan_terms(plans: DataFrame) -> DataFrame:
    """Return each plan's frequency code and cost from its last record in the price list."""
    terms = deduplicate_keep_last(
        plans, "plan_id", ["payment_frequency_code", "cost_amount"]
    )
    return broadcast_if_small(terms)


def with_plan_terms(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Add `payment_frequency_code` and `cost_amount`; both are null for an unknown plan."""
    return left_enrich(rows, get_plan_terms(plans), "plan_id")


def with_plan_types(
    rows: DataFrame, plans: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Add the plan's terms, its `payment_frequency_desc` and its `plan_type`."""
    return classify_plans(
        with_frequency_labels(with_plan_terms(rows, plans), frequencies)
    )


def get_registration_owners(registrations: DataFrame) -> DataFrame:
    """Return each registration id with the user from its last record, dropping rows with nulls."""
    return deduplicate_keep_last(
        registrations, "user_registration_id", ["user_id"]
    ).dropna()


def with_owners(rows: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add the `user_id` that owns each row's registration, or null if it has no owner."""
    return left_enrich(
        rows, get_registration_owners(registrations), "user_registration_id"
    )


def with_payment_methods(
    rows: DataFrame, payment_details: DataFrame, *columns: str
) -> DataFrame:
    """Add columns from the last payment detail record for each row's `payment_detail_id`."""
    methods = deduplicate_keep_last(payment_details, "payment_detail_id", columns)
    return left_enrich(rows, methods, "payment_detail_id", nulls_match=False)


def get_distinct_periods(subscriptions: DataFrame) -> DataFrame:
    """Return distinct period keys (batch or streaming); use if end date and payment don't matter."""
    return subscriptions.select(*PERIOD_KEY).dropna().distinct()


def get_current_periods(subscriptions: DataFrame) -> DataFrame:
    """Return the latest version of each period, dropping rows with a null in any key column."""
    return get_latest_versions(
        subscriptions.dropna(subset=PERIOD_KEY), PERIOD_KEY, PERIOD_PRECEDENCE
    )


def get_first_subscriptions(
    registrations: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return each registration owner with their `first_subscription` date, or null if none."""
    output_col = "first_subscription"
    first_starts = subscriptions.groupBy("user_registration_id").agg(
        F.min("start_date").alias(output_col)
    )
    owner_starts = get_registration_owners(registrations).join(
        first_starts, "user_registration_id", "left"
    )
    return owner_starts.groupBy("user_id").agg(F.min(output_col).alias(output_col))


def filter_player_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the sessions that have a user id and a start time."""
    return sessions.filter(
        F.col("user_id").isNotNull() & F.col("start_datetime").isNotNull()
    )


def filter_reportable_sessions(sessions: DataFrame) -> DataFrame:
    """Keep the sessions counted in usage reports: those with a session id and a start time."""
    has_id = F.col("play_session_id").isNotNull()
    has_start = F.col("start_datetime").isNotNull()
    return sessions.filter(has_id & has_start)


def get_play_days(sessions: DataFrame) -> DataFrame:
    """Return one row per `user_id` and `day` with a session start, which bounds rows per user."""
    day = F.to_date("start_datetime").alias("day")
    return filter_player_sessions(sessions).select("user_id", day).distinct()


def count_daily_sessions(
    sessions: DataFrame, channels: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count `sessions` per `channel_name` and `day`, zero-filled, for channels used in the range."""
    counts = (
        with_channel_names(filter_reportable_sessions(sessions), channels)
        .groupBy("channel_name", F.to_date("start_datetime").alias("day"))
        .agg(F.count("*").alias("sessions"))
    )
    return fill_missing_days(counts, ["channel_name"], "sessions", date_range)
