"""Referential integrity checks and deduplication for incoming sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import null_if_missing
from starmart.operators.joins import add_membership_flag
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.skew import salted_lookup
from starmart.operators.versions import deduplicate_keep_first
from starmart.runtime.sizing import broadcast_if_small
from starmart.runtime.workspace import stage_as_table
from starmart.sources.layouts import SESSION_CONTENT_COLUMNS


def flag_code_found(df: DataFrame, code_type: str, lookup_df: DataFrame) -> DataFrame:
    """Add `channel_found` or `status_found`, leaving the original code column unchanged."""
    valid_codes = broadcast_if_small(lookup_df.select(f"play_session_{code_type}_code"))
    normalized = df.withColumn("_code", null_if_missing(F.col(f"{code_type}_code")))
    return add_membership_flag(
        normalized, "_code", valid_codes, f"{code_type}_found"
    ).drop("_code")


def flag_user_found(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `user_found`, which is true when `user_id` is non-null and matches an account.

    Orphan IDs are found first with an anti join on the ID columns alone. They are usually few
    enough to broadcast, which avoids shuffling the full rows.
    """
    user_ids, account_ids = (
        table.select("user_id").dropna().distinct() for table in (df, accounts)
    )
    orphan_ids = user_ids.join(account_ids, "user_id", "left_anti")
    staged_orphans = stage_as_table(
        orphan_ids.hint("rebalance", "user_id"), "unknown-users"
    )
    flagged = salted_lookup(
        df, staged_orphans.withColumn("_stranger", F.lit(True)), "user_id"
    )
    has_account = F.col("user_id").isNotNull() & F.col("_stranger").isNull()
    return flagged.withColumn("user_found", has_account).drop("_stranger")


def flag_sessions(
    raw_sessions: DataFrame,
    channels: DataFrame,
    statuses: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Flag whether each session's user, channel and status exist, and set `accepted` if all do."""
    flagged = flag_user_found(raw_sessions, accounts)
    flagged = flag_code_found(
        flag_code_found(flagged, "channel", channels), "status", statuses
    )
    is_accepted = F.col("channel_found") & F.col("status_found") & F.col("user_found")
    return flagged.withColumn("accepted", is_accepted)


def deduplicate_and_key_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions and assign surrogate keys ordered by first arrival, then by content."""
    arrival_column = "first_received_at"
    versions = deduplicate_keep_first(
        sessions, SESSION_CONTENT_COLUMNS, order="received_at"
    )
    versions = versions.withColumnRenamed("received_at", arrival_column)
    return assign_surrogate_keys(
        versions, "session_key", [arrival_column, *SESSION_CONTENT_COLUMNS]
    )
