"""User profiles and surrogate keys, built from cleaned extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import hour_number
from starmart.functions.text import ascii_lower, local_part
from starmart.operators.joins import left_enrich, suffix_conflicting_columns
from starmart.operators.sequences import forward_fill, collapse_runs
from starmart.operators.skew import apply_per_key, salted_lookup, tiled_left_join
from starmart.operators.versions import LINE_NO, get_latest_versions
from starmart.plans.conformed import get_registration_owners, with_plan_terms
from starmart.plans.warehouse.dimensions import PROFILE_COLUMNS
from starmart.runtime.workspace import stage_as_table


def flag_exposed_emails(registrations: DataFrame) -> DataFrame:
    """Return each row's masked email and flag rows where masking is ineffective.

    An email is exposed if it has no @, or if the row's username matches its local part.
    """
    email = F.col("email")
    matches_username = ascii_lower(local_part(email)) == ascii_lower(F.col("username"))
    is_exposed = (
        (~email.contains("@") | matches_username).eqNullSafe(True).alias("exposed")
    )
    return registrations.select(
        LINE_NO, "user_registration_id", "email_masked", is_exposed
    )


def users_with_registrations(
    accounts: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Left join account rows to their user's registration rows, without masking.

    Conflicting registration column names get the suffix `_reg`.
    """
    left, right = suffix_conflicting_columns(
        accounts, registrations.drop("email_masked"), "user_id", suffixes=("", "_reg")
    )
    return tiled_left_join(left, right, "user_id", row_ids=(LINE_NO, f"{LINE_NO}_reg"))


def profile_history(registrations: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 profile history, with validity ranges based on arrival time.

    If several of a user's rows have the same `received_at`, only the last is kept.
    """

    def build_versions(df: DataFrame) -> DataFrame:
        deduplicated_df = get_latest_versions(df, ["user_id", "received_at"], [LINE_NO])
        return collapse_runs(deduplicated_df, "user_id", "received_at", PROFILE_COLUMNS)

    profiles = registrations.select("user_id", "received_at", LINE_NO, *PROFILE_COLUMNS)
    history = apply_per_key(
        profiles.filter(F.col("user_id").isNotNull()), "user_id", build_versions
    )
    return history.withColumn("is_current", F.col("valid_to").isNull())


def sessions_with_profile_version(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each session to the `profile_history` row that was valid at its start instant.

    Each user's distinct start times and profile versions are unioned into one timeline, and the
    versions are forward-filled. This avoids joining each session to every version of its user.
    """
    session_starts = sessions.withColumnRenamed("play_session_id", "play_session_key")
    session_columns = ["play_session_key", "user_id", "received_at", "start_instant"]
    session_starts = stage_as_table(session_starts[session_columns], "starts")
    history = stage_as_table(history, "history")

    profile = F.struct("version", "username", "email_masked")
    versions = history.select(
        "user_id", F.col("valid_from").alias("at"), profile.alias("profile")
    )
    # A sentinel version 0 distinguishes "before the first profile" from "user has no profile".
    sentinel_versions = versions.filter(F.col("profile.version") == 1).select(
        "user_id",
        F.expr("TIMESTAMP_NTZ '1600-01-01'"),
        F.col("profile").withField("version", F.lit(0)),
    )
    distinct_starts = (
        session_starts.select("user_id", F.col("start_instant").alias("at"))
        .dropna()
        .distinct()
    )
    timeline = versions.union(sentinel_versions).unionByName(
        distinct_starts, allowMissingColumns=True
    )

    def build_join_key(timestamp_col: str) -> Column:
        return F.concat_ws("@", "user_id", timestamp_col)

    def resolve_profiles(events: DataFrame) -> DataFrame:
        events = events.withColumn("is_start", F.col("profile").isNull())
        order_by = ["at", "is_start"]
        filled_df = forward_fill(
            events, ["user_id"], hour_number("at"), order_by, "profile"
        )
        matched_df = filled_df.filter(F.col("is_start") & F.col("profile").isNotNull())
        return matched_df.select(build_join_key("at").alias("moment"), "profile")

    keyed_df = session_starts.withColumn("moment", build_join_key("start_instant"))
    joined_df = salted_lookup(
        keyed_df, apply_per_key(timeline, "user_id", resolve_profiles), "moment"
    )
    version = F.col("profile.version")
    link_state = (
        F.when(F.col("start_instant").isNull(), "no start")
        .when(version.isNull(), "no profile")
        .when(version == 0, "before profile")
        .otherwise("matched")
    )
    result_df = joined_df.withColumn("valid", F.when(version > 0, F.col("profile")))
    return result_df.select(*session_columns, "valid.*", link_state.alias("link_state"))


def compare_user_keys(old_dim_user: DataFrame, new_dim_user: DataFrame) -> DataFrame:
    """Compare each profile's surrogate key before and after a rebuild and classify the change."""
    profile = F.struct("user_id", *PROFILE_COLUMNS).alias("profile")
    old_df = old_dim_user.select(profile, F.col("user_key").alias("old_user_key"))
    new_df = new_dim_user.select(profile, F.col("user_key").alias("new_user_key"))
    old_key = F.col("old_user_key")
    new_key = F.col("new_user_key")
    change_type = (
        F.when(old_key.isNull(), "added")
        .when(new_key.isNull(), "removed")
        .when(old_key == new_key, "same")
        .otherwise("rekeyed")
    )
    return old_df.join(new_df, "profile", "full").select(
        "profile.user_id", old_key, new_key, change_type.alias("change")
    )


def payments_with_user_key(
    subscriptions: DataFrame,
    plans: DataFrame,
    registrations: DataFrame,
    dim_user: DataFrame,
) -> DataFrame:
    """Enrich each subscription row with its cost, registration owner and their highest user key."""
    user_keys = dim_user.groupBy("user_id").agg(F.max("user_key").alias("user_key"))
    owners = left_enrich(get_registration_owners(registrations), user_keys, "user_id")
    enriched_df = salted_lookup(subscriptions, owners, "user_registration_id")
    return with_plan_terms(enriched_df, plans).select(
        F.col("user_registration_id").alias("user_registration_key"),
        "plan_id",
        "start_date",
        "cost_amount",
        "user_id",
        "user_key",
    )
