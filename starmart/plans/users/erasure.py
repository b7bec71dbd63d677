"""Data retention enforcement: erase dormant users' PII from stored extracts."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import period_contains
from starmart.functions.text import null_if_missing
from starmart.operators.columns import existing_columns
from starmart.operators.joins import add_membership_flag
from starmart.operators.skew import salted_lookup
from starmart.operators.versions import LINE_NO
from starmart.plans.conformed import get_current_periods, get_registration_owners
from starmart.runtime import filesystem
from starmart.runtime.parallel import map_concurrently
from starmart.runtime.workspace import stage_as_table
from starmart.sources.extracts import Extracts
from starmart.sources.formats import write_parquet
from starmart.sources.layouts import ACCOUNTS, PAYMENT_DETAILS, REGISTRATIONS

PII_COLUMNS = {
    ACCOUNTS: ("ip_address", "social_media_handle", "email"),
    REGISTRATIONS: ("username", "email", "first_name", "last_name"),
    PAYMENT_DETAILS: ("payment_method_value", "payment_method_expiry"),
}


def find_rows_to_erase(
    stored_dfs: Mapping[str, DataFrame],
    subscriptions: DataFrame,
    sessions: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the `source` and `line_no` of every stored row that belongs only to dormant users.

    A user is dormant if, on or after the cutoff, they have no received account or registration
    row, no session start and no active subscription period. A payment method is retained if it was
    never used, or was used by any non-dormant or unknown owner. Staged tables contain only IDs.
    """
    cutoff_col = F.lit(cutoff)
    registration_key = "user_registration_id"
    owners = stage_as_table(
        get_registration_owners(stored_dfs[REGISTRATIONS]), "owners"
    )
    active_periods = get_current_periods(subscriptions).filter(
        period_contains(F.greatest("start_date", cutoff_col))
    )
    activity_dfs = [
        *(
            stored_dfs[name].filter(F.col("received_at") >= cutoff_col)
            for name in (ACCOUNTS, REGISTRATIONS)
        ),
        sessions.filter(F.col("start_datetime") >= cutoff_col),
        owners.join(
            active_periods.select(registration_key).distinct(), registration_key
        ),
    ]
    active_users = reduce(
        DataFrame.union, (df.select("user_id") for df in activity_dfs)
    ).distinct()
    active_users = stage_as_table(
        active_users.withColumn("is_active", F.lit(True)), "active-users"
    )

    def filter_dormant_users(df: DataFrame) -> DataFrame:
        flagged_df = salted_lookup(df.dropna(subset="user_id"), active_users, "user_id")
        return flagged_df.filter(F.col("is_active").isNull())

    payment_usage = subscriptions.select(
        "payment_detail_id", registration_key
    ).distinct()
    payers = salted_lookup(
        payment_usage, filter_dormant_users(owners), registration_key
    )
    all_dormant = F.bool_and(F.col("user_id").isNotNull()).alias("all_dormant")
    dormant_methods = (
        payers.groupBy("payment_detail_id").agg(all_dormant).filter("all_dormant")
    )
    rows_to_erase = {
        name: filter_dormant_users(stored_dfs[name])
        for name in (ACCOUNTS, REGISTRATIONS)
    }
    payment_details = stored_dfs[PAYMENT_DETAILS]
    rows_to_erase[PAYMENT_DETAILS] = salted_lookup(
        payment_details, dormant_methods, "payment_detail_id", "inner"
    )
    log_dfs = (
        df.select(F.lit(name).alias("source"), LINE_NO)
        for name, df in rows_to_erase.items()
    )
    return reduce(DataFrame.union, log_dfs)


class PiiExtractStore:
    """Folder-based store for the three extracts that contain PII, with support for erasure.

    Spark cannot overwrite a table it is reading, and keeping old versions would retain erased data,
    so each extract has a primary and a standby path. An erasure is written to the standby and then
    copied back, which erases both copies. Marker files record which copy is complete, so an
    interruption at any point loses no data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def store(self, extracts: Extracts) -> None:
        """Copy the extracts into the folder, skipping any that are already stored."""
        missing = [name for name in PII_COLUMNS if not self._steps_done(name)]
        map_concurrently(
            self.spark, lambda name: self._write_next(name, extracts.raw(name)), missing
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored extract. Between erasures, its path is `<folder>/<name>.parquet`."""
        return self.spark.read.parquet(self._place(name, self._steps_done(name)))

    def erase_dormant(
        self, subscriptions: DataFrame, sessions: DataFrame, cutoff: date
    ) -> DataFrame:
        """Null the PII columns of the rows from `find_rows_to_erase` and return the erasure log."""
        stored_dfs = {name: self.read(name) for name in PII_COLUMNS}
        rows_to_erase = find_rows_to_erase(stored_dfs, subscriptions, sessions, cutoff)
        erasure_log = write_parquet(
            rows_to_erase, f"{self.folder}/erasure_log/cutoff={cutoff}"
        )
        map_concurrently(
            self.spark, lambda name: self._erase(name, erasure_log), PII_COLUMNS
        )
        return erasure_log

    def audit(self, erasure_log: DataFrame) -> DataFrame:
        """Report whether each stored row is logged as `erased`, and its `personal_values` count."""

        def audit_extract(name: str) -> DataFrame:
            flagged_df = self._marked(name, erasure_log)
            pii_values = (
                null_if_missing(F.col(c))
                for c in existing_columns(flagged_df, PII_COLUMNS[name])
            )
            pii_count = F.size(F.array_compact(F.array(*pii_values))).alias(
                "personal_values"
            )
            is_erased = F.col("_erased").alias("erased")
            return flagged_df.select(
                F.lit(name).alias("source"), LINE_NO, is_erased, pii_count
            )

        return reduce(DataFrame.union, map(audit_extract, PII_COLUMNS))

    def _marked(self, name: str, erasure_log: DataFrame) -> DataFrame:
        logged_rows = erasure_log.filter(F.col("source") == name).select(LINE_NO)
        return add_membership_flag(self.read(name), LINE_NO, logged_rows, "_erased")

    def _erase(self, name: str, erasure_log: DataFrame) -> None:
        if self._steps_done(name) % 2 == 0:
            # Recover from an erasure that was interrupted before the standby was copied back.
            self._write_next(name, self.read(name))
        flagged_df = self._marked(name, erasure_log)
        pii_columns = existing_columns(flagged_df, PII_COLUMNS[name])
        redacted_columns = {
            column: F.when(~F.col("_erased"), F.col(column)) for column in pii_columns
        }
        self._write_next(name, flagged_df.withColumns(redacted_columns).drop("_erased"))
        self._write_next(name, self.read(name))

    def _write_next(self, name: str, df: DataFrame) -> None:
        step = self._steps_done(name) + 1
        write_parquet(df, self._place(name, step))
        filesystem.create_text(
            self.spark, f"{self.folder}/_steps/{name}/{step:08d}.done", ""
        )

    def _steps_done(self, name: str) -> int:
        markers = filesystem.list_names(self.spark, f"{self.folder}/_steps/{name}")
        return sum(marker.endswith(".done") for marker in markers)

    def _place(self, name: str, step: int) -> str:
        return f"{self.folder}/{'' if step % 2 else 'standby/'}{name}.parquet"
