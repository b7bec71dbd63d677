"""An incrementally loaded user dimension with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.versions import LINE_NO, deduplicate_keep_first
from starmart.plans.warehouse.dimensions import PROFILE_COLUMNS
from starmart.runtime.workspace import materialize
from starmart.sources.stored_table import (
    ROWS_PER_FILE,
    Bounds,
    VersionedTable,
    match_on_key,
)


def _merge_user_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge both inputs into one row per user, keeping the surrogate key and the latest profile.

    `max` works because a user has at most one key and profile structs sort by arrival time first.
    """
    combined = first.unionByName(second, allowMissingColumns=True).filter(
        F.col("user_id").isNotNull()
    )
    value_cols = ("user_key", "first_delivery", "profile")
    return combined.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


class UserDimension:
    """One row per user with an account, holding a stable surrogate key and the latest profile.

    The table is partitioned by surrogate key range. A profile that arrives before its account is
    stored with a null key until the account arrives. Batches must be applied in order; reapplying
    one is a no-op.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys_per_partition: int = ROWS_PER_FILE
    ):
        partition_expr = F.floor(F.col("user_key") / keys_per_partition)
        self.table = VersionedTable(
            spark, folder, partition_expr, Bounds.of(F.col("user_id"))
        )

    def apply(
        self, accounts: DataFrame, registrations: DataFrame, batch_id: int
    ) -> None:
        """Upsert one batch of cleaned account and registration records."""
        new_users = self._key_newcomers(accounts).withColumn(
            "first_delivery", F.lit(batch_id)
        )
        profile = F.struct("received_at", LINE_NO, *PROFILE_COLUMNS).alias("profile")
        changes = _merge_user_rows(new_users, registrations.select("user_id", profile))
        self.table.merge(changes, match_on_key("user_id"), _merge_user_rows)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the dimension as of the given table version, or the latest by default."""
        profile_cols = (f"profile.{name}" for name in PROFILE_COLUMNS)
        keyed_users = self.table.read(version=version).filter(
            F.col("user_key").isNotNull()
        )
        return keyed_users.select(
            "user_key", "user_id", "first_delivery", *profile_cols
        )

    def key_blocks(self, version: int | None = None) -> set[str]:
        """Return the partitions holding users with a surrogate key; empty if there are none yet."""
        return self.table.partitions(version) - {"none"}

    def _key_newcomers(self, accounts: DataFrame) -> DataFrame:
        users = deduplicate_keep_first(
            accounts.filter(F.col("user_id").isNotNull()), ["user_id"]
        )
        max_key = F.lit(0)
        if partitions := self.key_blocks():
            users = materialize(users)
            lookup_rows = users.select(
                "user_id", F.lit(None).cast("bigint").alias("user_key")
            )
            existing_users = self.table.rows_met(
                lookup_rows, match_on_key("user_id")
            ).dropna(subset="user_key")
            users = users.join(existing_users, "user_id", "left_anti")
            max_key = (
                self.table.read([max(partitions, key=int)])
                .agg(F.max("user_key"))
                .scalar()
            )
        keyed_users = assign_surrogate_keys(users, "user_key", [LINE_NO])
        return keyed_users.select(
            "user_id", (F.col("user_key") + max_key).alias("user_key")
        )
