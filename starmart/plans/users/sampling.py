"""Deterministic user sampling that writes small development extracts with all related rows."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import left_enrich
from starmart.operators.skew import salted_lookup
from starmart.plans.conformed import get_registration_owners, with_owners
from starmart.runtime.parallel import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.formats import write_parquet
from starmart.sources.layouts import (
    ACCOUNTS,
    PAYMENT_DETAILS,
    REGISTRATIONS,
    SESSIONS,
    SUBSCRIPTIONS,
)

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 0


def is_sampled(user_id: Column, share: float, seed: int) -> Column:
    """Return a sampling predicate based only on a hash of the user ID and seed.

    For a given seed, a larger `share` selects a superset of a smaller one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), user_id), 11)
        / 2**53
    )
    return user_id.isNotNull() & (normalized_hash < share)


def _filter_by_parent_keys(
    parent_df: DataFrame, child_df: DataFrame, join_key: str
) -> DataFrame:
    return salted_lookup(
        child_df, parent_df.select(join_key).distinct(), join_key, "inner"
    )


def write_user_sample(
    extracts: Extracts,
    folder: str,
    share: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> dict[str, DataFrame]:
    """Write the sampled users' raw rows as a landing folder and return the tables read back.

    Each child table is filtered to the keys in its parent table's written sample.
    """
    in_sample = is_sampled(F.col("user_id"), share, seed)

    def write_extract(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: write_parquet(df, f"{folder}/{name}.parquet")}

    accounts = write_extract(ACCOUNTS, extracts.raw(ACCOUNTS).filter(in_sample))

    def filter_sampled_users(df: DataFrame) -> DataFrame:
        # The predicate filters at the scan, so the join only drops IDs without an account.
        return _filter_by_parent_keys(
            accounts[ACCOUNTS], df.filter(in_sample), "user_id"
        )

    def write_user_extract(name: str) -> dict[str, DataFrame]:
        return write_extract(name, filter_sampled_users(extracts.raw(name)))

    def write_child_extract(
        name: str, parent_df: DataFrame, join_key: str
    ) -> dict[str, DataFrame]:
        return write_extract(
            name, _filter_by_parent_keys(parent_df, extracts.raw(name), join_key)
        )

    def write_purchases() -> dict[str, DataFrame]:
        owners = filter_sampled_users(
            get_registration_owners(extracts.raw(REGISTRATIONS))
        )
        subscriptions = write_child_extract(
            SUBSCRIPTIONS, owners, "user_registration_id"
        )
        return subscriptions | write_child_extract(
            PAYMENT_DETAILS, subscriptions[SUBSCRIPTIONS], "payment_detail_id"
        )

    registrations, sessions, purchases = run_concurrently(
        extracts.spark,
        partial(write_user_extract, REGISTRATIONS),
        partial(write_user_extract, SESSIONS),
        write_purchases,
    )
    return accounts | registrations | sessions | purchases


def count_rows_per_user(sample: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per user in each extract. A shared payment row counts toward each of its users."""
    purchases = (
        sample[SUBSCRIPTIONS]
        .groupBy("user_registration_id", "payment_detail_id")
        .count()
    )
    subscriptions = with_owners(purchases, sample[REGISTRATIONS])
    payment_counts = (
        sample[PAYMENT_DETAILS]
        .groupBy("payment_detail_id")
        .agg(F.count("*").alias("lines"))
    )
    payment_methods = subscriptions.select("user_id", "payment_detail_id").distinct()
    unit_count = F.lit(1)
    count_specs = {
        "account_rows": (sample[ACCOUNTS], unit_count),
        "registration_rows": (sample[REGISTRATIONS], unit_count),
        "session_rows": (sample[SESSIONS], unit_count),
        "plan_rows": (subscriptions, F.col("count")),
        "payment_rows": (
            left_enrich(payment_methods, payment_counts, "payment_detail_id"),
            F.col("lines"),
        ),
    }
    count_dfs = [
        df.select("user_id", count.alias(name))
        for name, (df, count) in count_specs.items()
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return union_df.groupBy("user_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_specs)
    )
