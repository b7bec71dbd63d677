"""Entry points that load a folder of raw extracts into tables, one batch at a time."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import ANALYSIS_YEAR
from starmart.plans.incremental import backfill
from starmart.plans.incremental.deliveries import iter_batch_filters
from starmart.plans.incremental.facts import (
    SessionFact,
    IncrementalFact,
    SubscriptionFact,
)
from starmart.plans.incremental.users import UserDimension
from starmart.plans.incremental.warehouse import IncrementalWarehouse
from starmart.plans.warehouse.receipts import control_totals
from starmart.runtime.workspace import new_staging_path
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import (
    ACCOUNTS,
    LOOKUP_EXTRACTS,
    REGISTRATIONS,
    SESSIONS,
    SUBSCRIPTIONS,
)

YEAR_END_CUTOFF = date(ANALYSIS_YEAR + 1, 1, 1)
CUTOFFS = (date(ANALYSIS_YEAR, 10, 1), YEAR_END_CUTOFF)


def _load(fact: IncrementalFact, raw: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    for batch_id, batch_filter in iter_batch_filters(cutoffs):
        fact.apply(raw.filter(batch_filter), batch_id)
    return fact.read()


def fact_play_session_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Upsert session batches into a fact table with one row per session, and return it."""
    fact = SessionFact(spark, output or new_staging_path(spark, "session-fact"))
    return _load(fact, Extracts.from_parquet(spark, folder).raw(SESSIONS), cutoffs)


def fact_subscription_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Upsert subscription batches into a fact table with one row per period, and return it."""
    fact = SubscriptionFact(
        spark, output or new_staging_path(spark, "subscription-fact")
    )
    periods = _load(
        fact, Extracts.from_parquet(spark, folder).raw(SUBSCRIPTIONS), cutoffs
    )
    return periods.select(*fact.key, "end_date", "payment_detail_id", "received_at")


def dim_user_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Upsert user batches into a dimension table with stable surrogate keys, and return it."""
    extracts = Extracts.from_parquet(spark, folder)
    accounts = extracts.cleaned(ACCOUNTS)
    registrations = extracts.cleaned(REGISTRATIONS)
    dimension = UserDimension(
        spark, output or new_staging_path(spark, "user-dimension")
    )
    for batch_id, batch_filter in iter_batch_filters(cutoffs):
        dimension.apply(
            accounts.filter(batch_filter), registrations.filter(batch_filter), batch_id
        )
    return dimension.read()


def late_session_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = YEAR_END_CUTOFF,
) -> DataFrame:
    """Write sessions received before `cutoff`, backfill late ones and summarize restated months."""
    sessions = Extracts.from_parquet(spark, folder).cleaned(SESSIONS)
    output = output or new_staging_path(spark, "sessions-by-month")
    (initial_batch_id, is_on_time), (late_batch_id, is_late) = iter_batch_filters(
        [cutoff]
    )
    backfill.write_session_batch(sessions.filter(is_on_time), output, initial_batch_id)
    table = backfill.write_session_batch(
        sessions.filter(is_late), output, late_batch_id
    )
    return backfill.summarize_restated_months(table, late_batch_id)


def warehouse_refresh(
    spark: SparkSession,
    folder: str,
    year: int = ANALYSIS_YEAR,
    output: str | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Refresh the warehouse incrementally and return its control totals after each batch."""
    incremental_extracts = (SESSIONS, SUBSCRIPTIONS, ACCOUNTS, REGISTRATIONS)
    extracts = Extracts.from_parquet(spark, folder).open(
        [*incremental_extracts, *LOOKUP_EXTRACTS]
    )
    warehouse = IncrementalWarehouse(
        spark, output or new_staging_path(spark, "stored-warehouse")
    )
    totals = []
    for batch_id, batch_filter in iter_batch_filters(cutoffs):
        tables = {name: extracts.raw(name) for name in LOOKUP_EXTRACTS}
        tables |= {
            name: extracts.raw(name).filter(batch_filter)
            for name in incremental_extracts
        }
        refreshed = warehouse.refresh(
            Extracts.from_tables(spark, tables), batch_id, year
        )
        batch_totals = control_totals(spark, refreshed.outputs, refreshed.tally)
        totals.append(batch_totals.select(F.lit(batch_id).alias("delivery"), "*"))
    return reduce(DataFrame.union, totals)
