"""Subscription churn, plan transitions, spells and survival, computed from cleaned extracts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    period_contains,
    month_label,
    month_sequence,
    shift_month,
)
from starmart.operators.intervals import label_runs
from starmart.operators.joins import left_enrich
from starmart.operators.sequences import with_previous
from starmart.plans.conformed import (
    get_current_periods,
    get_distinct_periods,
    get_plan_terms,
    with_plan_types,
)

_REGISTRATION_ID = "user_registration_id"


def _get_nonempty_periods(subscriptions: DataFrame) -> DataFrame:
    """Return the current periods that cover at least one day."""
    return get_current_periods(subscriptions).filter(
        period_contains(F.col("start_date"))
    )


def subscriber_churn(subscriptions: DataFrame, year: int) -> DataFrame:
    """Count registrations active on the first of each month and the next, plus gains and losses.

    Each registration is encoded as a 13-bit mask, one bit per month start. A bitwise OR collapses
    overlapping periods and plan changes, and only the counts per mask are exploded by month.
    """
    year_start = date(year, 1, 1)
    active_mask = sum(
        period_contains(F.lit(shift_month(year_start, n))).cast("int") * 2**n
        for n in range(13)
    )
    mask_counts = (
        get_current_periods(subscriptions)
        .groupBy(_REGISTRATION_ID)
        .agg(F.bit_or(active_mask).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("registrations"))
    )
    # A zero-count row keeps all twelve months in the report when there are no subscribers.
    placeholder_df = subscriptions.sparkSession.range(1).select(F.lit(0), F.lit(0))
    active_at_start, active_at_end = (
        F.bit_get("pattern", F.col("n") + offset) == 1 for offset in (0, 1)
    )
    conditions = {
        "active_start": active_at_start,
        "gained": active_at_end & ~active_at_start,
        "lost": active_at_start & ~active_at_end,
        "active_end": active_at_end,
    }
    count_exprs = [
        F.sum(F.col("registrations") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        mask_counts.union(placeholder_df)
        .select("*", F.posexplode(month_sequence(year_start, 12)).alias("n", "month"))
        .groupBy(month_label("month").alias("month"))
        .agg(*count_exprs)
        .withColumn("churn_rate", F.try_divide("lost", "active_start"))
    )


def get_plan_changes(periods: DataFrame) -> DataFrame:
    """Return each period after a registration's first, with `from_plan_id` and `to_plan_id`.

    Periods are ordered by start date, then by plan ID.
    """
    lagged_df = with_previous(
        periods,
        [_REGISTRATION_ID],
        F.col("start_date"),
        ["start_date", "plan_id"],
        "plan_id",
    )
    transitions = lagged_df.withColumnsRenamed(
        {"previous": "from_plan_id", "plan_id": "to_plan_id"}
    )
    return transitions.filter(F.col("from_plan_id").isNotNull())


def plan_transitions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Count plan-to-plan transitions, with their share per source plan and the change in cost."""
    transition_keys = ("from_plan_id", "to_plan_id")
    plan_costs = get_plan_terms(plans).select("plan_id", "cost_amount")
    transition_counts = (
        get_plan_changes(get_distinct_periods(subscriptions))
        .groupBy(*transition_keys)
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(_REGISTRATION_ID).alias("registrations"),
        )
    )
    enriched_df = left_enrich(
        transition_counts, plan_costs.toDF("from_plan_id", "from_cost"), "from_plan_id"
    )
    enriched_df = left_enrich(
        enriched_df, plan_costs.toDF("to_plan_id", "to_cost"), "to_plan_id"
    )
    return enriched_df.select(
        *transition_keys,
        "moves",
        "registrations",
        (
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_plan_id"))
        ).alias("share"),
        (F.col("to_cost") - F.col("from_cost")).alias("cost_change"),
    )


def subscription_spells(subscriptions: DataFrame) -> DataFrame:
    """Merge each registration's periods into continuous spells and flag spells with overlaps.

    Periods are pre-aggregated to one row per start date, so the size of each window partition is
    bounded by the number of calendar days.
    """
    open_end = F.lit(date.max)
    periods_by_start = (
        _get_nonempty_periods(subscriptions)
        .groupBy(_REGISTRATION_ID, F.col("start_date").alias("start"))
        .agg(
            F.max(F.coalesce("end_date", open_end)).alias("end"),
            F.count("*").alias("periods"),
        )
    )
    has_overlap = (F.col("periods") > 1) | (F.col("start") < F.col("reach")).eqNullSafe(
        True
    )
    return (
        label_runs(periods_by_start, [_REGISTRATION_ID])
        .groupBy(_REGISTRATION_ID, F.col("run_start").alias("spell_start"))
        .agg(
            F.nullif(F.max("end"), open_end).alias("spell_end"),
            F.sum("periods").alias("periods"),
            F.bool_or(has_overlap).alias("has_overlap"),
        )
    )


def subscription_survival(
    subscriptions: DataFrame, plans: DataFrame, frequencies: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of period length per plan type.

    Periods still active on `as_of` are right-censored: at risk until that day, but not ended.
    """
    cutoff = F.lit(as_of)
    periods = _get_nonempty_periods(subscriptions).filter(F.col("start_date") < cutoff)
    plan_type_window = Window.partitionBy("plan_type")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        plan_type_window.orderBy("days")
    )
    return (
        with_plan_types(periods, plans, frequencies)
        .groupBy(
            "plan_type",
            F.datediff(F.least("end_date", cutoff), "start_date").alias("days"),
        )
        .agg(
            F.count("*").alias("periods"),
            F.count_if(F.col("end_date") <= cutoff).alias("ended"),
        )
        .withColumn(
            "at_risk", F.sum("periods").over(plan_type_window.orderBy(F.desc("days")))
        )
        .filter(F.col("ended") > 0)
        .select("plan_type", "days", "at_risk", "ended", survival.alias("survival"))
    )
