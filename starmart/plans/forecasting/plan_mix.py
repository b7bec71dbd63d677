"""Projection of next year's plan mix for existing subscribers, as a Markov chain of plan types."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    period_contains,
    month_label,
    month_sequence,
    shift_month,
)
from starmart.functions.plan_types import NO_PLAN
from starmart.plans.conformed import get_current_periods, with_plan_types


def count_month_end_transitions(
    subscriptions: DataFrame, plans: DataFrame, frequencies: DataFrame, year: int
) -> DataFrame:
    """Count `registrations` by `state` at one month end and `next_state` at the following one.

    Month ends run from December 31 of the previous year to December 31 of `year`, for which
    `next_state` is null. From its first start date onward, a registration's state is the plan type
    of its latest period covering the month end, or "No plan" if there is none.
    """
    period = F.struct("start_date", "plan_id", "plan_type")

    def get_state(month_end: Column) -> Column:
        active_plan_type = F.max(F.when(period_contains(month_end), period))[
            "plan_type"
        ]
        return F.when(
            F.min("start_date") <= month_end,
            F.coalesce(active_plan_type, F.lit(NO_PLAN)),
        )

    month_ends = [
        shift_month(date(year, 1, 1), offset) - timedelta(days=1)
        for offset in range(13)
    ]
    return (
        with_plan_types(get_current_periods(subscriptions), plans, frequencies)
        .groupBy("user_registration_id")
        .agg(F.array(*(get_state(F.lit(day)) for day in month_ends)).alias("states"))
        .select("states", F.posexplode("states").alias("step", "state"))
        .filter(F.col("state").isNotNull())
        .groupBy("state", F.get("states", F.col("step") + 1).alias("next_state"))
        .agg(F.count("*").alias("registrations"))
    )


def project_plan_mix(
    transitions: DataFrame, first_month: date, months: int = 12
) -> DataFrame:
    """Apply pooled transition probabilities to the latest plan mix, once per projected month.

    `transitions` is the output of `count_month_end_transitions`. A state with no observed
    transitions, including to itself, is treated as absorbing. There are at most five states, so
    the whole transition matrix fits in one row.
    """
    transition_count = F.when(
        F.col("next_state").isNotNull(), F.col("registrations")
    ).otherwise(0)
    probability = F.try_divide(
        transition_count, F.sum(transition_count).over(Window.partitionBy("state"))
    )
    transition_matrix = transitions.select(
        "state",
        F.coalesce("next_state", "state").alias("target"),
        F.coalesce(probability, F.lit(1.0)).alias("chance"),
        (F.col("registrations") - transition_count).alias("at_start"),
    ).agg(F.sort_array(F.collect_list(F.struct("*"))).alias("moves"))

    def build_mix(flow_fn: Callable[[Column], Column]) -> Column:
        """Build a map from each state to the sum of `flow_fn` over its incoming transitions."""

        def sum_inflow(state: Column) -> Column:
            incoming = F.filter("moves", lambda transition: transition.target == state)
            return F.aggregate(
                incoming, F.lit(0.0), lambda acc, transition: acc + flow_fn(transition)
            )

        states = F.array_distinct(F.col("moves.state"))
        return F.map_from_arrays(states, F.transform(states, sum_inflow))

    projected_mix = F.aggregate(
        F.sequence(F.lit(0), F.col("step")),
        build_mix(lambda transition: transition.at_start),
        lambda prev_mix, _: build_mix(
            lambda transition: prev_mix[transition.state] * transition.chance
        ),
    )
    return transition_matrix.select(
        "moves",
        F.posexplode(month_sequence(first_month, months)).alias("step", "month"),
    ).select(
        month_label("month").alias("month"),
        F.explode(projected_mix).alias("plan_type", "expected_registrations"),
    )
