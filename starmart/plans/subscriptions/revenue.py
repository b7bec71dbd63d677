"""Revenue reports that extend the start-month proxy, computed from cleaned extracts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    period_contains,
    month_label,
    month_start,
    calendar_months_between,
    month_sequence,
    shift_month,
)
from starmart.functions.numbers import MONEY_TOTAL_TYPE, snap_to_zero, sum_money
from starmart.functions.plan_types import ANNUAL, MONTHLY
from starmart.operators.calendars import filter_year
from starmart.plans.conformed import (
    PERIOD_KEY,
    get_current_periods,
    get_distinct_periods,
    with_payment_methods,
    with_plan_terms,
    with_plan_types,
)

EXPIRY_NOTICE_MONTHS = 3


def _count_periods_by_plan_and_dates(
    subscriptions: DataFrame, plans: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Count current `periods` per plan and date range, and add the plan's terms and type."""
    grouped = get_current_periods(subscriptions).groupBy(
        "plan_id", "start_date", "end_date"
    )
    return with_plan_types(
        grouped.agg(F.count("*").alias("periods")), plans, frequencies
    )


def recurring_revenue(
    subscriptions: DataFrame, plans: DataFrame, frequencies: DataFrame, year: int
) -> DataFrame:
    """Aggregate the year's first charges and renewals by month and plan type.

    Monthly and annual plans renew on the same day of the month as their start date (or the last
    day of a shorter month), provided that is before their end date. Periods with the same plan and
    dates have identical charges, so they are pre-aggregated before being exploded by month.
    """
    age_months = F.col("age")
    plan_type = F.col("plan_type")
    period_count = F.col("periods")
    is_due = (plan_type == MONTHLY) | ((plan_type == ANNUAL) & (age_months % 12 == 0))
    is_first_charge = age_months == 0
    is_renewal = (
        (age_months > 0)
        & is_due
        & period_contains(F.add_months("start_date", age_months))
    )
    amount = period_count.cast("decimal(19,0)") * F.col("cost_amount")
    return (
        _count_periods_by_plan_and_dates(subscriptions, plans, frequencies)
        .withColumn("month", F.explode(month_sequence(date(year, 1, 1), 12)))
        .withColumn("age", calendar_months_between("start_date", "month"))
        .filter(is_first_charge | is_renewal)
        .groupBy("month", "plan_type")
        .agg(
            F.sum(F.when(is_first_charge, period_count).otherwise(0)).alias(
                "first_charges"
            ),
            F.sum(F.when(~is_first_charge, period_count).otherwise(0)).alias(
                "renewals"
            ),
            sum_money(F.when(is_first_charge, amount)).alias("first_revenue"),
            sum_money(F.when(~is_first_charge, amount)).alias("renewal_revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def deferred_revenue(
    subscriptions: DataFrame, plans: DataFrame, frequencies: DataFrame, year: int
) -> DataFrame:
    """Compute billed, earned and deferred revenue per month and plan type.

    Uses the same charges as `recurring_revenue`. Each is recognized straight-line by day up to the
    next renewal date, whether or not that renewal is charged, or on the charge date if the plan
    never renews. Renewals more than a year before the reporting year cannot affect it, so each
    period generates at most 25 charges regardless of age.
    """
    plan_type = F.col("plan_type")
    age_months = F.col("age")
    month = F.col("month")
    term_months = F.when(plan_type == MONTHLY, 1).when(plan_type == ANNUAL, 12)
    max_age = calendar_months_between("start_date", F.lit(date(year, 12, 1)))
    candidate_ages = F.array_union(
        F.lit([0]), F.sequence(F.greatest(max_age - 23, F.lit(0)), max_age)
    )
    charge_date = F.add_months("start_date", age_months)
    service_end = F.coalesce(
        F.add_months("start_date", age_months + term_months), F.date_add(charge_date, 1)
    )
    charges = (
        _count_periods_by_plan_and_dates(subscriptions, plans, frequencies)
        .filter(max_age >= 0)
        .withColumn("age", F.explode(candidate_ages))
        .filter(
            (age_months == 0)
            | ((age_months % term_months == 0) & period_contains(charge_date))
        )
        .groupBy(plan_type, charge_date.alias("due"), service_end.alias("until"))
        .agg(
            sum_money(
                F.col("periods").cast("decimal(19,0)") * F.col("cost_amount")
            ).alias("sum")
        )
    )

    def prorate_charge(start: Column, end: Column) -> Column:
        overlap_days = F.datediff(F.least("until", end), F.greatest("due", start))
        return (
            F.col("sum").cast("double")
            * F.greatest(overlap_days, F.lit(0))
            / F.datediff("until", "due")
        )

    def sum_deferred(day: Column) -> Column:
        unearned = F.when(
            F.col("due") < day, prorate_charge(day, F.col("until"))
        ).otherwise(0.0)
        return snap_to_zero(F.sum(unearned))

    next_month = F.add_months(month, 1)
    return (
        charges.withColumn("month", F.explode(month_sequence(date(year, 1, 1), 12)))
        .groupBy(month, plan_type)
        .agg(
            sum_deferred(month).alias("deferred_start"),
            sum_money(F.when(month_start("due") == month, F.col("sum"))).alias(
                "billed"
            ),
            snap_to_zero(F.sum(prorate_charge(month, next_month))).alias("earned"),
            sum_deferred(next_month).alias("deferred_end"),
        )
        .withColumn("month", month_label(month))
    )


def recurring_revenue_bridge(
    subscriptions: DataFrame, plans: DataFrame, frequencies: DataFrame, year: int
) -> DataFrame:
    """Break down the change in annual recurring revenue (ARR) between consecutive month starts.

    A registration's ARR on a given day is the annualized cost of its active monthly and annual
    plans. `closing` = `opening` + `gained` + `upgraded` - `downgraded` - `lost`.
    """
    charges_per_year = F.when(F.col("plan_type") == MONTHLY, 12).when(
        F.col("plan_type") == ANNUAL, 1
    )
    month_starts = [shift_month(date(year, 1, 1), offset) for offset in range(13)]
    arr_by_month = [
        F.sum(F.when(period_contains(F.lit(day)), F.col("yearly")))
        for day in month_starts
    ]
    opening_arr, closing_arr = (
        F.get("levels", F.col("step") + offset) for offset in (0, 1)
    )
    movements = {
        "opening": opening_arr,
        "gained": F.when(opening_arr.isNull(), closing_arr),
        "upgraded": F.when(closing_arr > opening_arr, closing_arr - opening_arr),
        "downgraded": F.when(closing_arr < opening_arr, opening_arr - closing_arr),
        "lost": F.when(closing_arr.isNull(), opening_arr),
        "closing": closing_arr,
    }
    return (
        with_plan_types(get_current_periods(subscriptions), plans, frequencies)
        .withColumn("yearly", charges_per_year * F.zeroifnull("cost_amount"))
        .groupBy("user_registration_id")
        .agg(F.array(*arr_by_month).alias("levels"))
        .select(
            "levels",
            F.posexplode(month_sequence(month_starts[0], 12)).alias("step", "month"),
        )
        .groupBy("month")
        .agg(*(sum_money(amount).alias(name) for name, amount in movements.items()))
        .withColumn("month", month_label("month"))
    )


def cohort_revenue(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the cumulative revenue proxy per registration, by month of first subscription."""
    cohort_window = Window.partitionBy("cohort")
    cumulative_revenue = (
        F.sum("revenue")
        .over(cohort_window.orderBy("months_since"))
        .cast(MONEY_TOTAL_TYPE)
    )
    return (
        with_plan_terms(get_distinct_periods(subscriptions), plans)
        .groupBy("user_registration_id", month_start("start_date").alias("month"))
        .agg(sum_money("cost_amount").alias("revenue"))
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_registration_id"))
        )
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("months_since")
        )
        .agg(F.count("*").alias("starters"), sum_money("revenue").alias("revenue"))
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            F.max("starters").over(cohort_window).alias("registrations"),
            "revenue",
            cumulative_revenue.alias("cumulative_revenue"),
        )
        .withColumn(
            "value_per_registration",
            F.col("cumulative_revenue").cast("double") / F.col("registrations"),
        )
    )


def revenue_by_payment_method(
    subscriptions: DataFrame, plans: DataFrame, payment_details: DataFrame, year: int
) -> DataFrame:
    """Compute the year's monthly revenue proxy by payment method, with unknown methods as null.

    Rows are pre-aggregated per payment detail and month, so a shared card contributes at most
    twelve rows to the join.
    """
    revenue_by_detail = (
        with_plan_terms(filter_year(subscriptions, "start_date", year), plans)
        .groupBy(month_start("start_date").alias("month"), "payment_detail_id")
        .agg(
            F.count("*").alias("subscriptions"),
            sum_money("cost_amount").alias("revenue"),
        )
    )
    return (
        with_payment_methods(revenue_by_detail, payment_details, "payment_method_code")
        .groupBy("month", "payment_method_code")
        .agg(
            F.sum("subscriptions").alias("subscriptions"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def expiring_payment_methods(
    subscriptions: DataFrame,
    plans: DataFrame,
    payment_details: DataFrame,
    as_of: date,
    notice_months: int = EXPIRY_NOTICE_MONTHS,
) -> DataFrame:
    """Return periods active on `as_of` with an expired or expiring payment method, and their cost.

    A payment method is valid through the end of its expiry month.
    """
    expiry = F.col("payment_method_expiry")
    state = F.when(expiry < F.lit(shift_month(as_of, 0)), "expired").otherwise(
        "expiring"
    )
    active_periods = get_current_periods(subscriptions).filter(
        period_contains(F.lit(as_of))
    )
    at_risk_periods = with_payment_methods(
        active_periods, payment_details, "payment_method_code", "payment_method_expiry"
    ).filter(expiry <= F.lit(shift_month(as_of, notice_months)))
    return with_plan_terms(at_risk_periods, plans).select(
        *PERIOD_KEY,
        "payment_method_code",
        expiry.alias("expiry_month"),
        state.alias("state"),
        "cost_amount",
    )
