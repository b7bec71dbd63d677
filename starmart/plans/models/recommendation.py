"""Next-plan recommendations based on historical plan transitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.skew import salted_lookup
from starmart.plans.conformed import get_distinct_periods
from starmart.plans.subscriptions.lifecycle import get_plan_changes
from starmart.runtime.workspace import stage_as_table

TOP_K = 3


def rank_next_plans(history: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the `top_k` most frequent next plans for each `from_plan_id`, ranked by `place`.

    Ties go to the plan with more subscription periods. Plans with too few observed next plans fall
    back to the most popular plans overall.
    """
    popularity = history.groupBy(F.col("plan_id").alias("to_plan_id")).agg(
        F.count("*").alias("periods")
    )
    most_popular = popularity.orderBy(F.desc("periods"), "to_plan_id").limit(top_k)
    fallbacks = popularity.select(
        F.col("to_plan_id").alias("from_plan_id"),
        most_popular.agg(F.collect_list("to_plan_id")).scalar().alias("popular"),
    ).select("from_plan_id", F.explode("popular"), F.lit(0))
    rank_window = Window.partitionBy("from_plan_id").orderBy(
        F.desc("moves"), F.desc("periods"), "to_plan_id"
    )
    return (
        get_plan_changes(history)
        .select("from_plan_id", "to_plan_id", F.lit(1).alias("moves"))
        .union(fallbacks)
        .groupBy("from_plan_id", "to_plan_id")
        .agg(F.sum("moves").alias("moves"))
        .join(popularity, "to_plan_id")
        .select(
            "from_plan_id",
            F.row_number().over(rank_window).alias("place"),
            "to_plan_id",
        )
        .filter(F.col("place") <= top_k)
    )


def recommend_next_plans(
    subscriptions: DataFrame, as_of: date, top_k: int = TOP_K
) -> DataFrame:
    """Recommend plans for each registration from its latest plan, alongside its actual next plan."""
    periods = stage_as_table(get_distinct_periods(subscriptions), "periods")
    is_past = F.col("start_date") < F.lit(as_of)
    period = F.struct("start_date", "plan_id")
    subscribers = (
        periods.groupBy("user_registration_id")
        .agg(
            F.max(F.when(is_past, period))["plan_id"].alias("from_plan_id"),
            F.min(F.when(~is_past, period))["plan_id"].alias("next_plan_id"),
        )
        .filter(F.col("from_plan_id").isNotNull())
    )
    ranked_plans = stage_as_table(
        rank_next_plans(periods.filter(is_past), top_k), "successors"
    )
    return salted_lookup(subscribers, ranked_plans, "from_plan_id").select(
        "user_registration_id",
        "place",
        F.col("to_plan_id").alias("plan_id"),
        "next_plan_id",
    )
