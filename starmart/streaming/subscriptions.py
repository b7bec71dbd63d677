"""Streaming revenue and signup conversions from cleaned subscriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import month_label
from starmart.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from starmart.operators.columns import prevent_filter_pushdown
from starmart.plans.conformed import PERIOD_KEY, with_plan_types
from starmart.runtime.workspace import materialize
from starmart.sources.formats import write_parquet
from starmart.sources.stored_table import Bounds, match_on_key
from starmart.streaming.repeats import deduplicate_stream
from starmart.streaming.sinks import TableSink, read_batches

CONVERSION_WINDOW_DAYS = 7

_REVENUE_SCHEMA = (
    f"month string, plan_type string, periods bigint, revenue {MONEY_TOTAL_TYPE}"
)
_REGISTRATION_KEY = "user_registration_id"
_CONVERSIONS_SCHEMA = (
    f"{_REGISTRATION_KEY} bigint, registration_date date, plan_id bigint, start_date date,"
    " days_to_start int"
)


def _aggregate_revenue(df: DataFrame) -> DataFrame:
    totals = F.sum("periods").alias("periods"), sum_money("revenue").alias("revenue")
    return df.groupBy("month", "plan_type").agg(*totals)


def _merge_revenue(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _aggregate_revenue(stored.unionByName(arrived))


class RevenueSink(TableSink):
    """Maintains subscription period counts and the revenue proxy by start month and plan type.

    Periods are deduplicated across micro-batches, so a redelivered period is counted once.
    """

    output_mode = "update"

    def __init__(
        self,
        subscriptions: DataFrame,
        plans: DataFrame,
        frequencies: DataFrame,
        folder: str,
    ):
        periods = deduplicate_stream(subscriptions.select(*PERIOD_KEY).dropna())
        super().__init__(periods, folder, StructType.fromDDL(_REVENUE_SCHEMA))
        self.plans = plans
        self.frequencies = frequencies

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        charges = with_plan_types(batch_df, self.plans, self.frequencies).select(
            month_label("start_date").alias("month"),
            "plan_type",
            F.lit(1).alias("periods"),
            F.col("cost_amount").alias("revenue"),
        )
        self.table.merge(
            _aggregate_revenue(charges),
            match_on_key("month", "plan_type"),
            _merge_revenue,
            batch_id,
        )


def build_signup_events(
    registrations: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Union registrations and subscription starts, batch or streaming, into dated events."""
    signups = prevent_filter_pushdown(registrations, "registration_date").select(
        _REGISTRATION_KEY,
        F.col("registration_date").alias("day"),
        F.lit(True).alias("is_signup"),
    )
    starts = subscriptions.select(
        _REGISTRATION_KEY,
        F.col("start_date").alias("day"),
        F.lit(False).alias("is_signup"),
        "plan_id",
    )
    events = signups.unionByName(starts, allowMissingColumns=True)
    return events.dropna(subset=[_REGISTRATION_KEY, "day"])


def find_new_conversions(
    events: DataFrame, within_days: int = CONVERSION_WINDOW_DAYS
) -> DataFrame:
    """Match signups to subscription starts 0 to `within_days` days later, where either `is_new`.

    `events` must be deduplicated. The join key includes a date bucket as well as the registration
    ID, so a registration with many dates is only compared with nearby events.
    """

    def date_bucket(day: Column | str) -> Column:
        return F.floor(F.unix_date(day) / (within_days + 1))

    signups = events.filter("is_signup").select(
        _REGISTRATION_KEY,
        F.col("day").alias("registration_date"),
        F.col("is_new").alias("is_new_signup"),
        F.explode(
            F.sequence(date_bucket("day"), date_bucket(F.date_add("day", within_days)))
        ).alias("block"),
    )
    starts = events.filter(~F.col("is_signup")).withColumn("block", date_bucket("day"))
    days_to_start = F.datediff("day", "registration_date")
    return (
        signups.join(starts, [_REGISTRATION_KEY, "block"])
        .filter(
            days_to_start.between(0, within_days)
            & (F.col("is_new") | F.col("is_new_signup"))
        )
        .withColumns({"start_date": F.col("day"), "days_to_start": days_to_start})
        .select(
            _REGISTRATION_KEY,
            "registration_date",
            "plan_id",
            "start_date",
            "days_to_start",
        )
    )


class ConversionsSink(TableSink):
    """Writes each conversion from two cleaned streams once, to `rows/batch=<number>` partitions.

    The table holds the distinct events seen so far. Each micro-batch is deduplicated as a static
    DataFrame, which combines duplicates before the shuffle, so a heavily repeated row causes no
    skew. Conversions are written before the events are committed, and a replayed batch overwrites
    its own partition.
    """

    def __init__(
        self,
        registrations: DataFrame,
        subscriptions: DataFrame,
        folder: str,
        within_days: int = CONVERSION_WINDOW_DAYS,
    ):
        events = build_signup_events(registrations, subscriptions)
        epoch_day = F.unix_date("day")
        window_bounds = Bounds(epoch_day, epoch_day + within_days)
        super().__init__(events, folder, events.schema, F.year("day"), window_bounds)
        self.within_days = within_days

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        arrived = materialize(batch_df.distinct())
        events = arrived.withColumn("is_new", F.lit(True))
        if self.table.exists():
            stored = self.table.rows_met(arrived, match_on_key(_REGISTRATION_KEY))
            combined = events.union(stored.select(*arrived.columns, F.lit(False)))
            is_new = F.bool_and("is_new").alias("is_new")
            events = materialize(combined.groupBy(*arrived.columns).agg(is_new))
        conversions = find_new_conversions(events, self.within_days)
        write_parquet(conversions, f"{self.folder}/rows/batch={batch_id}")
        self.table.append(events.filter("is_new").drop("is_new"), batch_id)

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(_CONVERSIONS_SCHEMA)
        return read_batches(self.stream.sparkSession, f"{self.folder}/rows", schema)
