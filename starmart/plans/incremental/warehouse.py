"""A persisted star schema that is refreshed incrementally from each delivery.

Large tables are merged in place, and small outputs are rewritten to a per-delivery folder. Each
refresh commits by writing a manifest under `published/` that lists its table versions and output
files. Readers start from the manifest, so they never see a partial refresh.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.calendars import union_observed_dates
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.incremental.facts import SessionFact, SubscriptionFact
from starmart.plans.incremental.users import UserDimension
from starmart.plans.warehouse import dimensions, facts, quality, reports
from starmart.plans.warehouse.build import Tables, Warehouse
from starmart.plans.warehouse.tally import START_DATE_KEY, aggregate_session_counts
from starmart.runtime import filesystem
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.sizing import coalesce_if_small
from starmart.runtime.workspace import materialize
from starmart.sources.extracts import Extracts
from starmart.sources.formats import read_written_csv, write_parquet
from starmart.sources.layouts import (
    ACCOUNTS,
    CHANNELS,
    FREQUENCIES,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
)
from starmart.sources.publishing import publish_csv, store_tables
from starmart.sources.stored_table import VersionedTable

_MERGED_TABLES = ("fact_play_session", "fact_payments", "dim_user")
# Columns in the payments fact but not the subscription fact. One stored table backs both.
_PLAN_ATTRIBUTE_COLUMNS = (
    "plan_id_y",
    "payment_frequency_code",
    "cost_amount",
    "payment_frequency_desc",
)
_SESSION_COUNTS_SCHEMA = (
    f"{START_DATE_KEY} int, channel_key bigint, rows bigint, sessions bigint"
)


@dataclass(frozen=True)
class _WarehouseManifest:
    """The versions of the merged tables and the schemas of the per-delivery outputs."""

    versions: dict[str, int]
    parquet_schemas: dict[str, str]
    csv_schemas: dict[str, str]


def _get_schema_ddls(tables: Tables) -> dict[str, str]:
    return {name: table.schema.toDDL() for name, table in tables.items()}


def _build_lookup_dimensions(extracts: Extracts) -> Tables:
    return {
        "dim_channel": dimensions.dim_channel(extracts.cleaned(CHANNELS)),
        "dim_status": dimensions.dim_status(extracts.cleaned(STATUSES)),
        "dim_plan": dimensions.dim_plan(
            extracts.cleaned(PLANS), extracts.cleaned(FREQUENCIES)
        ),
    }


class IncrementalWarehouse:
    """A warehouse stored in a folder, with one row per session, subscription period and user."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_delivery(self) -> int:
        """Return the number of the last committed delivery, or 0 if there is none."""
        file_names = filesystem.list_names(self.spark, f"{self.folder}/published")
        return sum(name.endswith(".json") for name in file_names)

    def refresh(
        self, extracts: Extracts, delivery: int, year: int = ANALYSIS_YEAR
    ) -> Warehouse:
        """Apply a delivery containing new rows and the static lookup tables.

        Deliveries are numbered from 1 and must be applied in order. Reapplying a committed delivery
        is a no-op, and an interrupted one can be safely retried. Returns `read(delivery)`.
        """
        if delivery > self.last_delivery() + 1:
            raise ValueError(
                f"delivery {self.last_delivery() + 1} has to be applied first"
            )
        if delivery > self.last_delivery():
            self._publish(extracts, delivery, year)
        return self.read(delivery)

    def read(self, delivery: int | None = None) -> Warehouse:
        """Read all outputs as of a delivery, defaulting to the last committed one."""
        delivery = delivery or self.last_delivery()
        manifest = self._publication(delivery)
        delivery_dir = self._own_folder(delivery)
        tables = {
            name: self.spark.read.schema(schema).parquet(
                f"{delivery_dir}/{name}.parquet"
            )
            for name, schema in manifest.parquet_schemas.items()
        }
        csv_outputs = {
            name: read_written_csv(self.spark, f"{delivery_dir}/{name}.csv", schema)
            for name, schema in manifest.csv_schemas.items()
        }
        tables |= self._merged_tables(manifest.versions)
        session_counts = None
        if "fact_play_session" in tables:
            session_counts = self.spark.read.schema(_SESSION_COUNTS_SCHEMA).parquet(
                f"{delivery_dir}/state/session_tally"
            )
        return Warehouse(
            tables, csv_outputs.pop(quality.QUALITY_REPORT), csv_outputs, session_counts
        )

    def _publish(self, extracts: Extracts, delivery: int, year: int) -> None:
        delivery_dir = self._own_folder(delivery)
        lookup_dims = _build_lookup_dimensions(extracts)
        tables = store_tables(self.spark, lookup_dims, delivery_dir)
        self._merge(extracts, lookup_dims | tables, delivery)
        versions = {name: self._table(name).version for name in _MERGED_TABLES}

        session_counts, signup_days = run_concurrently(
            self.spark,
            partial(self._update_tally, delivery),
            partial(self._update_signup_days, extracts, delivery),
        )
        date_sources = [
            session_counts,
            signup_days,
            self._table("fact_payments").read(),
        ]
        dim_date = materialize(dimensions.dim_date(self.spark, date_sources))
        tables |= store_tables(self.spark, {"dim_date": dim_date}, delivery_dir)

        # An empty date dimension is not stored, but it must still fail its quality check.
        all_tables = {"dim_date": dim_date} | tables | self._merged_tables(versions)
        quality_report, csv_outputs = run_concurrently(
            self.spark,
            lambda: quality.write_quality_report(
                quality.quality_report(all_tables, tally=session_counts), delivery_dir
            ),
            lambda: publish_csv(
                self.spark,
                reports.build_reports(self.spark, all_tables, year, session_counts),
                delivery_dir,
            ),
        )
        csv_outputs[quality.QUALITY_REPORT] = quality_report
        manifest = _WarehouseManifest(
            versions, _get_schema_ddls(tables), _get_schema_ddls(csv_outputs)
        )
        filesystem.create_text(
            self.spark, self._marker(delivery), json.dumps(asdict(manifest))
        )

    def _merge(self, extracts: Extracts, lookup_dims: Tables, delivery: int) -> None:
        """Merge the large tables concurrently, using surrogate keys from the lookup dimensions."""
        frequencies = extracts.cleaned(FREQUENCIES)
        channels, statuses, plans = (
            coalesce_if_small(lookup_dims[name])
            for name in ("dim_channel", "dim_status", "dim_plan")
        )

        def build_payments(periods: DataFrame) -> DataFrame:
            payments = facts.fact_payments(
                facts.fact_subscription(periods, plans), plans, frequencies
            )
            return payments.withColumnRenamed("plan_id_x", "plan_id")

        build_sessions = partial(
            facts.fact_play_session, dim_channel=channels, dim_status=statuses
        )
        session_fact = SessionFact(
            self.spark, f"{self.folder}/fact_play_session", build_sessions
        )
        subscription_fact = SubscriptionFact(
            self.spark, f"{self.folder}/fact_payments", build_payments
        )
        user_dim = UserDimension(self.spark, self._table("dim_user").folder)
        user_sources = extracts.cleaned(ACCOUNTS), extracts.cleaned(REGISTRATIONS)
        run_concurrently(
            self.spark,
            partial(session_fact.apply, extracts.raw(SESSIONS), delivery),
            partial(subscription_fact.apply, extracts.raw(SUBSCRIPTIONS), delivery),
            partial(user_dim.apply, *user_sources, delivery),
        )

    def _merged_tables(self, versions: dict[str, int]) -> Tables:
        """Read the facts and the user dimension at the given versions, omitting empty tables."""
        tables = {}
        user_dim = UserDimension(self.spark, self._table("dim_user").folder)
        for name in ("fact_play_session", "fact_payments"):
            if (table := self._table(name)).partitions(versions[name]):
                tables[name] = table.read(version=versions[name])
        if (payments := tables.get("fact_payments")) is not None:
            tables["fact_subscription"] = payments.drop(*_PLAN_ATTRIBUTE_COLUMNS)
            tables["fact_payments"] = payments.withColumnRenamed("plan_id", "plan_id_x")
        if user_dim.key_blocks(versions["dim_user"]):
            tables["dim_user"] = user_dim.read(versions["dim_user"])
        return tables

    def _update_tally(self, delivery: int) -> DataFrame:
        """Apply deltas from rewritten files to session counts by start date, end date and channel."""
        name = "fact_play_session"
        previous_version = (
            self._publication(delivery - 1).versions[name] if delivery > 1 else 0
        )
        date_columns = {
            column: F.to_date(column) for column in ("start_datetime", "end_datetime")
        }
        removed, added = (
            aggregate_session_counts(
                rows.withColumns(date_columns), *date_columns, "channel_key"
            )
            for rows in self._table(name).rewritten_since(previous_version)
        )
        count_columns = ("rows", "sessions")
        deltas = added.union(
            removed.withColumns({column: -F.col(column) for column in count_columns})
        )
        combined = self._with_previous(deltas, "session_tally", delivery)
        totals = combined.groupBy(*deltas.drop(*count_columns).columns).agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )
        path = f"{self._own_folder(delivery)}/state/session_tally"
        return write_parquet(totals.filter(F.col("rows") > 0), path).coalesce(1)

    def _update_signup_days(self, extracts: Extracts, delivery: int) -> DataFrame:
        """Accumulate distinct registration dates, as the user dimension does not keep them all."""
        date_sources = [(extracts.cleaned(REGISTRATIONS), ["registration_date"])]
        new_dates = union_observed_dates(self.spark, date_sources).toDF(
            "registration_date"
        )
        all_dates = self._with_previous(new_dates, "signup_days", delivery).distinct()
        return write_parquet(
            all_dates, f"{self._own_folder(delivery)}/state/signup_days"
        )

    def _with_previous(self, rows: DataFrame, name: str, delivery: int) -> DataFrame:
        if delivery == 1:
            return rows
        path = f"{self._own_folder(delivery - 1)}/state/{name}"
        return rows.union(self.spark.read.schema(rows.schema).parquet(path))

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}/table")

    def _own_folder(self, delivery: int) -> str:
        return f"{self.folder}/deliveries/{delivery:08d}"

    def _marker(self, delivery: int) -> str:
        return f"{self.folder}/published/{delivery:08d}.json"

    def _publication(self, delivery: int) -> _WarehouseManifest:
        return _WarehouseManifest(
            **json.loads(filesystem.read_text(self.spark, self._marker(delivery)))
        )
