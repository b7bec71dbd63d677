"""End-to-end pipeline: build, publish and validate the star schema, and write yearly reports."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.ordering import sort_chronological
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.warehouse import dimensions, facts, quality, reports
from starmart.plans.warehouse.tally import (
    materialize_session_days,
    materialize_session_counts,
)
from starmart.runtime import filesystem
from starmart.runtime.parallel import map_concurrently, run_concurrently
from starmart.runtime.sizing import coalesce_if_small
from starmart.runtime.workspace import materialize
from starmart.sources.conventions import DEFAULT_CONVENTIONS, SourceConventions
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import (
    ACCOUNTS,
    CHANNELS,
    FREQUENCIES,
    EXTRACT_SCHEMAS,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
)
from starmart.sources.publishing import (
    PublishedTable,
    add_csv_copies,
    output_files,
    publish_csv,
    publish_tables,
    replacing_outputs,
    store_tables,
)

log = logging.getLogger(__name__)

MANIFEST = "_outputs.json"
STAR_TABLES = (
    "dim_date",
    "dim_channel",
    "dim_status",
    "fact_play_session",
    "dim_plan",
    "fact_subscription",
    "fact_payments",
    "dim_user",
)

Tables = dict[str, DataFrame]
# Hook applied to built tables: `_noop_finalizer`, or `store_tables` to write and read them back.
Finalizer = Callable[..., Tables]


def _noop_finalizer(tables: Tables, source: DataFrame | None = None) -> Tables:
    return dict(tables)


def _select_lookup_dimensions(built: Tables, finalized: Tables) -> Tables:
    """Prefer finalized dimensions to avoid recomputation, falling back to `built` for empty ones."""
    return {name: coalesce_if_small(dim) for name, dim in (built | finalized).items()}


def session_tables(extracts: Extracts, finish: Finalizer = _noop_finalizer) -> Tables:
    """Build the session fact and its two code dimensions, skipping any with a missing extract."""
    built = {}
    if CHANNELS in extracts:
        built["dim_channel"] = dimensions.dim_channel(extracts.cleaned(CHANNELS))
    if STATUSES in extracts:
        built["dim_status"] = dimensions.dim_status(extracts.cleaned(STATUSES))
    tables = finish(built)
    if SESSIONS in extracts:
        lookup_dims = _select_lookup_dimensions(built, tables)
        fact = facts.fact_play_session(
            extracts.sessions(),
            lookup_dims.get("dim_channel"),
            lookup_dims.get("dim_status"),
        )
        tables |= finish({"fact_play_session": fact}, source=extracts.raw(SESSIONS))
    return tables


def subscription_tables(
    extracts: Extracts, finish: Finalizer = _noop_finalizer
) -> Tables:
    """Build both subscription facts and the plan dimension, skipping any with a missing extract.

    Payments are derived from the finalized subscription fact, so the extract is parsed only once.
    """
    built = {}
    frequencies = extracts.optional(FREQUENCIES)
    if PLANS in extracts:
        built["dim_plan"] = dimensions.dim_plan(extracts.cleaned(PLANS), frequencies)
    tables = finish(built)
    plans = _select_lookup_dimensions(built, tables).get("dim_plan")
    if SUBSCRIPTIONS in extracts:
        fact = facts.fact_subscription(extracts.subscriptions(), plans)
        tables |= finish(
            {"fact_subscription": fact}, source=extracts.raw(SUBSCRIPTIONS)
        )
    if plans is not None and "fact_subscription" in tables:
        payments = facts.fact_payments(tables["fact_subscription"], plans, frequencies)
        tables |= finish(
            {"fact_payments": payments}, source=tables["fact_subscription"]
        )
    return tables


def user_tables(extracts: Extracts, finish: Finalizer = _noop_finalizer) -> Tables:
    """Build the user dimension if both the account and registration extracts are available."""
    if ACCOUNTS not in extracts or REGISTRATIONS not in extracts:
        return {}
    accounts = extracts.cleaned(ACCOUNTS)
    registrations = extracts.cleaned(REGISTRATIONS)
    return finish({"dim_user": dimensions.dim_user(accounts, registrations)})


_FACT_BUILDERS = (session_tables, subscription_tables)
_SUBJECT_BUILDERS = (*_FACT_BUILDERS, user_tables)


def _get_calendar_sources(extracts: Extracts, star: Tables) -> list[DataFrame]:
    """Return the source tables for the date dimension, with the largest last."""
    registrations = extracts.optional(REGISTRATIONS)
    date_sources = [
        registrations,
        star.get("fact_subscription"),
        star.get("fact_play_session"),
    ]
    return [table for table in date_sources if table is not None]


def _build_calendar(extracts: Extracts, star: Tables) -> DataFrame:
    return dimensions.dim_date(extracts.spark, _get_calendar_sources(extracts, star))


def _build_subject_areas(
    extracts: Extracts,
    builders: Sequence[Callable],
    finish: Finalizer = _noop_finalizer,
) -> Tables:
    """Run the subject area builders concurrently and return all their tables by name."""
    results = map_concurrently(
        extracts.spark, lambda builder: builder(extracts, finish), builders
    )
    return {
        name: table for result in results.values() for name, table in result.items()
    }


def build_facts(extracts: Extracts) -> Tables:
    """Build the facts that the extracts support, along with their code and plan dimensions."""
    return _build_subject_areas(extracts, _FACT_BUILDERS)


def build_star(extracts: Extracts) -> Tables:
    """Build every dimension and fact that the extracts support, by name, without publishing."""
    star = _build_subject_areas(extracts, _SUBJECT_BUILDERS)
    return {"dim_date": _build_calendar(extracts, star), **star}


def build_star_for_checks(extracts: Extracts) -> Tables:
    """Like `build_star`, but with only a minimal sample of the date and user dimensions.

    The standard checks only test that `dim_date` is non-empty and that `dim_user` has its
    surrogate key, so neither needs a full build.
    """
    star = build_facts(extracts)
    star["dim_date"] = dimensions.sample_calendar_day(
        extracts.spark, _get_calendar_sources(extracts, star)
    )
    if ACCOUNTS in extracts and REGISTRATIONS in extracts:
        # Any account row produces a dimension row, even without a matching registration.
        accounts = extracts.cleaned(ACCOUNTS)
        registrations = extracts.cleaned(REGISTRATIONS)
        samples = accounts.limit(1), registrations.limit(0)
        star["dim_user"] = dimensions.dim_user(*samples, small=True)
    return star


def _write_subject_areas(extracts: Extracts, folder: str) -> Tables:
    """Write all tables except `dim_date` as Parquet and read back the non-empty ones.

    Downstream steps read these files, so timestamp strings are parsed only once.
    """
    return _build_subject_areas(
        extracts,
        _SUBJECT_BUILDERS,
        partial(store_tables, extracts.spark, folder=folder),
    )


def _publish_calendar_and_csv(
    extracts: Extracts,
    stored_tables: Tables,
    folder: str,
    days: DataFrame | None = None,
) -> dict[str, PublishedTable]:
    """Publish `dim_date` and the CSV copies, and return both formats of each non-empty table.

    If `days` (from `materialize_session_days`) is given, `dim_date` reads it instead of the
    session fact.
    """
    spark = extracts.spark
    date_sources = (
        stored_tables if days is None else stored_tables | {"fact_play_session": days}
    )

    def publish_calendar() -> dict[str, PublishedTable]:
        dates = materialize(
            sort_chronological(_build_calendar(extracts, date_sources), "full_date")
        )
        return publish_tables(spark, {"dim_date": dates}, folder)

    write_csv_copies = partial(add_csv_copies, spark, stored_tables, folder)
    calendar, other_tables = run_concurrently(spark, publish_calendar, write_csv_copies)
    return calendar | other_tables


def publish_star(extracts: Extracts, folder: str) -> dict[str, PublishedTable]:
    """Overwrite the published star schema and return both formats of each non-empty table."""
    with replacing_outputs(
        extracts.spark, folder, output_files(STAR_TABLES)
    ) as written_files:
        published = _publish_calendar_and_csv(
            extracts, _write_subject_areas(extracts, folder), folder
        )
        written_files |= output_files(published)
    return published


def publish_reports(
    spark: SparkSession, found: Tables, year: int, folder: str
) -> Tables:
    """Write the result of `reports.build_reports`, replacing the year's existing reports."""
    managed_files = output_files(reports=reports.report_names(year))
    with replacing_outputs(spark, folder, managed_files) as written_files:
        published = publish_csv(spark, found, folder)
        written_files |= output_files(reports=published)
    return published


@dataclass(frozen=True)
class Warehouse:
    """The outputs of a pipeline run, as DataFrames backed by the written files.

    `tally` holds row counts by start date and channel, computed from the written session fact.
    """

    tables: Tables
    checks: DataFrame | None
    reports: Tables
    tally: DataFrame | None = None

    @property
    def outputs(self) -> Tables:
        """All written outputs, keyed by name."""
        checks = {} if self.checks is None else {quality.QUALITY_REPORT: self.checks}
        return self.tables | checks | self.reports


def _write_warehouse(
    extracts: Extracts,
    folder: str,
    year: int,
    validate: bool,
    extra_checks: quality.ExtraChecks | None,
) -> Warehouse:
    spark = extracts.spark
    stored_tables = _write_subject_areas(extracts, folder)
    session_days = materialize_session_days(stored_tables)
    session_counts = materialize_session_counts(stored_tables, session_days)

    def publish_and_validate() -> tuple[Tables, DataFrame | None]:
        published = _publish_calendar_and_csv(
            extracts, stored_tables, folder, session_days
        )
        tables = {name: table.parquet for name, table in published.items()}
        if not validate:
            return tables, None
        # An empty date dimension is not published, but it must still fail its check.
        star = {"dim_date": dimensions.dim_date(spark, [])} | tables
        checks = quality.quality_report(star, extra_checks, session_counts)
        return tables, quality.write_quality_report(checks, folder)

    def write_reports() -> Tables:
        return publish_csv(
            spark,
            reports.build_reports(spark, stored_tables, year, session_counts),
            folder,
        )

    (tables, checks), written_reports = run_concurrently(
        spark, publish_and_validate, write_reports
    )
    return Warehouse(tables, checks, written_reports, session_counts)


def build_warehouse(
    extracts: Extracts,
    output_folder: str,
    year: int = ANALYSIS_YEAR,
    validate: bool = True,
    extra_checks: quality.ExtraChecks | None = None,
) -> Warehouse:
    """Publish the star schema, then run quality checks and reports on the published files.

    Outputs that depend on a missing extract are skipped, and failed checks do not abort the run.
    A rerun overwrites the outputs it produces and removes stale ones; see `replacing_outputs`.
    The `_outputs.json` manifest lists the outputs once the run completes.
    """
    spark = extracts.spark
    if missing_extracts := sorted(EXTRACT_SCHEMAS.keys() - extracts.delivered()):
        log.warning("Building without %s: not delivered", ", ".join(missing_extracts))
    manifest_path = f"{output_folder}/{MANIFEST}"
    filesystem.write_text(spark, manifest_path, json.dumps({"complete": False}))

    managed_files = output_files(
        STAR_TABLES, [quality.QUALITY_REPORT, *reports.report_names(year)]
    )
    with replacing_outputs(
        spark, output_folder, managed_files, whole_folder=True
    ) as written_files:
        warehouse = _write_warehouse(
            extracts, output_folder, year, validate, extra_checks
        )
        written_files |= output_files(warehouse.tables, warehouse.outputs)

    manifest = {"complete": True, "year": year, "outputs": list(warehouse.outputs)}
    filesystem.write_text(spark, manifest_path, json.dumps(manifest, indent=2))
    log.info("Wrote %d outputs to %s", len(warehouse.outputs), output_folder)
    return warehouse


def build_warehouse_from_csv(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    year: int = ANALYSIS_YEAR,
    validate: bool = True,
    conventions: SourceConventions = DEFAULT_CONVENTIONS,
) -> Warehouse:
    """Run `build_warehouse` on a folder of CSV extracts."""
    extracts = Extracts.from_csv(spark, input_folder, conventions)
    return build_warehouse(extracts, output_folder, year, validate)
