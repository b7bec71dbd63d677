"""Standard data quality checks for the star schema."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.checks import (
    Check,
    check_column_present,
    check_coverage,
    check_foreign_key,
    check_not_empty,
    check_unique,
    run_checks,
)
from starmart.plans.warehouse.tally import START_DATE_KEY, materialize_session_counts
from starmart.sources.formats import write_csv

QUALITY_REPORT = "data_quality_checks"

# Factory that builds custom checks from the star schema tables, keyed by name.
ExtraChecks = Callable[[Mapping[str, DataFrame]], Sequence[Check]]


def _session_checks(
    star: Mapping[str, DataFrame], tally: DataFrame | None
) -> list[Check | None]:
    table_name = "fact_play_session"
    if table_name not in star:
        return [None] * 3
    tally = materialize_session_counts(star) if tally is None else tally
    channels = star.get("dim_channel")
    foreign_key_check = None
    if channels is not None:
        check_name = f"{table_name}.channel_key valid >=95%"
        foreign_key_check = check_foreign_key(
            check_name, tally, channels, "channel_key", weight="rows"
        )
    has_duration = F.lit("duration_minutes" in star[table_name].columns)
    return [
        check_coverage(
            f"{table_name}.start_date_key >=95% coverage",
            tally,
            START_DATE_KEY,
            weight="rows",
        ),
        foreign_key_check,
        Check(f"{table_name} has duration_minutes", tally, has_duration),
    ]


def standard_checks(
    star: Mapping[str, DataFrame], tally: DataFrame | None = None
) -> list[Check | None]:
    """Return the eleven standard checks in report order, with None where a table is missing.

    Session checks run against the pre-aggregated counts in `tally`, which are computed with
    `materialize_session_counts` if not provided.
    """

    def build_check(
        dim: str, factory: Callable[..., Check], name: str, *columns: str
    ) -> Check | None:
        return factory(name, star[dim], *columns) if dim in star else None

    def build_key_check(dim: str, key: str) -> Check | None:
        return build_check(
            dim, check_column_present, f"{dim} surrogate key present", key
        )

    def build_unique_check(dim: str, column: str) -> Check | None:
        return build_check(dim, check_unique, f"{dim}.{column} unique", column)

    return [
        build_check("dim_date", check_not_empty, "dim_date not empty"),
        build_key_check("dim_channel", "channel_key"),
        build_unique_check("dim_channel", "channel_code"),
        build_key_check("dim_status", "status_key"),
        build_unique_check("dim_status", "status_code"),
        build_key_check("dim_plan", "plan_key"),
        build_unique_check("dim_plan", "plan_id"),
        build_key_check("dim_user", "user_key"),
        *_session_checks(star, tally),
    ]


def quality_report(
    star: Mapping[str, DataFrame],
    extra_checks: ExtraChecks | None = None,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Run the standard checks, followed by any custom checks."""
    custom_checks = extra_checks(star) if extra_checks else ()
    return run_checks([*standard_checks(star, tally), *custom_checks])


def write_quality_report(report: DataFrame, folder: str) -> DataFrame:
    """Write the `check` and `passed` columns as CSV in report order and read the file back."""
    sorted_df = report.orderBy("position").select("check", "passed")
    return write_csv(sorted_df, f"{folder}/{QUALITY_REPORT}.csv")
