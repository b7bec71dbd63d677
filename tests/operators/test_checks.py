import pytest
from pyspark.sql import functions as F

from starmart.operators import checks
from tests.support.compare import rows
from tests.support.frames import make_df


def keys(spark, *values):
    return make_df(spark, "key int", [(value,) for value in values])


def get_check_result(check: checks.Check) -> bool | None:
    """Return whether the check passed, or None if it was skipped."""
    return next((passed for _, _, passed in rows(checks.run_checks([check]))), None)


@pytest.mark.parametrize(
    ("values", "passed"),
    [((1, None), True), ((1, None, None), False), ((1, 1), False), ((), None)],
)
def test_uniqueness_check_counts_null_as_a_value(spark, values, passed):
    assert (
        get_check_result(checks.check_unique("c", keys(spark, *values), "key"))
        is passed
    )


@pytest.mark.parametrize(("filled", "passed"), [(19, True), (18, False)])
def test_coverage_threshold_is_inclusive(spark, filled, passed):
    df = keys(spark, *[1] * filled, *[None] * (20 - filled))
    assert get_check_result(checks.check_coverage("c", df, "key")) is passed


@pytest.mark.parametrize(
    ("strays", "known", "passed"),
    [((1, 2), (1, 1), True), ((None, 2), (1, None), False), ((1, 1), (), None)],
)
def test_foreign_key_check_counts_orphans_and_nulls_as_unmatched(
    spark, strays, known, passed
):
    fact_df = keys(spark, *[1] * 18, *strays)
    dim_df = keys(spark, *known)
    assert (
        get_check_result(checks.check_foreign_key("c", fact_df, dim_df, "key"))
        is passed
    )


def test_empty_table_reports_only_the_not_empty_check(spark):
    assert get_check_result(checks.check_not_empty("c", keys(spark))) is False
    assert get_check_result(checks.check_not_empty("c", keys(spark, None))) is True
    assert (
        get_check_result(checks.check_column_present("c", keys(spark), "key")) is None
    )


def test_missing_column_fails_check_without_raising(spark):
    df = keys(spark, 1)
    for check_fn in (
        checks.check_column_present,
        checks.check_unique,
        checks.check_coverage,
    ):
        assert get_check_result(check_fn("c", df, "absent")) is False
    assert get_check_result(checks.check_foreign_key("c", df, df, "absent")) is False


def test_custom_checks_preserve_position_and_fail_on_null(spark):
    populated_df = keys(spark, 1, 2)
    null_df = keys(spark, None)
    all_positive = F.min("key") > 0
    report_df = checks.run_checks(
        [
            checks.Check("filled", populated_df, all_positive),
            None,
            checks.Check("blank", null_df, all_positive),
        ]
    )
    assert rows(report_df) == [(1, "filled", True), (3, "blank", False)]
    assert rows(checks.quality_summary(report_df)) == [(1, 2)]
