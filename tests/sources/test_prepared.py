"""Tests that reports return the same results on prepared and raw extracts."""

import re

import pytest

from starmart.catalog import QUERIES
from starmart.plain_sql import plain_sql
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import SESSIONS, START_MONTH
from starmart.sources.prepared import write_prepared
from tests.support.compare import assert_same_table
from tests.support.landing import run_sql
from tests.support.plans import get_physical_plan, find_scans


@pytest.fixture(scope="module")
def prepared(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("prepared"))
    write_prepared(Extracts.from_parquet(spark, odd), folder)
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "dim_date",
        "dim_user",
        "fact_play_session",
        "fact_payments",
        "monthly_sessions",
        "daily_volume_anomalies",
        "peak_concurrent_sessions",
        "sessions_by_plan_type",
        "expiring_payment_methods",
    ],
)
def test_report_on_prepared_data_matches_reference_sql(spark, odd, prepared, name):
    query = QUERIES[name]
    assert_same_table(query(spark, prepared), run_sql(odd, plain_sql(query)))


def test_yearly_report_prunes_partitions_and_skips_parsing(spark, prepared):
    report = QUERIES["monthly_sessions"](spark, prepared)
    (scan,) = find_scans(report, SESSIONS)
    assert re.search(rf"PartitionFilters: \[[^]]*{START_MONTH}#\d+ >= 2024-01-01", scan)
    assert not re.search("RLIKE|regexp", get_physical_plan(report))


def test_empty_extracts_can_be_prepared_and_read(spark, empty, tmp_path):
    write_prepared(Extracts.from_parquet(spark, empty), str(tmp_path))
    assert QUERIES["sessions_by_plan_type"](spark, str(tmp_path)).isEmpty()


def test_write_prepared_does_not_overwrite_its_input(spark, odd):
    with pytest.raises(ValueError, match="input"):
        write_prepared(Extracts.from_parquet(spark, odd), f"{odd}/")
    assert not QUERIES["fact_payments"](spark, odd).isEmpty()
