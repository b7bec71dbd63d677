"""Test user and revenue reports on three synthetic players against hand-calculated results."""

from datetime import date, datetime

import pytest

from starmart.catalog import QUERIES
from starmart.functions.plan_types import ANNUAL, MONTHLY
from starmart.plans.users import erasure
from starmart.sources import layouts
from tests.support.compare import assert_same_rows, sorted_rows
from tests.support.landing import write_landing

EARLY = datetime(2023, 6, 1)
MARCH = datetime(2024, 3, 1)
LATE = datetime(2025, 1, 1)


def table(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the test extracts and return the landing directory.

    User 1 owns registration 2, and user 2 owns registration 1. User 3 was last active in 2023.
    """
    extracts = {
        layouts.CHANNELS: table("play_session_channel_code", ("A",), ("B",), (None,)),
        layouts.PLANS: table(
            "plan_id payment_frequency_code cost_amount",
            (1, "MONTH", "99"),
            (1, "MONTH", "31"),
            (2, "YEAR", "366"),
            (None, None, "7"),
        ),
        layouts.ACCOUNTS: table(
            "user_id ip_address received_at",
            (2, "192.0.2.2", EARLY),
            (1, "192.0.2.1", EARLY),
            (3, "192.0.2.3", EARLY),
        ),
        layouts.REGISTRATIONS: table(
            "user_registration_id user_id username received_at",
            (2, 1, "ann", MARCH),
            (2, 1, "anne", datetime(2024, 12, 1)),
            (1, 2, "bo", LATE),
        ),
        layouts.SUBSCRIPTIONS: table(
            "user_registration_id plan_id start_date end_date",
            (2, 1, "2024-11-30", "2024-12-31"),
            (2, 1, "2024-11-30", "2024-12-31"),
            (1, 2, "2023-12-31", "2024-12-31"),
            (1, 1, "2024-12-31", "9999-01-01"),
            (None, None, "2024-06-01", None),
        ),
        layouts.SESSIONS: table(
            "play_session_id user_id start_datetime end_datetime channel_code",
            (1, 1, "2024-01-31T23:30:00-06:00", "2024-02-01T00:00:00-06:00", "B"),
            (2, 1, "2024-03-01T00:00:00", "2024-02-29T23:00:00", "A"),
            (None, 1, "2024-11-30T23:00:00-01:00", None, "B"),
            (3, 2, "2024-01-01", None, None),
            (4, 3, "2023-12-31T23:59:59", None, "C"),
            (5, None, "soon", None, "A"),
        ),
    }
    return write_landing(tmp_path_factory.mktemp("players"), extracts)


EXPECTED_ROWS = {
    # Negative durations add no minutes, null session IDs are not counted, and user 1's channels tie.
    "user_overview": [
        (1, 1, 2, 30.0, date(2024, 1, 31), date(2024, 3, 1), "A", 2, 62),
        (2, 1, 1, 0.0, date(2024, 1, 1), date(2024, 1, 1), None, 2, 397),
        (3, 0, 1, 0.0, date(2023, 12, 31), date(2023, 12, 31), "C", 0, 0),
    ],
    # User 1 subscribed 304 days after their first session, and user 2 one day before theirs.
    "signup_funnel": [("2023-12", 1, 0, 0, None), ("2024-01", 2, 2, 2, 151.5)],
    "cohort_retention": [
        ("2023-12", 0, 1, 1, 1.0),
        ("2024-01", 0, 2, 2, 1.0),
        ("2024-01", 2, 2, 1, 0.5),
        ("2024-01", 10, 2, 1, 0.5),
    ],
    "cohort_revenue": [
        ("2023-12", 0, 1, 366, 366, 366.0),
        ("2023-12", 12, 1, 31, 397, 397.0),
        ("2024-11", 0, 1, 31, 31, 31.0),
    ],
    # The surrogate keys are 1 for bo, 2 for ann, 3 for anne and 4 for user 3.
    "payments_with_user_key": [
        (None, None, date(2024, 6, 1), 7, None, None),
        (1, 1, date(2024, 12, 31), 31, 2, 1),
        (1, 2, date(2023, 12, 31), 366, 2, 1),
        (2, 1, date(2024, 11, 30), 31, 1, 3),
        (2, 1, date(2024, 11, 30), 31, 1, 3),
    ],
    "dim_user_rebuild_diff": [
        (1, 2, 2, "same"),
        (1, 3, 3, "same"),
        (2, None, 1, "added"),
        (2, 1, None, "removed"),
        (3, 4, 4, "same"),
    ],
    "foreign_key_audit": [
        ("plan_catalog.payment_frequency_code", 4, 1, 0, False),
        ("user_plan.payment_detail_id", 5, 5, 0, False),
        ("user_plan.plan_id", 5, 1, 5, True),
        ("user_plan.user_registration_id", 5, 1, 4, False),
        ("user_play_session.channel_code", 6, 1, 5, False),
        ("user_play_session.status_code", 6, 6, 0, False),
        ("user_play_session.user_id", 6, 1, 5, False),
        ("user_registration.user_id", 3, 0, 3, True),
    ],
    # Nine checks run without a status lookup. The plan uniqueness, start and channel checks fail.
    "run_summary": [(6, 9, 3, 31 + 31 + 31 + 7)],
    # A version's valid-from time is inclusive. A UTC offset moves one session into the next version.
    "sessions_with_profile_version": [
        (None, 1, datetime(2024, 12, 1), 2, "anne", None, "matched"),
        (1, 1, datetime(2024, 2, 1, 5, 30), None, None, None, "before profile"),
        (2, 1, MARCH, 1, "ann", None, "matched"),
        (3, 2, datetime(2024, 1, 1), None, None, None, "before profile"),
        (4, 3, datetime(2023, 12, 31, 23, 59, 59), None, None, None, "no profile"),
        (5, None, None, None, None, None, "no start"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_hand_calculated_rows(spark, folder, name):
    assert (
        sorted_rows(QUERIES[name](spark, folder).drop("received_at"))
        == EXPECTED_ROWS[name]
    )


def test_plan_mix_projection_applies_observed_transition_probabilities(spark, folder):
    # At year end, one registration is on a monthly plan and one has no plan. Monthly always
    # transitioned to "No plan", which is an absorbing state here.
    projected = sorted_rows(QUERIES["plan_mix_projection"](spark, folder))
    states = [("No plan", 2.0), (ANNUAL, 0.0), (MONTHLY, 0.0)]
    assert projected == [
        (f"2025-{month:02}", *state) for month in range(1, 13) for state in states
    ]


def test_revenue_is_recognized_daily_until_next_renewal_date(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in sorted_rows(QUERIES["deferred_revenue"](spark, folder))
    }
    assert len(actual) == 24 and actual["2024-10", MONTHLY] == (0, 0, 0, 0)
    assert actual["2024-01", ANNUAL] == (365, 0, 31, 334)
    assert actual["2024-12", ANNUAL] == (30, 0, 30, 0)
    # The 30 November charge covers 30 days; the 30 and 31 December charges cover 31 days each.
    opening_balance = 31 * 29 / 30
    assert_same_rows(
        [actual["2024-12", MONTHLY]], [(opening_balance, 62, opening_balance + 3, 59.0)]
    )


def test_resumed_erasure_removes_pii_from_all_copies(
    spark, folder, tmp_path, monkeypatch
):
    def interrupt_write_back(df, path: str):
        if (
            path == f"{tmp_path}/{layouts.ACCOUNTS}.parquet"
            and (tmp_path / "erasure_log").exists()
        ):
            write_parquet(df.limit(0), path)
            raise InterruptedError
        return write_parquet(df, path)

    query = QUERIES["dormant_user_erasure"]
    write_parquet = erasure.write_parquet
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "write_parquet", interrupt_write_back)
        query(spark, folder, str(tmp_path))
    for _ in range(2):
        audit = sorted_rows(query(spark, folder, str(tmp_path)))
        assert [row[1:] for row in audit[:3]] == [
            (1, False, 1),
            (2, False, 1),
            (3, True, 0),
        ]

    copy_paths = [str(path) for path in tmp_path.rglob(f"{layouts.ACCOUNTS}.parquet")]
    addresses = set(
        sorted_rows(spark.read.parquet(*copy_paths).select("user_id", "ip_address"))
    )
    assert addresses == {(1, "192.0.2.1"), (2, "192.0.2.2"), (3, None)}
    log_df = spark.read.parquet(f"{tmp_path}/erasure_log")
    assert sorted_rows(log_df) == [(layouts.ACCOUNTS, 3, date(2024, 1, 1))]
