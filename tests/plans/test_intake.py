from datetime import date, datetime

from starmart.plans.intake import queries
from starmart.sources.layouts import ACCOUNTS, CHANNELS, SESSIONS, STATUSES
from tests.support.compare import sorted_rows
from tests.support.landing import write_landing


def test_session_quarantine_preserves_raw_values_and_validation_flags(spark, tmp_path):
    valid_session = {
        "user_id": 1,
        "channel_code": "WEB",
        "status_code": "N/A",
        "start_datetime": "soon",
    }
    variants = [
        valid_session,
        valid_session | {"channel_code": "web"},
        valid_session | {"user_id": None},
    ]
    extracts = {
        SESSIONS: [
            row | {"play_session_id": session_id}
            for session_id, row in enumerate(variants)
        ],
        ACCOUNTS: [{"user_id": 1}, {"user_id": 1}, {"user_id": None}],
        CHANNELS: [{"play_session_channel_code": "WEB"}],
        STATUSES: [{"play_session_status_code": ""}],
    }
    queries.session_quarantine(
        spark, write_landing(tmp_path / "in", extracts), str(tmp_path)
    )

    def read_partition(outcome: str) -> list[tuple]:
        partition_df = spark.read.parquet(
            f"{tmp_path}/screened_sessions/outcome={outcome}"
        )
        raw_columns = ("play_session_id", "status_code", "start_datetime")
        return sorted_rows(
            partition_df.select(*raw_columns, "channel_found", "user_found")
        )

    assert read_partition("accepted") == [(0, "N/A", "soon", True, True)]
    assert read_partition("quarantine") == [
        (1, "N/A", "soon", False, True),
        (2, "N/A", "soon", True, False),
    ]


def test_overcount_audit_distinguishes_duplicates_from_corrections(spark, tmp_path):
    session = {
        "play_session_id": 1,
        "start_datetime": "2024-05-01T10:00:00",
        "total_score": 5,
    }
    reformatted_duplicate = session | {"start_datetime": "2024-05-01 10:00:00.000Z"}
    correction = session | {"total_score": 6}
    other_session = session | {"play_session_id": 2}
    records = [session, reformatted_duplicate, correction, other_session]
    audit_df = queries.session_overcount_audit(
        spark, write_landing(tmp_path, {SESSIONS: records})
    )
    assert sorted_rows(audit_df) == [("2024-05", 4, 2, 1, 1, 1.0)]


def test_calendar_audit_flags_late_rows_only_for_new_dates(spark, tmp_path):
    late_arrival = {"received_at": datetime(2025, 1, 1)}
    sessions = [
        {"start_datetime": day} for day in ("2024-12-30", "2024-12-30", "2024-12-31")
    ]
    landing_dir = write_landing(
        tmp_path,
        {
            SESSIONS: [
                sessions[0],
                sessions[1] | late_arrival,
                sessions[2] | late_arrival,
            ]
        },
    )
    assert sorted_rows(queries.calendar_coverage_audit(spark, landing_dir)) == [
        ("user_play_session.start_datetime", 3, 1, 1, date(2024, 12, 31))
    ]
