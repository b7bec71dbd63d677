"""Small extracts sampled from a few edge-case values to produce many nulls, ties and duplicates.

All names, addresses, card numbers and corrupted values here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from starmart.sources import layouts

NULL_VALUES = [None, "", "NA", "N/A", "NULL", "null", "NaN", "None"]
EDGE_CASE_TIMESTAMPS = [
    *NULL_VALUES,
    "2024-12-31T23:30:00.000-06:00",
    "2025-01-01T00:00:00+14:00",
    "2024-01-01",
    "2023-12-31 23:59:59.999999Z",
    "  2024-02-29T10:00:00.5+05:30 ",
    "2024-03-10T02:30:00",
    "2024-11-03T01:30:00-00:30",
    "2024-06-01T12:00:00+18:00",
    "2024-06-01T12:00:00+18:01",
    "2024-06-01T12:00:00+01:60",
    "2024-06-01T24:00:00",
    "2024-06-01T12:00:60",
    "2024-06-01T12:00",
    "2024-06-01T12:00:00.1234567",
    "2024-06-01T12:00:00.",
    "2024-06-01t12:00:00",
    "2024-06-01Z",
    "2024-06-01\n",
    "\t2024-06-01",
    "2024-6-1",
    "2023-02-29",
    "2024-13-01",
    "1970-01-01T00:10:00+01:00",
    "1677-09-21",
    "1677-09-22T00:00:00+02:00",
    "2262-04-11T23:59:59-02:00",
    "2262-04-12",
    "9999-01-01T00:00:00.000-06:00",
    "0001-01-01",
    "0000-01-01",
    "２０２４-06-01",
    "epoch",
    " NA",
]
NAMES = [
    *NULL_VALUES[:3],
    "Ann",
    "ann",
    " Ann ",
    'A "q", b',
    "back\\",
    "two\nlines",
    "Zoë",
    "名前😀",
]
EMAILS = [
    *NULL_VALUES[:3],
    "ann@x.example",
    " ANN@x.example ",
    "ab@x.example",
    "a@x.example",
    "@x.example",
    "abc@d@e",
    "plain",
    "É😀éß@x.example",
    "é😀éß@x.example",
]
CHANNEL_CODES = ["WEB", "PHONE", "TV", "web", " WEB", "", None, "N/A"]
STATUS_CODES = ["DONE", "QUIT", "done", "NA", None]
FREQUENCY_CODES = ["M", "Y", "ONCE", "ANNUAL", "WEEK", "m", "", None]
LABELS = [
    "Monthly",
    "Annual subscription",
    "Yearly",
    "Once a year",
    "One time",
    "",
    None,
]
COSTS = ["9.99", " 2.35 ", "11.125", "-0.005", "1e2", ".5", "7.", "+3"]
COSTS += ["$4", "1,5", "1e17", "", None]
EXPIRIES = [
    "11/24",
    "12/24",
    "03/25",
    "04/25",
    " 10/98 ",
    "01/68",
    "01/69",
    "13/25",
    "4/25",
    None,
]
CSV_TEXTS = [
    None,
    "",
    "\ufeff\r\n\n",
    "play_session_id,user_id",
    'User Id,"Play Session Id",note\r\n1,2,"a,""b""\r\nc"\r\n\r\n3\r\n4,5,6,7\r\n',
    "user_id,USER_ID\n1,2\n",
    '\ufeff"status_code",play_session_status_code,start_datetime\nA,B," 2024-05-01 "\n"",B,junk',
    "\n play_session_status_code ,total_score,\nA\\,+5,\n,99999999999999999999\n \nNA,1.0,,\n",
    'channel_code,end_datetime\n" W,""E""\nB ",2024-05-01T10:00:00+02:00\n""\n"NA",\n',
]


def generate_edge_case_extracts(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every extract, with one hot key each for user, registration and session."""
    rng = random.Random(seed)
    choice = rng.choice
    days = [date(2023, 11, 30) + timedelta(days=rng.randrange(430)) for _ in range(25)]
    days += [day + timedelta(days=step) for day in days[:8] for step in (1, 2, 7, 8)]
    days += [date(2024, 1, 31), date(2024, 2, 29), date(2024, 12, 31), date(2025, 1, 1)]
    days += [date(2023, 2, 28), date(2023, 12, 31), date(2024, 1, 1), date(2024, 7, 1)]

    def random_id(max_id: int) -> int | None:
        return rng.choices([1, None, rng.randint(-1, max_id)], weights=[3, 1, 9])[0]

    def random_midnight() -> datetime:
        return datetime.combine(choice(days), datetime.min.time())

    def random_received_at() -> datetime:
        cutoff = choice([datetime(2024, 10, 1), datetime(2025, 1, 1)])
        near_cutoff = cutoff + timedelta(
            minutes=choice([-70, -20, -1e-6, 0, 0, 10, 50])
        )
        return choice([random_midnight(), near_cutoff])

    def to_raw_timestamp(ts: datetime) -> str | None:
        offset = choice(["", "", "Z", "+01:00", "-03:30"])
        return (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.2
            else ts.isoformat() + offset
        )

    def make_session() -> dict:
        start = random_midnight() + timedelta(
            minutes=15 * choice([0, 1, 2, 3, 4, 6, 9, 72, 94, 95])
        )
        duration = timedelta(minutes=choice([-5, 0, 1.51, 15, 15, 30, 45, 3000]))
        return {
            "play_session_id": random_id(250),
            "user_id": random_id(25),
            "start_datetime": to_raw_timestamp(start),
            "end_datetime": to_raw_timestamp(start + duration),
            "channel_code": choice([*CHANNEL_CODES, "UNLISTED"]),
            "status_code": choice([*STATUS_CODES, "UNLISTED"]),
            "total_score": choice([None, -1, 0, 5, 5, 900]),
            "received_at": choice(
                [random_received_at(), start + timedelta(hours=choice([1, 24, 25]))]
            ),
        }

    def random_email() -> str | None:
        return choice(
            [choice(EMAILS), *(f"user{rng.randrange(400)}@x.example" for _ in range(2))]
        )

    def make_account() -> dict:
        return {
            "user_id": random_id(40),
            "ip_address": choice(["192.0.2.1", "192.0.2.2", "", None]),
            "social_media_handle": choice(NAMES),
            "email": random_email(),
            "received_at": random_received_at(),
        }

    def make_registration() -> dict:
        profile = {
            "username": choice(NAMES),
            "email": random_email(),
            "first_name": choice(NAMES),
        }
        return {
            "user_registration_id": random_id(40),
            "user_id": random_id(45),
            **choice(
                [profile, profile, {}, {"username": "ANN", "email": "ann@x.example"}]
            ),
            "last_name": choice([None, "", "", "Lee"]),
            "registration_date": to_raw_timestamp(random_midnight()),
            "received_at": random_received_at(),
        }

    def make_subscription() -> dict:
        return {
            "user_registration_id": random_id(45),
            "payment_detail_id": random_id(22),
            "plan_id": random_id(11),
            "start_date": to_raw_timestamp(random_midnight()),
            "end_date": choice(
                [
                    to_raw_timestamp(random_midnight()),
                    to_raw_timestamp(random_midnight()),
                    "9999-01-01",
                ]
            ),
            "received_at": random_received_at(),
        }

    def make_payment_detail() -> dict:
        return {
            "payment_detail_id": random_id(20),
            "payment_method_code": choice(["CARD", "CARD", "card", "WALLET", "", None]),
            "payment_method_value": choice(
                ["0001", "001", "0002", "ann@x.example", "NA", None]
            ),
            "payment_method_expiry": choice(EXPIRIES),
        }

    def make_plan() -> dict:
        code = choice([*FREQUENCY_CODES, "UNLISTED_YEAR"])
        return {
            "plan_id": random_id(9),
            "payment_frequency_code": code,
            "cost_amount": choice(COSTS),
        }

    def make_lookup_factory(column: str, codes: list, labels: list):
        return lambda: {
            column: choice(codes),
            "english_description": choice(labels),
            "french_description": choice(NAMES),
        }

    def generate_rows(make_row, count: int, *varying_columns: str) -> list[dict]:
        """Generate rows, duplicates and updated versions with unordered, sparse `line_no` values."""
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 5)
        for row in rng.choices(rows, k=count // 3):
            updates = make_row()
            rows.append(
                row
                | {
                    name: updates[name]
                    for name in varying_columns
                    if rng.random() < 0.5
                }
            )
        line_numbers = rng.sample(range(1, 10 * len(rows)), len(rows))
        return [row | {"line_no": line_no} for row, line_no in zip(rows, line_numbers)]

    return {
        layouts.SESSIONS: generate_rows(
            make_session, 600, "received_at", "total_score", "start_datetime"
        ),
        layouts.ACCOUNTS: generate_rows(make_account, 45, "received_at"),
        layouts.REGISTRATIONS: generate_rows(
            make_registration, 80, "received_at", "user_id"
        ),
        layouts.SUBSCRIPTIONS: generate_rows(
            make_subscription,
            200,
            "received_at",
            "end_date",
            "payment_detail_id",
            "plan_id",
        ),
        layouts.PAYMENT_DETAILS: generate_rows(make_payment_detail, 30),
        layouts.PLANS: generate_rows(make_plan, 25),
        layouts.FREQUENCIES: generate_rows(
            make_lookup_factory("payment_frequency_code", FREQUENCY_CODES, LABELS), 10
        ),
        layouts.CHANNELS: generate_rows(
            make_lookup_factory("play_session_channel_code", CHANNEL_CODES, NAMES), 12
        ),
        layouts.STATUSES: generate_rows(
            make_lookup_factory("play_session_status_code", STATUS_CODES, NAMES), 6
        ),
        layouts.SESSION_FILES: [
            {"file_name": f"site-{index}.csv", "csv_text": csv_text}
            for index, csv_text in enumerate(CSV_TEXTS)
        ],
    }
