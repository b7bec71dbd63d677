"""The nine extracts: their columns, what each column holds and the other names they go by."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

SESSIONS = "user_play_session"
ACCOUNTS = "user_account"
REGISTRATIONS = "user_registration"
SUBSCRIPTIONS = "user_plan"
PAYMENT_DETAILS = "user_payment_detail"
PLANS = "plan_catalog"
FREQUENCIES = "plan_payment_frequency"
CHANNELS = "channel_code"
STATUSES = "status_code"

SESSION_FILES = "session_csv_file"

# Short lists that are kept by hand. A line with a null key is the entry that null values point at.
LOOKUP_EXTRACTS = (PLANS, FREQUENCIES, CHANNELS, STATUSES)

# The extracts that jobs read by period. Their prepared copies are partitioned by `START_MONTH`.
START_COLUMNS = {SESSIONS: "start_datetime", SUBSCRIPTIONS: "start_date"}
START_MONTH = "cleaned_start_month"


class ColumnKind(Enum):
    """What a column holds. Integers and arrival times land typed; all others land as text."""

    INTEGER = auto()
    ARRIVAL = auto()
    TEXT = auto()
    TIME = auto()
    DATE = auto()
    EXPIRY = auto()
    MONEY = auto()


_LANDED_TYPES = {ColumnKind.INTEGER: "bigint", ColumnKind.ARRIVAL: "timestamp_ntz"}


@dataclass(frozen=True)
class ExtractSchema:
    """One extract. Columns that are not `required` may be absent, and unknown ones pass through.

    `line_no` is a row's place in its file and `received_at` the time it landed, on the UTC clock.
    `matched_id` is the id, if any, on which a null matches the null of another extract.
    """

    columns: Mapping[str, ColumnKind]
    required: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    other_names: tuple[str, ...] = ()
    matched_id: str | None = None

    def of_kind(self, *kinds: ColumnKind) -> list[str]:
        """The names of the columns of these kinds."""
        return [name for name, kind in self.columns.items() if kind in kinds]

    def landed_type(self, column: str) -> str:
        """A column's type before cleaning."""
        return _LANDED_TYPES.get(self.columns[column], "string")


def _code_lookup_columns(code: str) -> dict[str, ColumnKind]:
    return {
        "line_no": ColumnKind.INTEGER,
        code: ColumnKind.TEXT,
        "english_description": ColumnKind.TEXT,
        "french_description": ColumnKind.TEXT,
    }


EXTRACT_SCHEMAS = {
    SESSIONS: ExtractSchema(
        {
            "play_session_id": ColumnKind.INTEGER,
            "user_id": ColumnKind.INTEGER,
            "start_datetime": ColumnKind.TIME,
            "end_datetime": ColumnKind.TIME,
            "channel_code": ColumnKind.TEXT,
            "status_code": ColumnKind.TEXT,
            "total_score": ColumnKind.INTEGER,
            "received_at": ColumnKind.ARRIVAL,
        },
        required=("play_session_id", "start_datetime", "channel_code"),
        aliases={"status_code": "play_session_status_code"},
    ),
    ACCOUNTS: ExtractSchema(
        {
            "line_no": ColumnKind.INTEGER,
            "user_id": ColumnKind.INTEGER,
            "ip_address": ColumnKind.TEXT,
            "social_media_handle": ColumnKind.TEXT,
            "email": ColumnKind.TEXT,
            "received_at": ColumnKind.ARRIVAL,
        },
        required=("user_id",),
        matched_id="user_id",
        other_names=("user",),
    ),
    REGISTRATIONS: ExtractSchema(
        {
            "line_no": ColumnKind.INTEGER,
            "user_registration_id": ColumnKind.INTEGER,
            "user_id": ColumnKind.INTEGER,
            "username": ColumnKind.TEXT,
            "email": ColumnKind.TEXT,
            "first_name": ColumnKind.TEXT,
            "last_name": ColumnKind.TEXT,
            "registration_date": ColumnKind.DATE,
            "received_at": ColumnKind.ARRIVAL,
        },
        required=("user_id",),
        matched_id="user_id",
    ),
    SUBSCRIPTIONS: ExtractSchema(
        {
            "user_registration_id": ColumnKind.INTEGER,
            "payment_detail_id": ColumnKind.INTEGER,
            "plan_id": ColumnKind.INTEGER,
            "start_date": ColumnKind.DATE,
            "end_date": ColumnKind.DATE,
            "received_at": ColumnKind.ARRIVAL,
        },
        required=("user_registration_id", "plan_id", "start_date"),
        matched_id="plan_id",
    ),
    PAYMENT_DETAILS: ExtractSchema(
        {
            "line_no": ColumnKind.INTEGER,
            "payment_detail_id": ColumnKind.INTEGER,
            "payment_method_code": ColumnKind.TEXT,
            "payment_method_value": ColumnKind.TEXT,
            "payment_method_expiry": ColumnKind.EXPIRY,
        }
    ),
    PLANS: ExtractSchema(
        {
            "line_no": ColumnKind.INTEGER,
            "plan_id": ColumnKind.INTEGER,
            "payment_frequency_code": ColumnKind.TEXT,
            "cost_amount": ColumnKind.MONEY,
        },
        required=("plan_id", "payment_frequency_code", "cost_amount"),
        aliases={"payment_frequency_code": "frequency_code"},
        other_names=("plan",),
        matched_id="plan_id",
    ),
    FREQUENCIES: ExtractSchema(
        _code_lookup_columns("payment_frequency_code"),
        required=("payment_frequency_code",),
        aliases={"payment_frequency_code": "frequency_code"},
    ),
    CHANNELS: ExtractSchema(
        _code_lookup_columns("play_session_channel_code"),
        required=("play_session_channel_code",),
        aliases={"play_session_channel_code": "channel_code"},
    ),
    STATUSES: ExtractSchema(
        _code_lookup_columns("play_session_status_code"),
        aliases={"play_session_status_code": "status_code"},
    ),
}

# What a session says about itself: two deliveries that agree on these are copies.
SESSION_CONTENT_COLUMNS = tuple(
    name for name in EXTRACT_SCHEMAS[SESSIONS].columns if name != "received_at"
)
