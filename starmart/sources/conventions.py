"""Parsing options for source systems whose exports differ from the standard extracts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class SourceConventions:
    """Caller-supplied parsing options for a source. The defaults match the standard extracts.

    text_ids: id columns to read as strings, such as `plan_id`, in any extract that has them.
    time_formats: additional Spark timestamp patterns without an offset, such as `dd/MM/yyyy HH:mm`.
    missing_markers: additional strings to treat as null, such as `#N/A`.
    infer_types: whether to cast unknown columns to numeric or boolean when all their values parse.
    sessions_need_start: whether a session extract without a start column is an error.
    """

    text_ids: Collection[str] = ()
    time_formats: Sequence[str] = ()
    missing_markers: Sequence[str] = ()
    infer_types: bool = False
    sessions_need_start: bool = True


DEFAULT_CONVENTIONS = SourceConventions()
