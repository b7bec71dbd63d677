"""Keyword-based classification of billing frequencies into plan types."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_TIME = "One-time"
MONTHLY = "Subscription (Monthly)"
ANNUAL = "Subscription (Annual)"
UNKNOWN = "Other/Unknown"
NO_PLAN = "No plan"

# Keywords for each plan type, in order of precedence.
PLAN_TYPE_KEYWORDS = {
    ONE_TIME: ("one-time", "onetime", "once", "single"),
    MONTHLY: ("month", "subs"),
    ANNUAL: ("year", "annual"),
}


def plan_type(
    label: Column,
    code: Column,
    keywords: Mapping[str, Sequence[str]] = PLAN_TYPE_KEYWORDS,
) -> Column:
    """Return the first plan type with a keyword in `label`, or in `code` if `label` is null.

    Earlier types take precedence, so "Annual subscription" is monthly. The result is never null.
    """
    search_text = F.lower(F.coalesce(label, code))
    matches = [
        F.when(reduce(or_, map(search_text.contains, words)), name)
        for name, words in keywords.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))
