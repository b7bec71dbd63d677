"""String helpers for missing values, column names and email addresses."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the extracts.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null. Other values keep their case and whitespace."""
    return F.when(~text.isin(*markers), text)


def header_name(text: Column) -> Column:
    """Normalize a header field: trim, lowercase and replace inner spaces with underscores."""
    return F.translate(F.lower(F.trim(text, F.lit(string.whitespace))), " ", "_")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def local_part(email: Column) -> Column:
    """Return the text before the first @."""
    return F.substring_index(email, "@", 1)


def mask_email(email: Column) -> Column:
    """Mask the local part with asterisks, keeping its first and last character.

    Local parts of one or two characters are fully masked. The length is preserved, and strings
    without an @ are returned unchanged.
    """
    local_length = F.instr(email, "@") - 1
    visible_per_side = (local_length > 2).cast("int")
    masked = F.concat(
        F.left(email, visible_per_side),
        F.repeat(F.lit("*"), local_length - 2 * visible_per_side),
        F.substr(email, local_length - visible_per_side + 1),
    )
    return F.when(local_length > 0, masked).otherwise(email)
