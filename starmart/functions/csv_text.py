"""Column expressions for parsing CSV records.

Fields are comma-separated. A field that starts with a double quote extends to its closing quote and
may contain commas, line breaks and escaped (doubled) quotes. Other quotes and all backslashes are
treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, which avoids stack overflows on long fields.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_STRICT_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^,]*+)'
_LENIENT_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}")?+[^,]*+'


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_LENIENT_FIELD}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def count_fields(record: Column) -> Column:
    """Count a record's fields. Return null for an unclosed quote or text after a closing quote."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    is_well_formed = record.rlike(rf"\A(?:{_STRICT_FIELD},)*+{_STRICT_FIELD}\z")
    field_count = F.when(~record.contains('"'), comma_count + 1)
    return field_count.when(is_well_formed, F.size(split_fields(record)))


def ends_in_quotes(line: Column, *, begins_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    if begins_in_quotes:
        line = F.concat(F.lit('"'), line)
    return line.contains('"') & line.rlike(
        rf"\A(?:{_STRICT_FIELD}[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z"
    )
