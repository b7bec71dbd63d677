"""Type inference for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.numbers import is_decimal, parse_integer

# Ordered from narrowest to widest. Values that match none of these types remain strings.
INFERRED_TYPES = ("bigint", "double", "boolean")


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the `INFERRED_TYPES` a value can be parsed as, or null for null input.

    Surrounding spaces are ignored. Aggregating masks with `bit_and` gives the types compatible with
    all values, and can be done incrementally.
    """
    type_checks = (
        parse_integer(text).isNotNull(),
        is_decimal(text),
        text.rlike(r"(?i)\A *(?:true|false) *\z"),
    )
    return sum(check.cast("int") * (1 << bit) for bit, check in enumerate(type_checks))


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a `compatible_type_mask`, or null if the mask is null."""
    type_name = F.when(type_mask == 0, "string")
    for bit, name in enumerate(INFERRED_TYPES):
        type_name = type_name.when(type_mask.bitwiseAND(1 << bit) != 0, name)
    return type_name
