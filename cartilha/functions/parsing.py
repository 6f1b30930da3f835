"""Lenient parsing of raw strings into typed values. Invalid input becomes null.

Each cast is guarded by a regex. An unguarded cast is too permissive, accepting ``5d`` or ``inf`` as numbers,
and is slow on bad input because it throws and catches an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in source CSV files.
NULL_MARKERS = ("", "NA", "NaN")

_INTEGER_PATTERN = r"^\s*+[+-]?[0-9]++(?:\.0*+)?\s*+\z"
_DECIMAL_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Captures the date, hour, minute, second, fraction and offset, with optional separators.
_ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def without_null_markers(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse an integer such as ``3`` or ``3.0``. Exporters write the latter when an integer column has nulls."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1)
    ).try_cast(sql_type)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double. Values with a decimal comma, such as ``61,5``, become null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. Values without ``Z`` or an offset are ambiguous and become null."""
    # Omitted components are left empty here and zero-filled in the next step.
    normalized = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.regexp_replace(normalized, r"(?<=[:.])(?!\d)", "00"),
    ).try_cast("timestamp")


def parse(text: Column, sql_type: str) -> Column:
    """Parse text as one of the SQL types used in table schemas. Strings are returned unchanged, without trimming."""
    match sql_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, sql_type)
        case "double":
            return parse_decimal(text)
        case "timestamp":
            return parse_iso_timestamp(text)
    raise ValueError(f"no parser for type {sql_type}")
