"""Column expressions for parsing CSV text with one record per line.

Spark's CSV source maps columns by position across all files in a read, which silently swaps
values when producers order their columns differently. These expressions parse each line against the
header of its own file instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a double-quoted field (inner quotes doubled) or an unquoted field, without backtracking.
_FIELD_PATTERN = r'(?>"(?:[^"\n]++|"")*+"(?=,|\r*+(?:\n|\z))|[^,\n]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def exceeds_field_limit(text: Column, limit: Column) -> Column:
    """Check whether any line of ``text`` has more than ``limit`` fields, in a single pass without splitting."""
    pattern = F.concat(
        F.lit(rf"\n(?:{_FIELD_PATTERN},){{"), limit.cast("string"), F.lit("}+")
    )
    # Unlike rlike, regexp_instr recompiles the pattern only when it differs from the previous row's.
    return F.regexp_instr(F.concat(F.lit("\n"), text), pattern) > 0


def find_header_index(header: Column, name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``header``, or -1 if absent."""
    return F.array_position(header, name).cast("int") - 1


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
