"""Literals for nested types."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Mapping | Sequence, sql_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type, {"mode": "FAILFAST"})
