"""Predicates on literal values that Spark can push down for partition and row-group pruning."""

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_one_of(columns: Sequence[str], combinations: Iterable[Sequence]) -> Column:
    """Build a multi-column IN predicate that matches ``columns`` against the given value combinations."""
    *prefix_columns, last_column = columns
    values_by_prefix = defaultdict(list)
    for *prefix, last_value in combinations:
        values_by_prefix[tuple(prefix)].append(last_value)
    return any_of(
        all_of(F.col(name) == value for name, value in zip(prefix_columns, prefix))
        & F.col(last_column).isin(values)
        for prefix, values in values_by_prefix.items()
    )
