"""Column expressions for looking up the target for a row's year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.parsing import parse_decimal
from cartilha.tables import NEW_COLUMNS, TARGET, TARGET_YEARS, YEAR

_TARGET_COLUMN_PATTERN = rf"^{TARGET}_20[0-9][0-9]\z"


def get_target_for_year() -> Column:
    """Return the value of the target column for the row's year, or null if that year has no target."""
    cases = " ".join(f"WHEN {year} THEN {TARGET}_{year}" for year in TARGET_YEARS)
    return F.expr(f"CASE {YEAR} {cases} END")


def get_added_target_for_year() -> Column:
    """Like ``get_target_for_year``, but look up the target in the undeclared columns added by a delivery."""
    column_name = F.concat(F.lit(f"{TARGET}_"), F.col(YEAR).cast("string"))
    may_have_target = F.isnotnull(NEW_COLUMNS) & column_name.rlike(
        _TARGET_COLUMN_PATTERN
    )
    return F.when(
        may_have_target, parse_decimal(F.try_element_at(NEW_COLUMNS, column_name))
    )


def drop_added_targets() -> Column:
    """Return the ``NEW_COLUMNS`` map without its yearly target entries."""
    return F.map_filter(
        NEW_COLUMNS, lambda name, _: ~name.rlike(_TARGET_COLUMN_PATTERN)
    )
