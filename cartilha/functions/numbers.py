"""Numeric expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDING_TOLERANCE = 1e-9


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero or null."""
    return F.try_divide(numerator * 100.0, denominator)


def round_half_away(value: Column, scale: int) -> Column:
    """Round half away from zero, including values just short of a half due to floating-point error.

    Without the tolerance, the order in which partitions were summed could change a ranking.
    """
    return F.round(value + F.signum(value) * _ROUNDING_TOLERANCE, scale)


def wilson_interval(
    percent: Column, sample_size: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a sample percentage. Bounds stay within 0 to 100 even for small samples."""
    proportion = percent / 100
    correction = z**2 / sample_size
    centre = proportion + correction / 2
    half_width = F.sqrt(
        F.greatest(proportion * (1 - proportion), F.lit(0)) * correction
        + correction**2 / 4
    )
    return percentage(centre - half_width, 1 + correction), percentage(
        centre + half_width, 1 + correction
    )
