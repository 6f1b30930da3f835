"""Column expressions over whole texts and long arrays, made of built-in functions only."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def text_or_empty(name: str = "text") -> Column:
    """A text column with the empty string in place of null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, and every other character as it is."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def null_safe_key(name: str) -> Column:
    """A join key for a column under which null matches null."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def passes_hash_prefilter(lot: Column, limit: int, rows: int) -> Column:
    """Whether a 64-bit hash may be among the ``limit`` lowest of so many ``rows``. About twice as many pass."""
    return (lot / 2.0**64 + 0.5) * rows <= 2 * limit + 100


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row even where ``body`` uses it once per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of non-negative integers, after a leading 0: element i combines the first i.

    Each pass doubles the stretch that an element covers, so n values take n log n steps. Appending to an array
    would take n squared.
    """

    def widen(so_far: Column, step: Column) -> Column:
        stretch = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            so_far,
            lambda value, at: combine(
                F.coalesce(F.get(so_far, at - stretch), F.lit(0)), value
            ),
        )

    return let(
        F.concat(F.array(F.lit(0)), values),
        lambda start: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(start)).cast("int")), start, widen
        ),
    )


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """``body(cut)``, where ``cut(start, end)`` gives those code points of ``text`` in time of their number.

    ``substring`` walks UTF-8 from its beginning on every call. Here the text is re-encoded at a fixed width once.
    """

    def over(fixed_width: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            piece = F.substring(fixed_width, 4 * start + 1, 4 * (end - start))
            # The decoder swallows one leading mark, which must not be one that belongs to the text.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), piece), "UTF-32")

        return body(cut)

    return let(F.encode(text, "UTF-32"), over)
