"""Extract regex matches from a text, along with their offsets and surrounding context."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.llm.columns import let, prefix_scan

CONTEXT_LENGTH = 32


def mentions(text: Column, pattern: str, prefilter: Column) -> Column:
    """Return the leftmost non-overlapping matches, searching only rows that pass the cheap ``prefilter``.

    Each mention has ``start`` and exclusive ``end`` offsets in code points, the matched ``text``, and ``before`` and
    ``after`` context that stops at adjacent matches. Offsets are cumulative sums of the match and gap lengths.
    """

    def build_mentions(matches: Column, gaps: Column) -> Column:
        def build_mention(match: Column, i: Column, end_offsets: Column) -> Column:
            return F.struct(
                (end_offsets[i + 1] - F.length(match)).alias("start"),
                end_offsets[i + 1].alias("end"),
                match.alias("text"),
                F.substring(gaps[i], -CONTEXT_LENGTH, CONTEXT_LENGTH).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_LENGTH).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda end_offsets: F.transform(
                matches, lambda m, i: build_mention(m, i, end_offsets)
            ),
        )

    def build_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: build_mentions(matches, gaps)),
        )

    return F.coalesce(
        F.when(
            prefilter,
            let(F.regexp_extract_all(text, F.lit(pattern), 0), build_if_matched),
        ),
        F.array(),
    )
