"""An injection-safe chat template whose output can be parsed back losslessly."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import let, prefix_scan, with_slicer


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    any marker. Newlines in roles are also escaped with a backslash.
    """

    opening: str = "### "
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^\\\n]{2,}", marker)
            for marker in (self.opening, self.closing)
        ):
            raise ValueError(
                "a marker needs at least two characters, and no backslash or line break"
            )

    def apply(self, conversations: DataFrame) -> DataFrame:
        """Replace ``turns`` with the ``formatted`` text and its ``loss_mask``.

        The mask lists the ``start`` and exclusive ``end`` offsets, in code points, of the text of each
        ``trained_role`` turn. A conversation with no turns renders as an empty string.
        """
        rendered = F.transform(F.coalesce("turns", F.array()), self._written)
        turns = F.transform(
            rendered, lambda turn: F.concat(turn["head"], turn["body"], self._tail)
        )
        new_columns = {
            "formatted": F.array_join(turns, ""),
            "loss_mask": let(rendered, self._mask),
        }
        return conversations.withColumns(new_columns).drop("turns")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
        turn_pattern = (
            rf"(?s)\Q{self.opening}\E((?:[^\\\n]|\\.)*+)\n(.*?)\Q{self.closing}\E\n"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 1),
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 2),
            lambda role, text: F.struct(
                _unescape(role).alias("role"), _unescape(text).alias("text")
            ),
        )

    @staticmethod
    def under_mask(formatted: Column, loss_mask: Column) -> Column:
        """Extract the unescaped text of each span in the loss mask."""
        return with_slicer(
            formatted,
            lambda slicer: F.transform(
                loss_mask, lambda span: _unescape(slicer(span["start"], span["end"]))
            ),
        )

    @property
    def _tail(self) -> Column:
        return F.lit(self.closing + "\n")

    def _written(self, turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(self.opening), self._escaped(turn["role"], r"[\\\n]"), F.lit("\n")
            ).alias("head"),
            self._escaped(turn["text"], r"\\").alias("body"),
            (turn["role"] == self.trained_role).alias("is_trained"),
        )

    def _escaped(self, value: Column, char_pattern: str) -> Column:
        marker_patterns = (
            rf"(?<=\Q{marker[0]}\E)(?=\Q{marker[1:]}\E)."
            for marker in (self.opening, self.closing)
        )
        return F.regexp_replace(
            F.coalesce(value, F.lit("")),
            "(?s)" + "|".join([char_pattern, *marker_patterns]),
            r"\\$0",
        )

    def _mask(self, rendered: Column) -> Column:
        def build_spans(offsets: Column) -> Column:
            def build_span(turn: Column, index: Column) -> Column:
                start = offsets[index] + F.length(turn["head"])
                end = start + F.length(turn["body"])
                return F.when(
                    turn["is_trained"], F.struct(start.alias("start"), end.alias("end"))
                )

            return F.filter(F.transform(rendered, build_span), F.isnotnull)

        lengths = F.transform(
            rendered,
            lambda turn: F.length(F.concat(turn["head"], turn["body"], self._tail)),
        )
        return let(prefix_scan(lengths, operator.add), build_spans)


def _unescape(value: Column) -> Column:
    return F.regexp_replace(value, r"(?s)\\(.)", "$1")
