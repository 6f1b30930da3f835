"""Rules that detect unambiguous email addresses, IP addresses, payment cards and international phone numbers.

The lookbehinds and possessive quantifiers don't affect what matches. They keep the search linear and prevent stack
overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.llm.columns import let

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """Flags matches of ``pattern`` that pass ``is_valid`` as PII. ``needs`` is a prefilter regex found in every match."""

    kind: str
    pattern: str
    needs: str
    is_valid: Test


def extract_digits(match: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(match, "[^0-9]+", "")


def is_card_number(match: Column) -> Column:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""

    def luhn_sum(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substring(digits, -position, 1).cast("int") * (
                2 - position % 2
            )
            return acc + weighted - F.when(weighted > 9, 9).otherwise(0)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)

    return let(
        extract_digits(match),
        lambda digits: F.when(
            F.length(digits).between(12, 19), luhn_sum(digits) % 10 == 0
        ).otherwise(False),
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


DIGIT = "[0-9]"

RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
    ),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", DIGIT, _is_ip_address),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", DIGIT, is_card_number),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        DIGIT,
        lambda match: F.length(extract_digits(match)).between(9, 15),
    ),
)
