"""Strict parsing of JSON objects in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """Parse the top-level fields into a string map, or return null unless ``text`` is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that content, the text is
    parsed as the first element of an array and accepted only if a sentinel immediately follows it.
    The sentinel is the text's own hash, so the text cannot contain it.
    """
    sentinel = F.sha2(text, 256)

    def extract_single_object(values: Column) -> Column:
        is_single_object = (F.size(values) == 2) & (F.get(values, 1)["end"] == sentinel)
        return F.when(is_single_object, F.get(values, 0))

    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    # Bind the result to a lambda argument so the JSON is parsed once rather than at each of its three uses.
    return F.transform(F.array(parsed), extract_single_object)[0]


def get_scalar_field(text: Column, fields: Column, name: str) -> Column:
    """Return a field from the ``json_object`` map of ``text``, or null if its value is an object or array.

    The map can't distinguish a nested value from a string with the same characters, so ``text`` is parsed again.
    """

    def parses_as(sql_type: str) -> Column:
        return F.from_json(text, f"`{name}` {sql_type}", _STRICT_JSON_OPTIONS)[
            name
        ].isNotNull()

    value = fields[name]
    is_nested = (value.startswith("{") & parses_as("map<string,string>")) | (
        value.startswith("[") & parses_as("array<string>")
    )
    return F.when(~is_nested, value)
