"""Tests for column expressions, checked against Python's parsers where available. All malformed input is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cartilha.functions.csv_text import (
    exceeds_field_limit,
    find_header_index,
    split_fields,
)
from cartilha.functions.json_text import json_object, get_scalar_field
from cartilha.functions.numbers import percentage, round_half_away, wilson_interval
from cartilha.functions.parsing import parse, without_null_markers
from cartilha.functions.predicates import is_one_of
from cartilha.functions.times import iso_text, utc_date
from tests.builders import create_df
from tests.comparison import assert_rows_equal, collect_rows


def evaluate(spark, column_fn, values, sql_type="string"):
    df = create_df(spark, f"value {sql_type}", [[value] for value in values])
    return dict(
        zip(
            values,
            (
                result
                for (result,) in collect_rows(df.select(column_fn(F.col("value"))))
            ),
        )
    )


def generate_random_records(count):
    rng = random.Random(7)
    records = {}
    for _ in range(count):
        fields = [
            "".join(rng.choices('ab ,"é\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        records[buffer.getvalue()] = fields
    return records


def test_split_fields_round_trips_csv_writer_output(spark):
    records = generate_random_records(500)
    assert evaluate(spark, split_fields, records) == records


def test_split_fields_preserves_unescaped_quotes(spark):
    expected = {
        'Vila "Nova",1': ['Vila "Nova"', "1"],
        '"open,1': ['"open', "1"],
        '",1': ['"', "1"],
    }
    assert evaluate(spark, split_fields, expected) == expected


def test_long_fields_and_lines_do_not_cause_stack_overflow(spark):
    long_field = '"' + 'a"",' * 50_000 + '",b'
    many_fields = ",".join(['"a"'] * 50_000)
    field_counts = evaluate(
        spark, lambda line: F.size(split_fields(line)), [long_field, many_fields]
    )
    exceeds_limit = evaluate(
        spark,
        lambda line: exceeds_field_limit(line, F.lit(49_999)),
        [long_field, many_fields],
    )
    assert list(field_counts.values()) == [2, 50_000]
    assert list(exceeds_limit.values()) == [False, True]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_exceeds_field_limit_matches_actual_field_count(spark, line_end):
    expected = {
        f"h{line_end}{line}{line_end}x,y": len(fields) > 3
        for line, fields in generate_random_records(500).items()
    }
    assert (
        evaluate(spark, lambda text: exceeds_field_limit(text, F.lit(3)), expected)
        == expected
    )


def test_find_header_index_returns_first_occurrence(spark):
    expected = {"a": 0, "b": 1, "A": -1}
    assert (
        evaluate(
            spark,
            lambda name: find_header_index(F.lit(["a", "b", "a"]), name),
            expected,
        )
        == expected
    )


NOON = datetime(2026, 7, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "int",
            {"3": 3, "3.0": 3, "-07": -7, " 3 ": 3},
            ["3.5", "3,0", "NA", "", "2147483648", "três", None],
        ),
        ("bigint", {"9007199254740993.0": 9007199254740993}, ["1" * 30]),
        (
            "double",
            {"61.5": 61.5, "-.5": -0.5, "7": 7.0, "1.0E-5": 1e-5},
            ["61,5", "NaN", "inf", "5d", "0x1p3", ""],
        ),
        (
            "timestamp",
            {
                "2026-07-01T12:00:00Z": NOON,
                "2026-07-01T09:00:00.000001-03:00": NOON.replace(microsecond=1),
                "2026-07-01T17:30+0530": NOON,
            },
            ["2026-07-01T12:00:00", "2026-07-01", "2026-13-01T12:00:00Z", "now"],
        ),
        ("string", {" 007 ": " 007 "}, [None]),
    ],
)
def test_parse_returns_null_for_invalid_input(spark, sql_type, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(spark, lambda text: parse(text, sql_type), expected) == expected


def test_null_markers_require_exact_match(spark):
    expected = {"": None, "NA": None, "NaN": None, "na": "na", " ": " "}
    assert evaluate(spark, without_null_markers, expected) == expected


def test_json_object_accepts_same_objects_as_json_loads(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    document = '{"a": 1, "b": {"c": [1, "]"]}, "d": null}'
    inputs = [document[:length] for length in range(len(document) + 1)]
    inputs += [
        f"[{document}]",
        f"{document} x",
        document * 2,
        f"{document},{document}",
        f"{document}]",
        f"\n {document}\r\n",
    ]
    inputs += ["{}", "{'a': 1}", '{"a": 1,}', "null", "7", '"text"']
    inputs += [
        f'{document},{{"{sentinel}":1}}] junk'
        for sentinel in ("end", "end of document")
    ]
    assert evaluate(spark, lambda text: json_object(text).isNotNull(), inputs) == {
        text: is_json_object(text) for text in inputs
    }


def test_json_object_returns_fields_as_strings(spark):
    (fields,) = evaluate(
        spark, json_object, ['{"n": 7, "q": "7", "none": null, "nested": {"n": 1}}']
    ).values()
    assert dict(fields) == {"n": "7", "q": "7", "none": None, "nested": '{"n":1}'}


def test_get_scalar_field_returns_null_for_objects_and_arrays(spark):
    scalar_by_json = {
        "{}": None,
        '{"a": [1]}': None,
        "[]": None,
        '[{"a": 1}, 2]': None,
        '"{}"': "{}",
        '"[1]"': "[1]",
        "7": "7",
    }
    expected = {
        f'{{"id": {value}}}': scalar for value, scalar in scalar_by_json.items()
    }
    assert (
        evaluate(
            spark,
            lambda text: get_scalar_field(text, json_object(text), "id"),
            expected,
        )
        == expected
    )


def test_parse_accepts_basic_format_and_reduced_precision_iso_timestamps(spark):
    inputs = [
        "20260701T120000Z",
        "20260701T090000.25-0300",
        "2026-07-01T12:00:00,5Z",
        "20260701T1230+01",
        "2026-07-01T12Z",
    ]
    assert evaluate(spark, lambda text: parse(text, "timestamp"), inputs) == {
        text: datetime.fromisoformat(text) for text in inputs
    }


def test_iso_text_and_utc_date_use_utc(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, 120000, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        None,
    ]
    expected_strings = [
        "2026-03-08T02:30:00.120000+00:00",
        "1969-12-31T23:59:59.999999+00:00",
        None,
    ]
    expected_dates = [date(2026, 3, 8), date(1969, 12, 31), None]
    assert (
        list(evaluate(spark, iso_text, timestamps, "timestamp").values())
        == expected_strings
    )
    assert (
        list(evaluate(spark, utc_date, timestamps, "timestamp").values())
        == expected_dates
    )


def test_rounds_half_away_from_zero_despite_float_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675 - 1e-12: 2.68,
        1.0049: 1.0,
        0.0: 0.0,
        None: None,
    }
    assert (
        evaluate(spark, lambda value: round_half_away(value, 2), expected, "double")
        == expected
    )


def test_percentage_is_null_for_zero_or_null_denominator(spark):
    expected = {4: 25.0, 0: None, None: None}
    assert (
        evaluate(
            spark,
            lambda denominator: percentage(F.lit(1), denominator),
            expected,
            "int",
        )
        == expected
    )


def test_wilson_interval_matches_reference_values(spark):
    samples_df = create_df(
        spark, "percent double, size double", [(50, 100), (0, 20), (100, 1)]
    )
    bounds = wilson_interval(F.col("percent"), F.col("size"), 1.96)
    assert_rows_equal(
        samples_df.select(*(F.round(bound, 2) for bound in bounds)),
        [(40.38, 59.62), (0, 16.11), (20.65, 100)],
    )


def test_is_one_of_matches_composite_keys(spark):
    df = create_df(
        spark,
        "year int, state string",
        [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (None, "a")],
    )
    assert_rows_equal(
        df.filter(is_one_of(["year", "state"], [(1, "a"), (2, "b")])),
        [(1, "a"), (2, "b")],
    )
    assert_rows_equal(df.filter(is_one_of(["year", "state"], [])), [])
