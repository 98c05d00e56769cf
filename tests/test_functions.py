"""Tests comparing column expressions with Python's own parsers. All malformed CSV and JSON is synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, parse_json, transform, when
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType

from daymill.functions import csv_text, days, json_values, text
from daymill.functions.literals import create_literal_df
from tests.helpers import march, utc


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_day_and_hour_are_extracted_in_utc(spark):
    timestamps = [
        utc("2018-03-01 00:00:00"),
        utc("2018-03-01 23:59:59.999999"),
        utc("1969-12-31 23:59:59.5"),
        None,
    ]
    assert evaluate(spark, days.utc_day, timestamps, "timestamp") == [
        march(1),
        march(1),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate(spark, days.utc_hour, timestamps, "timestamp") == [0, 23, 23, None]


def test_parse_day_key_accepts_only_valid_dates(spark):
    keys = [
        "20180301",
        "20180230",
        "2018-03-01",
        "201803011",
        "20180301\n",
        "00000101",
        None,
    ]
    assert evaluate(spark, days.parse_day_key, keys) == [march(1)] + [None] * 6
    assert (
        evaluate(spark, days.day_key, [march(1)], "date")
        == [days.day_stamp(march(1))]
        == ["20180301"]
    )


@pytest.mark.parametrize(
    "chosen", [[], [None], [march(1), march(2)], [march(1), march(3), None]]
)
def test_date_in_days_is_null_safe(spark, chosen):
    values = [march(1), march(2), march(3), None]
    actual = evaluate(
        spark, lambda _: days.date_in_days("value", chosen), values, "date"
    )
    assert actual == [value in chosen for value in values]


@pytest.mark.parametrize(
    "rows", [[], [(march(1), -(2**63), 'a "b"\n'), (None, None, None)]]
)
def test_create_literal_df_preserves_values(spark, rows):
    assert (
        create_literal_df(spark, rows, "day date, number long, text string").collect()
        == rows
    )


def test_csv_splitting_matches_python_csv_module(spark):
    rng = random.Random(1)
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", "🚲"]
    tables = [
        [
            ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        for _ in range(300)
    ]

    def to_csv(table: list[list[str]]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(table)
        return buffer.getvalue()

    def parse_csv(body):
        return when(
            csv_text.is_well_quoted(body),
            transform(csv_text.split_records(body), csv_text.split_fields),
        )

    assert evaluate(spark, parse_csv, [to_csv(table) for table in tables]) == tables


def test_malformed_quoting_is_detected_in_short_and_long_text(spark):
    bodies = ['"open', 'a,"b"c', 'a"b', '"a""', '"' + 'a""' * 200_000]
    assert evaluate(spark, csv_text.is_well_quoted, bodies) == [False] * 5


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            LongType(),
            {
                "+007": 7,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                "1\n": None,
            },
        ),
        (
            DoubleType(),
            {
                ".5": 0.5,
                "5.": 5.0,
                "1E-2": 0.01,
                "NaN": None,
                "1d": None,
                "1" * 200_000 + "x": None,
            },
        ),
        (BooleanType(), {"TRUE": True, "false": False, "yes": None}),
        (DateType(), {"2018-03-01": march(1), "2018-02-30": None, "2018-3-1": None}),
        (StringType(), {" a ": " a ", "NULL": "NULL", "": None}),
    ],
    ids=["long", "double", "boolean", "date", "string"],
)
def test_parse_field_requires_strict_format(spark, data_type, expected):
    parsed = evaluate(
        spark, lambda field: csv_text.parse_field(field, data_type), list(expected)
    )
    assert parsed == list(expected.values())


def test_parse_json_strict_requires_exactly_one_value(spark):
    json_types = {
        " {} ": "object",
        "[1]": "array",
        '"a"': "string",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    malformed = ["", "{} {}", "{},{}", "{}]", '{"a": 1', "{'a': 1}", "NaN", None]
    actual = evaluate(
        spark,
        lambda body: json_values.get_json_type(json_values.parse_json_strict(body)),
        [*json_types, *malformed],
    )
    assert actual == [*json_types.values()] + [None] * len(malformed)


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (StringType(), ["7", None, None, None]),
        (LongType(), [None, 7, None, None]),
        (DoubleType(), [None, 7.0, 7.5, None]),
        (BooleanType(), [None, None, None, True]),
    ],
)
def test_cast_json_value_returns_null_on_type_mismatch(spark, data_type, expected):
    values = ['"7"', "7", "7.5", "true"]
    assert (
        evaluate(
            spark,
            lambda body: json_values.cast_json_value(parse_json(body), data_type),
            values,
        )
        == expected
    )


def test_tokens_are_split_on_non_alphanumeric_characters(spark):
    actual = evaluate(spark, text.tokens, ["O'Neil-ÉLAN 3.5 a_b 霧🚲", "?!", None])
    assert actual == [["o", "neil", "élan", "3", "5", "a", "b", "霧"], [], None]


def test_normal_phrase_normalizes_case_and_whitespace(spark):
    assert evaluate(spark, text.normal_phrase, [" Bay\t\r\n ROAD ", "\n", None]) == [
        "bay road",
        None,
        None,
    ]
