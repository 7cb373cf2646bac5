"""Tests for the value parsing, payload, timestamp and money helpers. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, transform

from orderlake.functions import times
from orderlake.functions.csv_fields import field_value, split_fields
from orderlake.functions.logic import first_matching_label
from orderlake.functions.money import money_sum, money_sum_or_zero
from orderlake.functions.payloads import (
    payload_field_names,
    parse_payload,
    serialize_payload,
)
from orderlake.functions.values import read_number, read_time, read_whole_number
from tests.support.frames import evaluate, create_df, collect_sorted_rows

TIMESTAMP_CASES = {
    "2025-06-01": datetime(2025, 6, 1),
    "2025-06-01 10:56:33": datetime(2025, 6, 1, 10, 56, 33),
    "  2025-06-01T10:56:33.25 ": datetime(2025, 6, 1, 10, 56, 33, 250_000),
    "2024-02-29 23:59:59.123456789": datetime(2024, 2, 29, 23, 59, 59, 123_456),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    **dict.fromkeys(
        [
            None,
            "",
            "NaN",
            '"NaN"',
            "2025",
            "10:56",
            "2025-02-30",
            "2025-13-45",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-06-01 24:00:00",
            "2025-06-01 10:56",
            "01/06/2025",
            "2025-06-01\n",
            "now",
            "epoch",
        ]
    ),
}
NUMBER_CASES = {
    **{
        "58.9": 58.9,
        " -1.5e2 ": -150.0,
        "+.5": 0.5,
        "20.": 20.0,
        "0": 0.0,
        "1e308": 1e308,
    },
    **dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "Infinity",
            "-inf",
            "1e999",
            "12,50",
            "$9.90",
            "1d",
            "0x10",
            "1 2",
            ".",
            "1\n",
        ]
    ),
}
INTEGER_CASES = {
    **{
        "01": 1,
        " +3 ": 3,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        "0" * 20 + "7": 7,
    },
    **dict.fromkeys([None, "", "1.0", "1e2", "2147483648", "-", "x", "\t1"]),
}
PAYLOAD_CASES = {
    '{"id": "a", "other": {"id": "b"}}': ("a",),
    ' {\n"id" : ""} ': ("",),
    '{"id": "NaN"}': ("NaN",),
    '{"id": "\\"NaN\\""}': ('"NaN"',),
    '{"id": "1.50", "note": "x\\": 2"}': ("1.50",),
    **{
        f'{{"id": {number}}}': (number,)
        for number in ("7", "1.50", "1e3", "-0", "1" * 30, "1e400", "-2e400")
    },
    '{"id": "Infinity", "note": "a \\" -INF"}': ("Infinity",),
    **dict.fromkeys(
        f'{{"id": {token}}}'
        for token in ("Infinity", "-Infinity", "+Infinity", "+INF", "-INF")
    ),
    '{"id": "a", "other": [Infinity]}': None,
    **dict.fromkeys(
        ["{}", '{"id": null}', '{"id": NaN}', '{"ID": "a"}', '{"_unparsed": "a"}'],
        (None,),
    ),
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "[]",
            '[{"id": "a"}]',
            "null",
            "7",
            "text",
            '{"id": "a"',
            '{"id": "a", "b": [1',
        ]
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "reader, cases",
    [
        (read_time, TIMESTAMP_CASES),
        (read_number, NUMBER_CASES),
        (read_whole_number, INTEGER_CASES),
    ],
)
def test_parsers_return_null_for_invalid_values(spark, reader, cases, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert dict(zip(cases, evaluate(session, reader, cases))) == cases


def test_parse_payload_preserves_raw_field_values(spark):
    records = evaluate(
        spark, lambda payload: parse_payload(payload, ["id"]), PAYLOAD_CASES
    )
    assert {
        text: record and (record.id,) for text, record in zip(PAYLOAD_CASES, records)
    } == PAYLOAD_CASES


def test_field_names_are_extracted_only_from_valid_json_objects(spark):
    field_names = dict(
        zip(PAYLOAD_CASES, evaluate(spark, payload_field_names, PAYLOAD_CASES))
    )
    assert [text for text in field_names if field_names[text] is None] == [
        text for text in PAYLOAD_CASES if PAYLOAD_CASES[text] is None
    ]
    assert field_names['{"id": "a", "other": {"id": "b"}}'] == ["id", "other"]
    assert field_names['{"id": NaN}'] == field_names['{"id": null}'] == ["id"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.sampled_from(["NaN", '"NaN"', "0", "1.50", 'a": 1']),
        min_size=20,
    )
)
def test_payload_serialization_round_trips(spark, texts):
    def round_trip(column):
        return parse_payload(
            serialize_payload(column.alias("id")).cast("string"), ["id"]
        )

    assert [record.id for record in evaluate(spark, round_trip, texts)] == texts


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text(' ,"\\a0\U0001f600'), min_size=2), min_size=10),
    st.booleans(),
)
def test_csv_fields_round_trip_through_csv_writer(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    fields = evaluate(
        spark,
        lambda line: transform(split_fields(line), field_value),
        buffer.getvalue().splitlines(),
    )
    assert fields == [[value or None for value in record] for record in records]


def test_split_fields_returns_null_for_unclosed_quote_at_any_length(spark):
    long_field = '"' + 'x""' * 200_000
    field_counts = evaluate(
        spark,
        lambda line: array_size(split_fields(line)),
        ['a,"b', long_field, f'{long_field}",b'],
    )
    assert field_counts == [None, None, 2]


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    cents = random.Random(1).choices(range(1, 100_000), k=5_000)
    amounts_df = create_df(
        spark, "amount double", [(amount / 100,) for amount in cents]
    )
    totals = {
        amounts_df.repartition(num_partitions).agg(money_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {float(Decimal(sum(cents)) / 100)}


def test_money_sum_preserves_very_small_and_large_amounts(spark):
    amounts_df = create_df(
        spark,
        "kind string, amount double",
        [("tiny", 1e-9), ("huge", 1e300), ("none", None)] * 2,
    )
    totals_df = amounts_df.groupBy("kind").agg(
        money_sum("amount"), money_sum_or_zero("amount")
    )
    assert collect_sorted_rows(totals_df) == [
        ("huge", 2e300, 2e300),
        ("none", None, 0.0),
        ("tiny", 2e-9, 2e-9),
    ]


def test_time_helpers_ignore_dst_transitions(spark):
    before_dst = times.timestamp_ntz_literal(datetime(2025, 3, 8, 2, 30))
    in_dst_gap = times.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30))
    result_df = spark.range(1).select(
        times.hours_between(before_dst, in_dst_gap),
        times.hour_of(in_dst_gap),
        times.month_of(in_dst_gap),
    )
    assert collect_sorted_rows(result_df) == [
        (24.0, datetime(2025, 3, 9, 2), date(2025, 3, 1))
    ]


def test_utc_now_ignores_session_time_zone(spark):
    iso_timestamp = spark.range(1).select(times.iso_utc(times.utc_now())).first()[0]
    assert abs(
        datetime.fromisoformat(iso_timestamp) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_first_matching_condition_determines_label(spark):
    def classify(value):
        return first_matching_label(
            {"big": value > 9, "positive": value > 0}, otherwise="other"
        )

    assert evaluate(spark, classify, [10, 1, 0, None], "int") == [
        "big",
        "positive",
        "other",
        "other",
    ]
