"""Test message decoding. The corrupted bodies are synthetic."""

import pytest

from celltally.operators.decode import decode_records_of_type, decode_records
from celltally.reports.quality.schema_drift import profile_json_fields
from tests.builders import naive_utc, body, make_dataframe, message, record
from tests.compare import assert_rows_equal, rows_of

NULL_ROW = (None,) * 12


def decode_rows(spark, bodies, fields=None):
    messages = make_dataframe(spark, "cdr_feed", map(message, bodies))
    return [
        row[1:]
        for row in sorted(
            rows_of(decode_records(messages, fields, keep=["sequencenumber"]))
        )
    ]


def test_reads_all_fields_in_any_order_and_ignores_unknown_keys(spark):
    fields = {
        "cost": 1,
        "uri": 'a"\\\né',
        "port": 443,
        "radio": {"bytes": 9},
        "protocol": 6,
        "bytes": 5,
        "duration": 0,
    }
    payload = {**fields, **record("00:00:01", "data", imei="35", toNumber="B")}
    assert decode_rows(spark, [payload]) == [
        (
            "T1",
            naive_utc("00:00:01"),
            "35",
            "A",
            "B",
            "data",
            0,
            5,
            6,
            443,
            'a"\\\né',
            1.0,
        )
    ]


def test_malformed_body_decodes_to_single_null_row(spark):
    full_body = body(record("00:00:01", duration="7", radio={"bands": [3]}))
    truncated_bodies = [full_body[:length] for length in range(len(full_body))]
    bodies = [
        None,
        b"oops",
        b"\xff\xfe",
        b'{"uri":"\xff","port":1}',
        b"[" + full_body + b"]",
        b"5",
        *truncated_bodies,
    ]
    assert decode_rows(spark, bodies) == [NULL_ROW] * len(bodies)


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            "bytes",
            [("7", None), (1.5, None), (3_000_000_000, None), (True, None), (-1, -1)],
        ),
        ("cost", [("0.1", None), ("NaN", None), ([1], None), (2, 2.0)]),
        (
            "toNumber",
            [
                (111, "111"),
                (True, None),
                ("true", "true"),
                ({"a": 1}, None),
                ([1], None),
                ("[1]", "[1]"),
            ],
        ),
        (
            "eventDate",
            [
                ("2019-02-01T13:00:02+13:00", naive_utc("00:00:02")),
                ("2019-02-01T13:00:02+1300", naive_utc("00:00:02")),
                ("2019-02-01T00:00:02.1234569Z", naive_utc("00:00:02.123456")),
                ("2019-02-01T00:05Z", naive_utc("00:05:00")),
                ("2019-02-01 00:00:02", naive_utc("00:00:02")),
                (1548979202, naive_utc("00:00:02")),
                *(
                    (f"{text}\n", None)
                    for text in (
                        "2019-02-01T00:00:02Z",
                        "2019-02-01 00:00:02",
                        "2019-02-01T00:05Z",
                    )
                ),
                *(
                    (text, None)
                    for text in (
                        "not set",
                        "",
                        "2019",
                        "12:00:00",
                        "1548979202",
                        "2019-02-30T00:00:00Z",
                    )
                ),
            ],
        ),
    ],
)
def test_each_field_is_parsed_or_nulled_independently(spark, field, readings):
    bodies = [{field: raw_value, "port": 80} for raw_value, _ in readings]
    assert decode_rows(spark, bodies, [field, "port"]) == [
        (expected, 80) for _, expected in readings
    ]


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = ["12345678.0", "1.50", "1e3", "-0", "0", "-2.5E-10", "1e999", "9" * 40]
    ignored_fields = (
        '"radio": {"imei": 7.70}, "note": "\\"imei\\": 8.80 ' + "\\n" * 30_000 + '"'
    )
    bodies = [
        f'{{{ignored_fields}, "imei" : {value}, "port": 80}}'.encode()
        for value in (*numbers, '"1.50"')
    ]
    assert decode_rows(spark, bodies, ["imei", "port"]) == [
        (text, 80) for text in (*numbers, "1.50")
    ]


def test_keys_are_case_sensitive(spark):
    assert decode_rows(
        spark, [{"TowerID": "T1", "towerid": "T2", "port": 1}], ["towerid", "port"]
    ) == [(None, 1)]


def test_billing_type_prefilter_keeps_all_matching_records(spark):
    bodies = [
        b'{"billingType": "call", "port": 1}',
        b'{"billingType": "\\u0063all", "port": 2}',
        b'{"billingType": "sms", "uri": "call", "port": 3}',
        b'{"billingType": "call ", "port": 4}',
        None,
    ]
    calls = decode_records_of_type(
        make_dataframe(spark, "cdr_feed", map(message, bodies)), "call", ["port"]
    )
    assert_rows_equal(calls, [(1, "call"), (2, "call")])


def test_drift_report_infers_types_from_json_syntax(spark):
    mixed_types_body = (
        b'{"a":1.0,"b":1e2,"c":'
        + b"9" * 60
        + b',"d":"7","d":"8","e":"\\"t","f":{"g":1},"uri":null,"":[]}'
    )
    escaped_body = b'{"long":"' + b"\\n" * 50_000 + b'"}'
    report = profile_json_fields(
        make_dataframe(
            spark,
            "cdr_feed",
            [message(mixed_types_body), message(escaped_body), message(b"[1]")],
        )
    )
    json_types = {
        "a": "decimal",
        "b": "decimal",
        "c": "integer",
        "d": "string",
        "e": "string",
        "f": "object",
    }
    json_types |= {"uri": "null", "": "array", "long": "string"}
    expected = [
        (key, json_type, key == "uri", 1) for key, json_type in json_types.items()
    ]
    assert_rows_equal(
        report.select("json_key", "json_type", "in_schema", "messages"), expected
    )
