"""Decoding rules for raw messages, and the encode/decode round trip."""

import datetime as dt

import pytest

from loglens.schema import LOG_SCHEMA, MESSAGE_SCHEMA
from loglens.sources.messages import (
    decode_messages,
    encode_log_messages,
    parse_log_messages,
    rejected_log_messages,
)

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)

# Made-up payloads for the test, many deliberately broken:
# (payload, expected reason or None for accepted).
CASES = [
    ('{"type":"event","event_time":1709287200,"user_id":"u1"}', None),
    ('{"event_time":1709287200}', None),
    ('{"event_time":1709287200,"user_id":"u1","x":1}', None),
    ('{"event_time":1709287200,"user_id":42}', None),
    ('{\n  "event_time": 1709287200,\n  "user_id": "u1"\n}', None),
    ('{"event_time":0}', None),
    ('{"event_time":253402300799}', None),
    ('{"type":', "malformed_json"),
    ('[{"event_time":1709287200}]', "malformed_json"),
    ("null", "malformed_json"),
    ("", "malformed_json"),
    ("   ", "malformed_json"),
    ("42", "malformed_json"),
    ('"text"', "malformed_json"),
    ("<html><body>502 Bad Gateway</body></html>", "malformed_json"),
    ("{'event_time':1709287200}", "malformed_json"),
    ('{"event_time":1709287200} trailing', "malformed_json"),
    ('{"event_time":1709287200}}', "malformed_json"),
    ('{"event_time":1709287200} garbage }', "malformed_json"),
    ('{"event_time":1709287200}] [{"event_time":5}', "malformed_json"),
    ('{"event_time":1709287200},0] [{"event_time":5}', "malformed_json"),
    ('{"event_time":1709287200}{"event_time":1709287201}', "malformed_json"),
    ('{"event_time":1709287200,"device":{"os":"x"}}', None),
    ('{"event_time":1709287200,}', "malformed_json"),
    ('{"event_time":"1709287200"}', "bad_field_type"),
    ('{"event_time":1709287200.5}', "bad_field_type"),
    ('{"event_time":1709287200.0}', "bad_field_type"),
    ('{"event_time":1.7e9}', "bad_field_type"),
    ('{"event_time":true}', "bad_field_type"),
    ('{"event_time":{"s":1}}', "bad_field_type"),
    ('{"event_time":"99999999999999999999"}', "bad_field_type"),
    ("{}", "missing_event_time"),
    ('{"event_time":null,"user_id":"u1"}', "missing_event_time"),
    ('{"event_time":1709287200000}', "event_time_out_of_range"),
    ('{"event_time":9000000000000000000}', "event_time_out_of_range"),
    ('{"event_time":99999999999999999999}', "event_time_out_of_range"),
    ('{"event_time":-681}', "event_time_out_of_range"),
    ('{"event_time":253402300800}', "event_time_out_of_range"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(str(i), T0, p) for i, (p, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_each_payload_gets_the_expected_reason(messages):
    got = {r.message_id: r.reason for r in decode_messages(messages).collect()}
    want = {str(i): reason for i, (_, reason) in enumerate(CASES)}
    assert got == want


def test_loaded_plus_rejected_is_the_input(messages):
    loaded = parse_log_messages(messages).count()
    rejected = rejected_log_messages(messages).count()
    assert loaded + rejected == len(CASES)
    assert rejected == sum(1 for _, r in CASES if r)


def test_field_values(messages):
    rows = {r.message_id: r for r in parse_log_messages(messages).collect()}
    first = rows["0"]
    assert (first.type, first.user_id, first.session_id) == ("event", "u1", None)
    assert first.event_time == T0
    assert rows["3"].user_id == "42"
    assert rows["4"].user_id == "u1"
    assert rows["5"].event_time == dt.datetime(1970, 1, 1)
    assert rows["6"].event_time == dt.datetime(9999, 12, 31, 23, 59, 59)


def test_escapes_and_unicode_are_decoded(spark):
    payload = '{"event_time":1709287200,"city":"\\u0130stanbul","page":"a \\"b\\" \\\\ c","region":"İç Anadolu"}'
    df = spark.createDataFrame([("1", T0, payload)], MESSAGE_SCHEMA)
    row = parse_log_messages(df).collect()[0]
    assert (row.city, row.page, row.region) == ("İstanbul", 'a "b" \\ c', "İç Anadolu")


def test_encode_then_decode_is_the_identity(spark):
    # Made-up records for the test, with nulls, quotes, control characters and non-ASCII text.
    records = [
        ("event", "s1", "sign_up", T0, "main", "TR", "Marmara", "İstanbul", "u1"),
        ("session_start", None, None, T0, None, None, None, None, None),
        ("event", 'q"uote', "back\\slash", dt.datetime(2099, 12, 31, 23, 59, 59), "tab\there", "new\nline", "é", "日本", " u2 "),
    ]
    logs = spark.createDataFrame(records, LOG_SCHEMA)
    payloads = encode_log_messages(logs)
    first = payloads.collect()[0][0]
    assert first == (
        '{"type":"event","session_id":"s1","event_name":"sign_up","event_time":1709287200,'
        '"page":"main","country":"TR","region":"Marmara","city":"İstanbul","user_id":"u1"}'
    )
    assert '"session_id":null' in payloads.collect()[1][0]
    messages = payloads.selectExpr("'m' AS message_id", "CAST(NULL AS TIMESTAMP) AS publish_time", "payload")
    decoded = parse_log_messages(messages).drop("message_id", "publish_time")
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, logs.collect()), key=repr)


def test_encode_rounds_time_down_and_keeps_null_time(spark):
    logs = spark.createDataFrame(
        [
            ("event", "s", "e", dt.datetime(2024, 3, 1, 10, 0, 0, 900000), "p", "c", "r", "t", "u"),
            ("event", "s", "e", None, "p", "c", "r", "t", "u"),
        ],
        LOG_SCHEMA,
    )
    docs = [r[0] for r in encode_log_messages(logs).collect()]
    assert '"event_time":1709287200,' in docs[0]
    assert '"event_time":null,' in docs[1]
    messages = encode_log_messages(logs).selectExpr("'m' AS message_id", "CAST(NULL AS TIMESTAMP) AS publish_time", "payload")
    reasons = [r.reason for r in rejected_log_messages(messages).collect()]
    assert reasons == ["missing_event_time"]


@pytest.mark.parametrize("number", ["4.20", "1e3", "-1.50E+02", "42", "0.10", "-0", "0", "-0.0", "1E400", "-1e999"])
def test_numbers_in_text_fields_keep_their_json_text(spark, number):
    # Made-up payload with a quoted look-alike and an escaped quote beside the number.
    payload = '{"event_time":1709287200,"page":"a \\"7.10\\" b","user_id":%s,"city":"5.50"}' % number
    row = parse_log_messages(spark.createDataFrame([("1", T0, payload)], MESSAGE_SCHEMA)).first()
    assert (row["user_id"], row["page"], row["city"]) == (number, 'a "7.10" b', "5.50")
