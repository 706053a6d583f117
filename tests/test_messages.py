"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.analysis.feed_health import profile_json_fields
from swipewatch.functions.json_values import with_document
from swipewatch.functions.numbers import money_sum, money_text, round_cents
from swipewatch.functions.times import format_iso_timestamp, parse_iso_timestamp
from swipewatch.messages.alarms import decode_alarms, encode_alarms, flatten_alarms
from swipewatch.messages.archive import (
    filter_invalid_transactions,
    filter_valid_transactions,
)
from swipewatch.messages.transactions import (
    select_accepted_transactions,
    check_messages,
    encode_transactions,
    select_rejected_messages,
)
from tests.support import (
    archived,
    at,
    create_df,
    make_message,
    collect_records,
    setting,
    make_stored_alarm,
    transaction,
    create_transactions_df,
)

VALID_JSON_FIELDS = '"card_id": "A", "location": {"lat": 1, "lon": 2.5}, "timestamp": "2025-03-01T00:00:00Z"'

REJECTION_REASON_CASES = {
    None: "no_payload",
    "": "bad_json",
    " ": "bad_json",
    "null": "bad_json",
    '""': "bad_json",
    "17": "bad_json",
    f"[{{{VALID_JSON_FIELDS}}}]": "bad_json",
    f"{{{VALID_JSON_FIELDS}": "bad_json",
    f"{{{VALID_JSON_FIELDS},}}": "bad_json",
    f"{{{VALID_JSON_FIELDS}}} x": "bad_json",
    f"{{{VALID_JSON_FIELDS}}}{{}}": "bad_json",
    f"{{{VALID_JSON_FIELDS}}},{{}}": "bad_json",
    f'{{{VALID_JSON_FIELDS}}},{{"_seal": 0}}]}}': "bad_json",
    f"{{{VALID_JSON_FIELDS}}}".replace('"', "'"): "bad_json",
    f'{{{VALID_JSON_FIELDS}, "other": [NaN]}}': "bad_json",
    f'{{{VALID_JSON_FIELDS}, "amount": Infinity}}': "bad_json",
    f'{{{VALID_JSON_FIELDS}, "amount": 01}}': "bad_json",
    f'{{{VALID_JSON_FIELDS}, "other": "a\tb"}}': "bad_json",
    "{}": "bad_card",
    f'{{{VALID_JSON_FIELDS}, "card_id": 100}}': "bad_card",
    f'{{{VALID_JSON_FIELDS}, "card_id": ["A"]}}': "bad_card",
    f'{{{VALID_JSON_FIELDS}, "card_id": null, "amount": null}}': "bad_card",
    f'{{{VALID_JSON_FIELDS}, "location": {{"lat": 1}}}}': "bad_location",
    f'{{{VALID_JSON_FIELDS}, "location": [1, 2]}}': "bad_location",
    f'{{{VALID_JSON_FIELDS}, "location": {{"lat": "1", "lon": 2}}}}': "bad_location",
    f'{{{VALID_JSON_FIELDS}, "amount": null}}': "bad_amount",
    f'{{{VALID_JSON_FIELDS}, "\\u0061mount": null}}': "bad_amount",
    f'{{{VALID_JSON_FIELDS}, "amount": "5"}}': "bad_amount",
    f'{{{VALID_JSON_FIELDS}, "amount": "NaN"}}': "bad_amount",
    f'{{{VALID_JSON_FIELDS}, "amount": true}}': "bad_amount",
    f'{{{VALID_JSON_FIELDS}, "amount": 1e999}}': "bad_amount",
    f'{{{VALID_JSON_FIELDS}, "limit": null}}': "bad_limit",
    f'{{{VALID_JSON_FIELDS}, "timestamp": 1743400000}}': "bad_timestamp",
    f" \n{{{VALID_JSON_FIELDS}}}\r\n": None,
    f'{{{VALID_JSON_FIELDS}, "card_id": "100"}}': None,
    f'{{{VALID_JSON_FIELDS}, "card_id": ""}}': None,
    f'{{{VALID_JSON_FIELDS}, "amount": "x", "amount": 5}}': None,
    f'{{{VALID_JSON_FIELDS}, "Amount": null, "fee": {{"amount": null, "amount": 1}}}}': None,
    f'{{{VALID_JSON_FIELDS}, "user_id": 5, "is_anomaly": "true", "anomaly_type": {{}}, "error": 1, "_seal": "x"}}': None,
}

TIMESTAMP_CASES = {
    "2025-03-30T08:15:02.250917+00:00": datetime(2025, 3, 30, 8, 15, 2, 250917, UTC),
    "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500000, UTC),
    "2025-01-01T00:00:00+05:30": datetime(2024, 12, 31, 18, 30, tzinfo=UTC),
    "2024-02-29T00:00:00-23:59": datetime(2024, 2, 29, 23, 59, tzinfo=UTC),
    "1500-01-01T00:00:00.000001Z": datetime(1500, 1, 1, 0, 0, 0, 1, UTC),
    "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
} | dict.fromkeys(
    [
        "2025",
        "",
        "2025-03-30T08:15:02",
        "2025-03-30 08:15:02Z",
        "2025-02-29T08:15:02Z",
        "2025-02-30T08:15:02.12345Z",
        "2025-03-30T24:00:00Z",
        "2025-03-30T08:15:60Z",
        "2025-03-30T08:15:02.1234567Z",
        "2025-03-30T08:15:02+0100",
        "2025-03-30T08:15:02Z\n",
    ]
)


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [make_message(index, payload) for index, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


def test_validation_assigns_first_matching_rejection_reason(spark):
    validated_df = check_messages(create_messages_df(spark, REJECTION_REASON_CASES))
    payloads = list(REJECTION_REASON_CASES)
    assert {
        payloads[row["tx_id"]]: row["reason"] for row in collect_records(validated_df)
    } == REJECTION_REASON_CASES
    assert all(
        row["payload"] == payloads[row["message_id"]]
        for row in collect_records(select_rejected_messages(validated_df))
    )


def test_missing_and_mistyped_optional_fields_use_defaults(spark):
    validated_df = check_messages(
        create_messages_df(spark, [list(REJECTION_REASON_CASES)[-1]])
    )
    expected = transaction(
        0, user_id=None, lat=1.0, lon=2.5, amount=0.0, card_limit=0.0
    )
    assert (
        collect_records(select_accepted_transactions(validated_df)),
        select_rejected_messages(validated_df).count(),
    ) == ([expected], 0)


def test_parsing_matches_stdlib_json_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    values = ['"a"', '"12"', '""', '"true"', '"{x"', '"\\u00e9\\n"']
    values += ["12", "-0.5", "1E3", "1e999", "2.0", "true", "null"]
    values += [
        "[]",
        "[1]",
        "{}",
        '{"n": 1.5}',
        '{"n": "1"}',
        '{"n": 1, "n": 2}',
        "123456789012345678901234567890",
    ]
    payloads = []
    for _ in range(4000):
        keys = rng.choices("sniboxS", k=rng.randrange(4))
        pairs = (
            f'"{key}"' + rng.choice([":", " : "]) + rng.choice(values) for key in keys
        )
        text = "{" + rng.choice([",", " ,\n"]).join(pairs) + rng.choice(["}", " }"])
        position = rng.randrange(len(text) + 1)
        corrupted = (
            text[:position]
            + rng.choice("{}[]\",:'x 0")
            + text[position + rng.randrange(2) :]
        )
        payloads.append(rng.choice([text, text, corrupted]))

    def to_finite_float(value):
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    def parse_with_stdlib(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        int_value = parsed.get("i")
        struct_value = parsed.get("o")
        return {
            "s": parsed.get("s") if type(parsed.get("s")) is str else None,
            "n": to_finite_float(parsed.get("n")),
            "i": (
                int_value if type(int_value) is int and abs(int_value) < 2**63 else None
            ),
            "b": parsed.get("b") if type(parsed.get("b")) is bool else None,
            "o": (
                {"n": to_finite_float(struct_value.get("n"))}
                if type(struct_value) is dict
                else None
            ),
        }

    schema = "s string, n double, i bigint, b boolean, o struct<n:double>"
    parsed_df = with_document(create_messages_df(spark, payloads), schema)
    for row in collect_records(parsed_df):
        assert row["document"] == parse_with_stdlib(row["payload"]), row["payload"]


def test_timestamp_parsing_and_formatting_ignore_session_time_zone(spark):
    input_df = create_df(
        spark, [{"text": text} for text in TIMESTAMP_CASES], "text string"
    )
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        rows = collect_records(
            input_df.withColumn("ts", parse_iso_timestamp(F.col("text"))).withColumn(
                "written", format_iso_timestamp("ts")
            )
        )
    assert {row["text"]: row["ts"] for row in rows} == TIMESTAMP_CASES
    assert all(row["written"] == (row["ts"] and row["ts"].isoformat()) for row in rows)


def test_money_is_rounded_summed_and_formatted(spark):
    amounts_df = create_df(
        spark,
        [{"x": x} for x in (2.675, 1.005, -3.0, 1234567.5, -0.001, 1e20, -1e20)],
        "x double",
    )
    rows = amounts_df.select(round_cents(F.col("x")), money_text(F.col("x"))).collect()
    assert [tuple(row) for row in rows[:5]] == [
        (2.68, "$2.68"),
        (1.01, "$1.01"),
        (-3.0, "$-3.00"),
        (1234567.5, "$1,234,567.50"),
        (0.0, "$0.00"),
    ]
    assert rows[5][0] == 1e20
    assert spark.range(1000).agg(money_sum(F.lit(0.1))).first()[0] == 100.0


def test_transaction_encoding_round_trips_losslessly(spark):
    rows = [
        transaction(
            1,
            0.000001,
            card_id=' "é\n💳',
            amount=0.1 + 0.2,
            lat=-1e-300,
            lon=180.000001,
            card_limit=1e22,
        ),
        transaction(
            2, 0, card_id="12", user_id=None, is_anomaly=True, anomaly_type="x" * 5000
        ),
    ]
    encoded_df = encode_transactions(create_transactions_df(spark, rows)).withColumn(
        "received_at", F.lit(at(0))
    )
    decoded_df = select_accepted_transactions(check_messages(encoded_df)).orderBy(
        "tx_id"
    )
    assert collect_records(decoded_df) == [row | {"received_at": at(0)} for row in rows]
    keys = [
        "card_id",
        "user_id",
        "location",
        "amount",
        "limit",
        "timestamp",
        "is_anomaly",
        "anomaly_type",
    ]
    assert all(list(json.loads(row.payload)) == keys for row in encoded_df.collect())


def test_alarm_messages_omit_null_and_non_finite_details(spark):
    partial_location = {"lat": 1.5, "lon": math.nan}
    null_location = {"lat": None, "lon": None}
    alarms = [
        make_stored_alarm(
            1,
            0.25,
            attempted_amount=0.1 + 0.2,
            amount=math.inf,
            note='"a"\n}',
            window_size=30,
        ),
        make_stored_alarm(2, None, None, None),
        make_stored_alarm(
            3, current_location=partial_location, previous_location=null_location
        ),
    ]
    encoded_df = encode_alarms(
        create_df(spark, alarms, schemas.STORED_ALARM_SCHEMA), "alarm_id"
    ).orderBy("message_id")
    first, second, third = (json.loads(row.payload) for row in encoded_df.collect())
    assert first["timestamp"] == "2025-03-01T00:00:00.250000+00:00"
    assert first["details"] == {
        "attempted_amount": 0.1 + 0.2,
        "note": '"a"\n}',
        "window_size": 30,
    }
    assert second == {
        "alarm_type": None,
        "card_id": None,
        "timestamp": None,
        "details": {},
    }
    assert third["details"] == {"current_location": {"lat": 1.5}}


@pytest.mark.parametrize(
    ("payload", "values"),
    [
        ("{}", {}),
        (
            '{"alarm_type": 5, "card_id": " a ", "timestamp": "soon", "details": "lost"}',
            {"card_id": " a "},
        ),
        (
            '{"details": {"amount": "5", "z_score": -4, "window_size": 3.5, "note": 1}}',
            {"z_score": -4.0},
        ),
        (
            '{"details": {"current_location": {"lat": 1, "lon": "x"}, "previous_location": 4}}',
            {"current_lat": 1.0},
        ),
    ],
)
def test_any_json_object_decodes_as_alarm(spark, payload, values):
    messages_df = create_messages_df(spark, [payload])
    (alarm,) = collect_records(
        flatten_alarms(decode_alarms(messages_df)).drop(*messages_df.columns)
    )
    assert {name: value for name, value in alarm.items() if value is not None} == {
        "is_readable": True,
        **values,
    }


def test_json_fields_are_profiled_two_levels_deep(spark):
    payloads = [
        '{"a": {"b": 1, "c": {"d": 1}}, "a.b": 2.5, "e": 1, "e": null, "f": [{"g": 1}]}',
        '{"e": true}',
        "[1]",
    ]
    profile_df = profile_json_fields(
        create_messages_df(spark, payloads).withColumn("topic", F.lit("t"))
    )
    assert sorted(tuple(row)[1:] for row in profile_df.collect()) == [
        ("a", "object", 1, 0),
        ("a.b", "number", 1, 0),
        ("a.c", "object", 1, 0),
        ("e", "boolean", 1, 1),
        ("e", "null", 1, 0),
        ("f", "array", 1, 0),
    ]


def test_every_archived_row_is_valid_or_has_rejection_reason(spark):
    invalid_cases = {
        "bad_card": {"card_id": None, "ts": None},
        "bad_location": {"lon": -math.inf},
        "bad_amount": {"amount": math.nan},
        "bad_limit": {"card_limit": None},
        "bad_timestamp": {"ts": None},
    }
    rows = [
        transaction(index, **overrides)
        for index, overrides in enumerate([*invalid_cases.values(), {"amount": -1e308}])
    ]
    archive_df = create_df(
        spark, map(archived, rows), schemas.ARCHIVED_TRANSACTION_SCHEMA
    )
    assert [
        row.reason
        for row in filter_invalid_transactions(archive_df).orderBy("tx_id").collect()
    ] == list(invalid_cases)
    assert collect_records(filter_valid_transactions(archive_df)) == rows[-1:]
