from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from quipuline.functions import money, payloads, text, times
from quipuline.settings import session_settings


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_format_size_changes_unit_when_rounded_value_reaches_10240(spark):
    expected = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
        20 * 2**30: "20 GB",
        20480 * 2**40: "20480 TB",
    }
    formatted_sizes = (text.format_size(lit(size).cast("bigint")) for size in expected)
    assert evaluate(spark, *formatted_sizes) == tuple(expected.values())


def test_cents_round_trip_is_exact_at_max_precision(spark):
    amounts = tuple(map(Decimal, ["9999999999999999.99", "-0.01", "0"]))
    assert (
        evaluate(spark, *(money.from_cents(money.to_cents(lit(a))) for a in amounts))
        == amounts
    )


def test_case_when_returns_first_true_case(spark):
    cases = [
        (lit(None).cast("boolean"), "unknown"),
        (lit(True), "first"),
        (lit(True), "second"),
    ]
    actual = evaluate(
        spark,
        text.case_when(cases),
        text.case_when(cases[:1], "default"),
        text.case_when([]),
    )
    assert actual == ("first", "default", None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        new_york_dst_gap_ts = times.timestamp_ntz_literal(
            datetime(2025, 3, 9, 2, 30, 7, 123456)
        )
        actual = evaluate(
            spark,
            times.epoch_micros(new_york_dst_gap_ts),
            times.floor_timestamp(new_york_dst_gap_ts, timedelta(minutes=1)),
            times.format_timestamp(new_york_dst_gap_ts, seconds=True),
            times.floor_timestamp(
                times.timestamp_ntz_literal(datetime(1969, 12, 31, 23, 59, 30)),
                timedelta(minutes=1),
            ),
        )
    assert actual == (
        1741487407123456,
        datetime(2025, 3, 9, 2, 30),
        "20250309-023007",
        datetime(1969, 12, 31, 23, 59),
    )


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # Synthetic corrupt payloads.
    invalid = [
        "",
        "null",
        "[]",
        "{",
        '{"a": 1} x',
        '{"a": 1}, {"b": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid += ['{"a": 1},"end of payload"', '{"a": 1},{"end of payload": ""}]']
    invalid += ['{"x": NaN}', '{"x": [1,]}', '[{"a": 1}]']
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "x": 1, "x": {"y": 1, "y": 2}}',
        '{"a": 1, "a": 2}',
    ]
    is_parsed = evaluate(
        spark,
        *(
            payloads.parse_json_object(lit(raw), ["a"]).isNotNull()
            for raw in invalid + valid
        )
    )
    assert is_parsed == (False,) * len(invalid) + (True,) * len(valid)


def test_get_field_requires_matching_json_type(spark):
    raw_json = '{"n": 1.005, "s": "1.5", "b": true, "z": null, "d": "2025-02-30"}'
    payload = payloads.parse_json_object(
        lit(raw_json), ["n", "s", "b", "z", "d", "absent"]
    )
    field_specs = [
        ("n", "decimal(15,2)"),
        ("s", "decimal(15,2)"),
        ("b", "decimal(15,2)"),
        ("n", "string"),
        ("d", "date"),
    ]
    assert evaluate(
        spark, *(payloads.get_field(payload, *spec) for spec in field_specs)
    ) == (Decimal("1.01"), *[None] * 4)
    presence_checks = [
        payloads.has_field(payload, "z"),
        payloads.has_value(payload, "z"),
        payloads.has_field(payload, "N"),
    ]
    assert evaluate(spark, *presence_checks) == (True, False, False)
