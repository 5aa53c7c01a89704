"""Test column expressions on handwritten values. The malformed inputs are synthetic."""

import hashlib
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws

from leadmart.functions import holdout, numbers, times, traffic
from leadmart.operators.sizing import create_local_df
from tests.support import at, collect_dicts, settings


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_local_df(spark, zip(inputs), f"given {data_type}")
    results = collect_dicts(df.select("given", column_fn("given").alias("result")))
    return {row["given"]: row["result"] for row in results}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_integers(spark, ansi):
    valid = {
        "3": 3,
        " 7 ": 7,
        "007": 7,
        "+3": 3,
        "-0": 0,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "2.0",
        "1,204",
        "1e3",
        "\t4",
        "4\n",
        "٣",
        "- 1",
        "9223372036854775808",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, numbers.whole_number, [*valid, *invalid]
        ) == valid | dict.fromkeys(invalid)


def test_parses_doubles(spark):
    valid = {"3": 3.0, " -4.50 ": -4.5, "1e3": 1000.0, "+2.5E-1": 0.25}
    invalid = [None, "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "$5", "1,5"]
    assert evaluate(
        spark, numbers.decimal_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parses_iso_timestamps(spark):
    valid = {
        "2024-02-29": at("2024-02-29"),
        "2024-09-29 02:50:00": at("2024-09-29T02:50:00"),
        "2024-03-01T10:00:00.5Z": at("2024-03-01T10:00:00.5"),
        "2024-03-01T00:00:00.123456+05:30": at("2024-02-29T18:30:00.123456"),
        "2024-03-01T23:00:00-08:00": at("2024-03-02T07:00:00"),
    }
    invalid = [
        None,
        "",
        "now",
        "2023-02-29",
        "2024-3-1",
        "2024-03-01T10:00",
        "2024-03-01Z",
    ]
    invalid += [
        "2024-03-01T24:00:00",
        "2024-03-01T10:00:60",
        "2024-03-01T10:00:00.1234567",
    ]
    invalid += [
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01T10:00:00+0530",
        "1709251200000",
    ]
    assert evaluate(spark, times.iso_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parses_epoch_or_iso_timestamps(spark):
    valid = {
        "0": at("1970-01-01"),
        "1709251200123": at("2024-03-01T00:00:00.123"),
        "2024-03-01": at("2024-03-01"),
    }
    invalid = [None, "-5", "1.5", " 12", "1" * 15]
    assert evaluate(
        spark, times.epoch_or_iso_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_date_parts_use_utc(spark):
    timestamps = [
        at("1969-12-31T23:59:59.999999"),
        at("2024-09-28T14:00:00"),
        at("2025-04-01"),
    ]

    def format_date_parts(column):
        day = times.utc_date(column)
        weekday = times.weekday_name(F.weekday(day))
        return concat_ws(
            "|",
            day,
            times.utc_hour(column),
            weekday,
            times.format_iso_timestamp(column),
        )

    assert evaluate(spark, format_date_parts, timestamps, "timestamp") == {
        ts: f"{ts:%F}|{ts.hour}|{ts:%A|%FT%T.%fZ}" for ts in timestamps
    }


def test_elapsed_and_calendar_days_differ(spark):
    start = at("2024-02-29T23:00:00")
    days_by_hour_offset = {
        26: [1, 2],
        0: [0, 0],
        1: [0, 1],
        -23: [0, 0],
        -26: [-1, -1],
        48: [2, 2],
    }
    expected = {
        start + timedelta(hours=hours): days
        for hours, days in days_by_hour_offset.items()
    }

    def compute_day_diffs(end_col):
        start_col = times.timestamp_literal(start)
        return array(
            times.elapsed_days(start_col, end_col),
            times.calendar_days(start_col, end_col),
        )

    assert evaluate(spark, compute_day_diffs, expected, "timestamp") == expected


def test_age_reference_date_defaults_to_today(spark):
    created = at("2025-04-02T23:59:59")

    def compute_ages(column):
        return array(
            times.age_in_days(column, date(2025, 4, 1)), times.age_in_days(column)
        )

    age_before = (times.utc_now().date() - created.date()).days
    as_of_age, current_age = evaluate(spark, compute_ages, [created], "timestamp")[
        created
    ]
    assert as_of_age == -1
    assert age_before <= current_age <= (times.utc_now().date() - created.date()).days


def test_traffic_channel_uses_highest_priority_match(spark):
    expected = {
        "fb Google": ["Google", "2"],
        "fb facebook": ["Facebook", "1"],
        "surfboard": ["Facebook", "1"],
        "TIK TOK": ["Tik Tok", "1"],
        "instagram snapchat quora bing YouTube": ["YouTube", "5"],
        "Referral ": ["Referral ", "0"],
        "": ["", "0"],
        None: [None, "0"],
    }

    def classify(text):
        return array(
            traffic.traffic_channel(text), traffic.channels_matched(text).cast("string")
        )

    assert evaluate(spark, classify, expected) == expected


def test_holdout_split_depends_only_on_key(spark):
    def get_expected_split(key):
        bucket = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100
        return "test" if bucket < 20 else "train"

    keys = range(-50, 500)
    assert evaluate(spark, holdout.split_name, keys, "bigint") == {
        key: get_expected_split(key) for key in keys
    }
