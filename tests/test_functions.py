"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartwake.functions.text import counts_to_json, split_list, format_percent
from cartwake.functions.utc import (
    HOUR,
    format_time_of_day,
    floor_time,
    parse_timestamp,
    utc_day,
    week_start,
)
from tests.support import rows


def evaluate(spark, *columns):
    return rows(spark.range(1).select(*columns))[0]


@pytest.mark.parametrize(
    ("moment", "day", "monday", "hour", "label"),
    [
        (
            "2019-03-24 23:59:59.999",
            date(2019, 3, 24),
            date(2019, 3, 18),
            "2019-03-24 23",
            "23:59",
        ),
        (
            "2019-03-25 00:00",
            date(2019, 3, 25),
            date(2019, 3, 25),
            "2019-03-25 00",
            "00:00",
        ),
        (
            "1969-12-31 23:59:59.5",
            date(1969, 12, 31),
            date(1969, 12, 29),
            "1969-12-31 23",
            "23:59",
        ),
    ],
)
def test_datetime_functions_use_utc_regardless_of_session_time_zone(
    spark, moment, day, monday, hour, label
):
    timestamp = F.lit(parse_timestamp(moment))
    actual = evaluate(
        spark,
        utc_day(timestamp),
        week_start(utc_day(timestamp)),
        floor_time(timestamp, HOUR),
        format_time_of_day(timestamp),
    )
    assert actual == (day, monday, datetime.fromisoformat(hour), label)


def test_percentages_round_half_even(spark):
    actual = evaluate(
        spark, *(format_percent(F.lit(ratio)) for ratio in (1 / 32, 3 / 32, 0.5, 1.0))
    )
    assert actual == ("3.12%", "9.38%", "50.00%", "100.00%")


def test_split_list_drops_only_empty_elements(spark):
    assert evaluate(spark, split_list(F.lit(",1,, 7,1,"))) == (["1", " 7", "1"],)


def test_counts_to_json_escapes_only_required_characters(spark):
    entries = F.array(
        *(
            F.struct(F.lit(label).alias("ad"), F.lit(2).alias("n"))
            for label in ('a"\\', "广/🛒")
        )
    )
    assert evaluate(spark, counts_to_json(entries, "ad", "n")) == (
        r'[{"a\"\\":2},{"广/🛒":2}]',
    )
