"""Tests for table readers, the click parser, Kafka topics and log replay."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartwake.operators.frames import create_literal_df
from cartwake.sources.clicks import parse_clicks, rejected_records
from cartwake.sources.replay import Replay
from cartwake.sources.tables import (
    AD_LOG,
    CITIES,
    SchemaError,
    make_catalog_reader,
    make_parquet_reader,
    read_table,
)
from cartwake.sources.topics import KafkaTopic, kafka_messages_to_records
from tests.shop import NOON, at, click, write_shop
from tests.support import rows


def test_schema_error_lists_all_invalid_columns(spark, tmp_path):
    cities = spark.range(1).select(
        F.lit("1").alias("city_id"), F.lit("A").alias("city_name")
    )
    cities.write.parquet(str(tmp_path / f"{CITIES}.parquet"))
    with pytest.raises(
        SchemaError, match="city_id is string, not bigint; column area is missing"
    ):
        make_parquet_reader(spark, str(tmp_path))(CITIES)


def test_reads_table_from_catalog(spark, awkward_shop):
    spark.sql("CREATE DATABASE shop")
    cities = read_table(spark, awkward_shop, CITIES)
    cities.write.saveAsTable(f"shop.{CITIES}")
    assert rows(make_catalog_reader(spark, "shop")(CITIES)) == rows(cities)


def test_every_record_is_parsed_or_rejected(spark, tmp_path):
    # These malformed values are synthetic test inputs.
    malformed = [None, "", "1,a,b,c", "+1,a,b,c,d", "1\n,a,b,c,d", "1,a,b,c,"]
    values = ['61000, N,,"u", 1,more', *malformed]
    shop = write_shop(
        tmp_path, ads_log=[{"arrived_at": NOON, "value": value} for value in values]
    )
    records = read_table(spark, shop, AD_LOG)
    expected_times = (
        datetime(1970, 1, 1, 0, 1, 1),
        date(1970, 1, 1),
        datetime(1970, 1, 1, 0, 1),
    )
    assert rows(parse_clicks(records).drop("arrived_at")) == [
        (1, *expected_times, " N", "", '"u"', " 1")
    ]
    assert dict(rows(rejected_records(records).select("record_id", "reason"))) == {
        2: "empty",
        3: "empty",
        4: "too_few_fields",
        5: "bad_time",
        6: "bad_time",
        7: "no_ad",
    }


def test_kafka_topic_defaults_to_latest_offsets():
    assert KafkaTopic(
        "broker:9092", options={"maxOffsetsPerTrigger": "9"}
    ).reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ads_log",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_records_have_unique_ids_and_valid_utf8(spark):
    # The invalid UTF-8 byte is a synthetic test input.
    messages = [(0, 7, NOON, "城".encode()), (1, 7, NOON, b"a\xff"), (1, 8, NOON, None)]
    messages_df = create_literal_df(
        spark,
        messages,
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    records = dict(
        rows(kafka_messages_to_records(messages_df).select("record_id", "value"))
    )
    assert records == {7: "城", 2**48 + 7: "a\ufffd", 2**48 + 8: None}


def test_replay_emits_all_records_in_order_and_respects_pauses(spark, tmp_path):
    shop = write_shop(
        tmp_path, ads_log=[click(second=step * 37 % 90) for step in range(90)]
    )
    replay = Replay.of_ad_log(spark, shop, pauses=[at(40)])
    assert (replay.waiting(), replay.waiting(until=at(40))) == (4, 2)
    record_counts = []
    while replay.waiting():
        replay.release()
        topic_df = spark.read.parquet(replay.topic_path, recursiveFileLookup=True)
        seconds = sorted(
            row[0] for row in rows(topic_df.select(F.unix_seconds("arrived_at")))
        )
        assert seconds == [int(NOON.timestamp()) + step for step in range(len(seconds))]
        record_counts.append(len(seconds))
    assert (record_counts[1], record_counts[-1]) == (40, 90)
