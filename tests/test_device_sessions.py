"""Periods of device readings from a stream, also over late readings and a restart.

All readings are made up for this test.
"""

from __future__ import annotations

import json

from quarry.plans.devices import FEED_SCHEMA, parse_devices

DAY = 86_400


def test_a_filter_on_fields_does_not_parse_again(spark, capsys):
    feed = spark.createDataFrame([(1, '{"device_id": 1, "timestamp": 5}')], FEED_SCHEMA)
    parsed = parse_devices(feed)

    def parsers(df):
        df.explain()
        return capsys.readouterr().out.count("from_json")

    assert parsers(parsed.filter("device_id IS NOT NULL AND timestamp IS NOT NULL")) == parsers(parsed) > 0
