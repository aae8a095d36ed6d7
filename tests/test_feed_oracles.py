"""Device and sensor-document jobs against their check SQL."""

from __future__ import annotations

import pytest

from quarry.plans import devices as d
from quarry.plans import sites as s

from .oracle import assert_same, duck

CASES = [
    (d.parse_devices_job, d.PARSED_DEVICES_SQL),
    (d.device_feed_roundtrip_flatten, d.PARSED_DEVICES_SQL),
    (d.device_json_paths, d.DEVICE_JSON_PATHS_SQL),
    (d.device_latest_per_device, d.DEVICE_LATEST_PER_DEVICE_SQL),
    (d.device_hourly_stats, d.DEVICE_HOURLY_STATS_SQL),
    (d.device_feed_quarantine, d.DEVICE_FEED_QUARANTINE_SQL),
    (s.site_sensor_rows, s.SITE_SENSOR_ROWS_SQL),
    (s.site_sensor_geo_map, s.SITE_SENSOR_GEO_MAP_SQL),
    (s.site_source_numeric_keys, s.SITE_SOURCE_NUMERIC_KEYS_SQL),
    (s.site_docs_multiline_read, s.SITE_DOCS_MULTILINE_READ_SQL),
    (s.site_dc_sensor_stats, s.SITE_DC_SENSOR_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_feed_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)
