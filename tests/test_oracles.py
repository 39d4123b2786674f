"""Each job against the SQL that states its result, on the small tables and on
the tables with nulls, copies and repeated keys."""

import os

import pytest

from sensorium.plans import  lateness, quality, windows
from tests.compare import diff, duckdb_rows, spark_rows


def test_temperature_levels_match_sql(spark, data_root):
    """Sums of weights depend on their order in the last digits."""
    folder = os.path.join(data_root, "odd")
    found = sorted(spark_rows(quality.sensor_temperature_level(spark, folder))[1])
    expected = sorted(duckdb_rows(quality.SENSOR_TEMPERATURE_LEVEL_SQL, folder)[1])
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected], rel=1e-9)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hourly_series_matches_sql(spark, data_root, tables):
    """Means over time depend on the order of their sums in the last digits."""
    folder = os.path.join(data_root, tables)
    found = sorted(spark_rows(quality.hourly_temperature_series(spark, folder))[1])
    expected = sorted(duckdb_rows(quality.HOURLY_TEMPERATURE_SERIES_SQL, folder)[1])
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected], rel=1e-9, abs=1e-9)
