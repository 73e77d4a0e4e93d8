"""Hourly and location-list jobs against their expected-result SQL."""

import pytest

from garoa.jobs import hourly
from tests.oracle import assert_same

CASES = [
    ("silver_hourly", hourly.SILVER_HOURLY_SQL),
    ("gold_hourly", hourly.GOLD_HOURLY_SQL),
    ("hourly_period_profile", hourly.HOURLY_PERIOD_PROFILE_SQL),
    ("hourly_temp_class_hours", hourly.HOURLY_TEMP_CLASS_HOURS_SQL),
    ("daily_from_hourly", hourly.DAILY_FROM_HOURLY_SQL),
    ("daily_hourly_rain_check", hourly.DAILY_HOURLY_RAIN_CHECK_SQL),
    ("validate_hourly_rows", hourly.VALIDATE_HOURLY_ROWS_SQL),
    ("hourly_incomplete_days", hourly.HOURLY_INCOMPLETE_DAYS_SQL),
    ("hourly_city_key_conflicts", hourly.HOURLY_CITY_KEY_CONFLICTS_SQL),
    ("unmapped_states", hourly.UNMAPPED_STATES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_hourly_job_matches_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(hourly, name)(spark, folder), folder, sql)
