"""Daily jobs against their expected-result SQL, on the regular and the dirty data folders."""

import pytest

from garoa.jobs import daily
from tests.oracle import assert_same

CASES = [
    ("silver_daily", daily.SILVER_DAILY_SQL),
    ("gold_daily_history", daily.GOLD_DAILY_HISTORY_SQL),
    ("gold_daily_history_nulls_kept", daily.GOLD_DAILY_HISTORY_NULLS_KEPT_SQL),
    ("gold_extremes", daily.GOLD_EXTREMES_SQL),
    ("state_extremes", daily.STATE_EXTREMES_SQL),
    ("monthly_extremes", daily.MONTHLY_EXTREMES_SQL),
    ("extremes_leaderboard", daily.EXTREMES_LEADERBOARD_SQL),
    ("monthly_city_climate", daily.MONTHLY_CITY_CLIMATE_SQL),
    ("class_counts_monthly", daily.CLASS_COUNTS_MONTHLY_SQL),
    ("solar_energy_monthly", daily.SOLAR_ENERGY_MONTHLY_SQL),
    ("state_daily_summary", daily.STATE_DAILY_SUMMARY_SQL),
    ("latest_conditions", daily.LATEST_CONDITIONS_SQL),
    ("dry_spells", daily.DRY_SPELLS_SQL),
    ("wet_spells", daily.WET_SPELLS_SQL),
    ("gust_alerts_daily", daily.GUST_ALERTS_DAILY_SQL),
    ("state_monthly_climate", daily.STATE_MONTHLY_CLIMATE_SQL),
    ("validate_daily_rows", daily.VALIDATE_DAILY_ROWS_SQL),
    ("duplicate_keys_report", daily.DUPLICATE_KEYS_REPORT_SQL),
    ("coverage_gaps", daily.COVERAGE_GAPS_SQL),
    ("backfill_ranges", daily.BACKFILL_RANGES_SQL),
    ("wind_rose_monthly", daily.WIND_ROSE_MONTHLY_SQL),
    ("weather_code_monthly", daily.WEATHER_CODE_MONTHLY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_daily_job_matches_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(daily, name)(spark, folder), folder, sql)
