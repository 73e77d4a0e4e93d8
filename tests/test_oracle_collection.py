"""Collection-record jobs against their expected-result SQL."""

import pytest

from garoa.jobs import collection
from tests.oracle import assert_same

CASES = [
    ("raw_daily_from_responses", collection.RAW_DAILY_FROM_RESPONSES_SQL),
    ("raw_hourly_from_responses", collection.RAW_HOURLY_FROM_RESPONSES_SQL),
    ("classify_responses", collection.CLASSIFY_RESPONSES_SQL),
    ("split_failures", collection.SPLIT_FAILURES_SQL),
    ("fallback_rate", collection.FALLBACK_RATE_SQL),
    ("dates_to_replay", collection.DATES_TO_REPLAY_SQL),
    ("request_grid", collection.REQUEST_GRID_SQL),
    ("pending_dates", collection.PENDING_DATES_SQL),
    ("advance_ledger", collection.ADVANCE_LEDGER_SQL),
    ("requests_to_fetch", collection.REQUESTS_TO_FETCH_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_collection_job_matches_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(collection, name)(spark, folder), folder, sql)
