"""Jobs over stored answers and names against their expected-result SQL, and on hand-made rows."""

import datetime as dt
import json

import pytest

from garoa import schemas
from garoa.jobs import collection, hourly
from garoa.operators import archive, identity, rain
from tests.oracle import assert_same

CASES = [
    (collection, "archive_lag_days"), (collection, "forecast_accuracy"), (collection, "hourly_best_answers"),
    (collection, "landing_audit"), (hourly, "rain_events_hourly"), (hourly, "hourly_location_ids"),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("jobs,name", CASES, ids=[name for _, name in CASES])
def test_job_matches_sql(spark, data_root, folder_name, jobs, name):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(jobs, name)(spark, folder), folder, getattr(jobs, f"{name.upper()}_SQL"))


def answer(number, run, place, day, hour, temps, endpoint="archive", status=200):
    """Made up for the test: one stored answer; `hour` is the UTC hour on 3 November 2025 at which it came."""
    times = [f"{day}T{h:02d}:00" for h in range(len(temps))]
    body = {"hourly": {"time": times, "temperature_2m": temps, "precipitation": [0.0 if t is not None else None for t in temps]}}
    at = dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return (number, run, "incremental", "horario", endpoint, place, 0.0, 0.0, day, 1, status, None, json.dumps(body), at)


def answers(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_a_run_knows_what_others_were_told_before_it_ended(spark):
    rows = [
        answer(1, 10, 5, "2025-10-30", 1, [20.0]),  # still 2 November in São Paulo
        answer(2, 10, 6, "2025-11-01", 2, [None]),  # nothing measured yet
        answer(3, 11, 6, "2025-10-31", 5, [21.0]),
        answer(4, 11, 5, "not a day", 6, [21.0]),
        answer(5, 12, 7, "2025-11-02", 5, [None], status=503),
    ]
    found = {r.execucao_id: tuple(r)[1:] for r in archive.archive_lag(answers(spark, rows)).collect()}
    day = dt.date
    assert found == {
        10: (day(2025, 11, 2), day(2025, 10, 30), 3, 2, 3.0),
        11: (day(2025, 11, 3), day(2025, 10, 31), 3, 2, 3.5),
        12: (day(2025, 11, 3), day(2025, 10, 31), 3, 1, None),
    }


def test_forecasts_meet_the_last_archive_value(spark):
    rows = [
        answer(1, 1, 5, "2025-11-02", 12, [20.0, None], "forecast"),
        answer(2, 2, 5, "2025-11-02", 30, [25.0, 26.0]),
        answer(3, 3, 5, "2025-11-02", 40, [23.0, 26.0]),
        answer(4, 3, 6, "2025-11-02", 41, [11.0], "forecast"),
    ]
    (found,) = archive.forecast_accuracy(answers(spark, rows)).collect()
    assert tuple(found) == (-1, 1, 20.0, 23.0, 3.0, 0.0, 0.0, 0.0)
    best = {(r.codigo_ibge, r.data_hora[-5:]): (r.resposta_id, r.provisorio) for r in archive.best_answers(answers(spark, rows)).collect()}
    assert best == {(5, "00:00"): (3, False), (5, "01:00"): (3, False), (6, "00:00"): (4, True)}


def test_rain_events_bridge_short_gaps_across_midnight(spark):
    hours = [("2025-01-31T20:00", 1.0), ("2025-02-01T02:00", 4.0), ("2025-02-01T02:00", 2.0), ("2025-02-01T09:00", 3.0), ("2025-02-01T25:00", 9.0), ("2025-02-01T05:00", 0.0)]
    raw = spark.createDataFrame([(h, "A", uf, mm) for h, mm in hours for uf in (None, "SP")], "data_hora string, municipio string, uf string, precipitacao_mm double")
    found = sorted(tuple(r)[2:] for r in rain.rain_events(raw).collect())
    at = dt.datetime
    first, second = (at(2025, 1, 31, 20), at(2025, 2, 1, 2), 2, 5.0, 4.0), (at(2025, 2, 1, 9), at(2025, 2, 1, 9), 1, 3.0, 3.0)
    assert found == [first, first, second, second]
    assert rain.rain_events(raw, dry_hours=7).count() == 2


def test_names_that_may_be_two_places_get_no_id(spark):
    places = spark.createDataFrame([(1, "A", None), (2, "B", "SP"), (3, "B", "SP"), (4, None, "SP")], "codigo_ibge long, nome string, nome_uf string")
    names = [("A", None), ("A", "SP"), ("B", "SP"), (None, "SP"), ("A", None)]
    raw = spark.createDataFrame([("x", m, u, 1.0, 1.0, 1.0, 1.0) for m, u in names], schemas.RAW_HOURLY.fromDDL(", ".join(
        [f"{c} {'string' if c in ('data_hora', 'municipio', 'uf') else 'double'}" for c in identity.ROW])))
    found = sorted((r.municipio or "", r.uf or "", r.codigo_ibge, r.candidatos) for r in identity.hourly_location_ids(raw, places).collect())
    assert found == [("", "SP", None, 0), ("A", "", 1, 1), ("A", "", 1, 1), ("A", "SP", None, 0), ("B", "SP", None, 2)]
