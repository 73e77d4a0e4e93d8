"""Hourly rows are shuffled once, by location and day, and give the same results whatever repeats."""

import datetime as dt

import pytest

from garoa import schemas
from garoa.operators import dedup, hourly


@pytest.fixture(scope="module")
def silver(spark):
    """Made up for the test: two days of one name in a state and without one, one of them ingested twice."""
    rows = []
    for uf, run, temp in (("SP", 1, 20.0), ("SP", 2, 20.0), (None, 1, 30.0)):
        for hour in range(48):
            at = dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)
            rows.append((at, "A", uf, -1.0, -2.0, temp, 50.0, 0.5, 3.0, at.year, at.month, at.day, dt.datetime(2024, 3, run)))
    doubles = ", ".join(f"{c} double" for c in ["latitude", "longitude", *schemas.HOURLY_MEASURES])
    kind = f"data_hora timestamp_ntz, municipio string, uf string, {doubles}, ano int, mes int, dia int, ingested_at timestamp"
    return spark.createDataFrame(rows, kind)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_days_are_derived_in_one_shuffle(silver):
    days = hourly.daily_from_hourly(silver)
    assert shuffles(days) == 1
    found = {(r.uf, r.data.day): (r.horas, r.temp_max, r.precipitacao_total) for r in days.collect()}
    assert found == {("SP", 1): (24, 20.0, 12.0), ("SP", 2): (24, 20.0, 12.0), (None, 1): (24, 30.0, 12.0), (None, 2): (24, 30.0, 12.0)}


def test_latest_hours_are_sorted_once(silver):
    latest = dedup.silver_hourly_latest(silver)
    assert latest.columns == silver.columns
    assert shuffles(latest) == 1
    assert latest._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    rows = latest.collect()
    assert len(rows) == 96
    assert {(r.uf, r.ingested_at.day) for r in rows} == {("SP", 2), (None, 1)}


def test_feeds_are_reconciled_in_one_shuffle_each(spark, silver):
    """The daily rows are made up for the test."""
    one = {c: 1.0 for c in schemas.DAILY_FILLED} | {"municipio": "A", "codigo_ibge": 7, "data": dt.date(2024, 3, 1)}
    doubles = ", ".join(f"{c} double" for c in ["latitude", "longitude", *schemas.DAILY_FILLED])
    kind = f"data date, codigo_ibge long, municipio string, uf string, {doubles}, codigo_tempo_wmo int, ano int, mes int, dia int"
    daily = spark.createDataFrame([one | {"uf": "SP"}, one | {"uf": "SP"}, one | {"uf": None}], kind)
    checked = hourly.daily_hourly_rain_check(daily.hint("merge"), hourly.daily_from_hourly(silver))
    assert shuffles(checked) == 2
    assert [(r.codigo_ibge, r.uf, r.precip_horaria, r.diferenca_mm) for r in checked.collect()] == [(7, "SP", 12.0, -11.0)]
