"""Next-day forecasts, year-on-year months, replayed runs and the rebuilt tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from garoa.jobs import daily, streams
from garoa.operators import forecast
from garoa.sources.tables import raw_daily
from tests.oracle import assert_same, duckdb_frame
from garoa.jobs.collection import RAW_DAILY_FROM_RESPONSES_SQL


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_forecasts_beat_repeating_the_day_before(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    found = daily.next_day_temperature(spark, folder)
    assert_same(found.drop("previsto"), folder, daily.NEXT_DAY_OBSERVED_SQL)
    off = [F.avg(F.abs(F.col(c) - F.col("observado"))) for c in ("previsto", "persistencia")]
    model, repeated = found.where("previsto IS NOT NULL").agg(*off).first()
    assert found.where("previsto IS NULL").count() == 0 and model < 0.97 * repeated


def test_forecasts_see_nothing_of_their_day_or_later(spark, sf001):
    days = forecast.daily_maxima(raw_daily(spark, sf001))
    cut = F.lit("2025-10-10").cast("date")
    changed = days.withColumn("observado", F.when(F.col("data") >= cut, F.col("observado") * 3 - 50).otherwise(F.col("observado")))
    before, after = (
        {(r.codigo_ibge, r.data): r.previsto for r in forecast.next_day_temperature(forecast.with_history(d)).where(F.col("data") <= cut).collect()}
        for d in (days, changed)
    )
    assert len(before) > 100 and before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-9 for k in before)


def test_without_history_the_day_before_is_the_forecast(spark):
    rows = [(1, dt.date(2025, 9, d), float(d)) for d in (1, 2, 4, 5)]
    days = forecast.with_history(spark.createDataFrame(rows, "codigo_ibge long, data date, observado double"))
    assert sorted(tuple(r)[1:] for r in forecast.next_day_temperature(days).collect()) == [
        (dt.date(2025, 9, 2), 1.0, 2.0, 1.0), (dt.date(2025, 9, 5), 4.0, 5.0, 4.0)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_year_on_year_matches_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(daily.year_on_year_climate(spark, folder), folder, daily.YEAR_ON_YEAR_CLIMATE_SQL)


def test_replayed_runs_replace_their_days(spark, sf001):
    """The same landings one run after another, in plain Python."""
    rows = duckdb_frame(sf001, f"SELECT r.*, a.execucao_id FROM ({RAW_DAILY_FROM_RESPONSES_SQL}) r JOIN respostas_api a USING (resposta_id)")
    landed = {}
    for _, run in sorted(rows.groupby("execucao_id")):
        landed |= {day: sorted(zip(own.codigo_ibge, own.data)) for day, own in run.groupby("date")}
    found = [(r.codigo_ibge, str(r.data)) for r in streams.replay_collection_to_gold(spark, sf001).select("codigo_ibge", "data").collect()]
    assert sorted(found) == sorted(row for own in landed.values() for row in own)


def test_rebuilt_tables_are_in_the_catalog(spark, sf001):
    found = {(r.camada, r.tabela): r for r in streams.rebuild_lakehouse(spark, sf001).collect()}
    again = {(r.camada, r.tabela): r for r in streams.rebuild_lakehouse(spark, sf001).collect()}
    raw = raw_daily(spark, sf001).count()
    assert found == again and len(found) == 8
    assert all(r.qualidade == r.camada and r.particoes == ([] if r.camada == "bronze" else ["ano", "mes"]) for r in found.values())
    assert {found[k].linhas for k in found if k[1] in ("clima_diario", "clima_diario_historico", "clima_tendencias")} == {raw}
    assert all(spark.catalog.getTable(f"garoa.{layer}_{name}").description for layer, name in found)
