"""Hand-worked cases for the row-level rules: names, states, classes, periods, casts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from garoa import schemas
from garoa.functions import day_period, rain_class, temp_class_daily, temp_class_hourly
from garoa.operators import bronze, silver
from garoa.plans import layers


def _raw_daily_rows(spark, rows):
    """Raw daily rows from (codigo_ibge, data, nome, nome_uf, overrides) tuples; measures 1.0."""
    out = []
    for code, day, name, state, over in rows:
        rec = {c: 1.0 for c in schemas.DAILY_MEASURES}
        rec.update(over)
        rec.update(data=day, codigo_ibge=code, nome=name, nome_uf=state, latitude=-1.5,
                   longitude=-48.25, date=day)
        out.append(tuple(rec[c] for c in schemas.RAW_DAILY.names))
    return spark.createDataFrame(out, schemas.RAW_DAILY)


def test_upper_and_state_codes(spark):
    # Invented list rows: same name in two states, a two-letter state, decomposed accents.
    df = _raw_daily_rows(spark, [
        (1, "2024-03-01", "São Brás", "Pará", {}),
        (2, "2024-03-01", "São Brás", "Paraná", {}),
        (3, "2024-03-01", "Açude Novo", "SP", {}),
        (4, "2024-03-01", " x ", "São Paulo", {}),
        (5, "2024-03-01", "y", "São Paulo ", {}),
        (6, "2024-03-01", "z", None, {}),
        (7, "2024-03-01", "w", "Amapá", {}),
    ])
    got = {r.codigo_ibge: (r.municipio, r.uf) for r in layers.silver_daily(df).collect()}
    assert got[1] == ("SÃO BRÁS", "PA")
    assert got[2] == ("SÃO BRÁS", "PR")
    assert got[3] == ("AÇUDE NOVO", None)
    assert got[4] == (" X ", None)
    assert got[5][1] is None and got[6][1] is None
    assert got[7][1] == "AP"


def test_classes_and_thresholds(spark):
    rain = [0.0, 5.0, 5.25, 20.0, 20.25, None]
    df = spark.createDataFrame([(v,) for v in rain], "v double")
    assert [r[0] for r in df.select(rain_class("v")).collect()] == [
        "baixa", "baixa", "moderada", "moderada", "alta", None]
    daily = [17.75, 18.0, 30.0, 30.25, 35.0, 35.25]
    labels = ["frio", "agradavel", "agradavel", "quente", "quente", "muito_quente"]
    df = spark.createDataFrame([(v,) for v in daily], "v double")
    assert [r[0] for r in df.select(temp_class_daily("v")).collect()] == labels
    hourly = [14.75, 15.0, 25.0, 25.25, 32.0, 32.25]
    df = spark.createDataFrame([(v,) for v in hourly], "v double")
    assert [r[0] for r in df.select(temp_class_hourly("v")).collect()] == labels


def test_day_periods(spark):
    hours = [0, 4, 5, 11, 12, 17, 18, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    assert [r[0] for r in df.select(day_period("h")).collect()] == [
        "madrugada", "madrugada", "manha", "manha", "tarde", "tarde", "noite", "noite", "madrugada"]


def test_weather_code_and_solar_and_rain_flag(spark):
    b = spark.createDataFrame(
        [(c,) for c in ["61", "61.0", "x", None]], "codigo_tempo_wmo string"
    )
    assert [r[0] for r in b.select(silver.weather_code("codigo_tempo_wmo")).collect()] == [61, 61, None, None]
    df = _raw_daily_rows(spark, [
        (1, "2024-03-01", "a", "Pará", {"radiacao_solar_mj_m2": 10.0, "chuva_mm": 0.0,
                                        "precipitacao_total_mm": 6.0, "temp_max_c": None}),
    ])
    row = layers.gold_daily_history(df).first()
    assert row.radiacao_solar_kwh_m2 == pytest.approx(2.778)
    assert row.teve_chuva == 0 and row.classificacao_chuva == "moderada"
    assert row.temp_max_c == 0.0 and row.classificacao_temperatura == "frio"
    kept = layers.gold_daily_history(df, fill_missing=False).first()
    assert kept.temp_max_c is None and kept.classificacao_temperatura is None


def test_invalid_day_text_gives_null(spark):
    df = _raw_daily_rows(spark, [(1, d, "a", "Pará", {}) for d in ["2025-11-31", "29/11/2025", "2025-1-05", "2024-02-29"]])
    got = sorted((r.data for r in layers.silver_daily(df).collect()), key=str)
    assert got == [dt.date(2024, 2, 29), None, None, None]


def test_hourly_times_ignore_session_zone(spark):
    df = spark.createDataFrame(
        [("2018-11-04T00:00", "a", "São Paulo", 1.0, 1.0, 20.0, 50.0, 0.0, 3.0, "2018-11-04")],
        schemas.RAW_HOURLY,
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Sao_Paulo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = layers.gold_hourly(df).first()
            assert row.hora == 0 and row.data == dt.date(2018, 11, 4)
            assert row.data_hora == dt.datetime(2018, 11, 4, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bronze_keeps_every_row_and_drops_landing_day(spark):
    df = _raw_daily_rows(spark, [(1, "2024-03-01", "a", "Pará", {})] * 3)
    out = bronze.bronze_daily(df, F.lit("2024-03-02 00:00:00"))
    assert out.count() == 3 and "date" not in out.columns
    assert out.first().temp_max_c == "1.0"


def test_every_finite_double_reads_back_from_its_text(spark):
    import random
    import struct

    from pyspark.sql import types as T

    from garoa.functions.text import as_text

    rng = random.Random(3)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    values = [v for v in values if v == v and abs(v) != float("inf")]
    values += [1e21, 1e-20, 5.684341886080802e-14, -1e7, 1.23456789e8, 5e-324, 1.7976931348623157e308, 0.0, 61.0]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for row in frame.select("v", as_text("v", T.DoubleType()).alias("t")).collect():
        assert float(row.t) == row.v and "E" not in row.t and "." in row.t


def test_a_final_newline_is_no_part_of_a_day_or_hour(spark):
    from garoa.functions.calendar import parse_day, valid_local_hour

    row = spark.createDataFrame([("2024-01-01\n", "2024-01-01T05:00\n")], "d string, h string").select(
        parse_day("d").alias("d"), valid_local_hour("h").alias("h")
    ).first()
    assert row.d is None and not row.h


def test_live_fetch_needs_urls(spark):
    import pytest

    from garoa.sources import fetch

    asked = spark.createDataFrame([(1, 0.0, 0.0, "2024-01-01")], "codigo_ibge long, latitude double, longitude double, data_pedida string")
    with pytest.raises(ValueError, match="URLs"):
        fetch.fetch(asked, "diario", fetch.DAILY, 1)
    log = fetch.fetch(asked, "diario", fetch.DAILY, 1, transport=lambda *a: (200, "{}"))
    assert log.rdd.getNumPartitions() == 8


def test_each_body_is_parsed_once(spark, sf001):
    from garoa.sources import payloads
    from garoa.sources.tables import locations, responses

    for build in (payloads.raw_daily_from_responses, payloads.raw_hourly_from_responses):
        frame = build(responses(spark, sf001), locations(spark, sf001))
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json") == 1
        assert plan.count("FileScan parquet") == 2  # the response log and the location list
