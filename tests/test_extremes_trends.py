"""Ties, null days and frame edges of the extremes and trends tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from garoa import schemas
from garoa.operators import extremes, trends
from garoa.plans import layers


def _silver(spark, rows):
    """Silver-like rows from (codigo_ibge, data, overrides); measures default to distinct values."""
    out = []
    for code, day, over in rows:
        rec = {c: None for c in schemas.SILVER_DAILY_COLUMNS}
        rec.update({c: float(code) for c in schemas.DAILY_FILLED})
        rec.update(codigo_ibge=code, data=day, municipio=f"C{code}", uf="SP",
                   ano=day.year if day else None, mes=day.month if day else None,
                   dia=day.day if day else None, ingested_at=dt.datetime(2024, 1, 1))
        rec.update(over)
        out.append(rec)
    schema = ("data date, codigo_ibge bigint, municipio string, uf string, latitude double, "
              "longitude double, " + ", ".join(f"{c} double" for c in schemas.DAILY_FILLED)
              + ", codigo_tempo_wmo int, ano int, mes int, dia int, ingested_at timestamp")
    return spark.createDataFrame([tuple(r[c] for c in schemas.SILVER_DAILY_COLUMNS) for r in out], schema)


def test_ties_are_kept_and_null_days_dropped(spark):
    d = dt.date(2024, 3, 1)
    rows = [
        (1, d, {"temp_max_c": 30.0, "precipitacao_total_mm": 0.0}),
        (2, d, {"temp_max_c": 30.0, "precipitacao_total_mm": 0.0}),
        (3, d, {"temp_max_c": 20.0, "precipitacao_total_mm": 0.0}),
        (4, None, {"temp_max_c": 99.0}),
    ]
    out = extremes.gold_extremes(_silver(spark, rows))
    counts = {r["tipo_extremo"]: r["count"] for r in out.groupBy("tipo_extremo").count().collect()}
    assert counts == {"chuva_maior": 3, "temp_max_maior": 2, "temp_min_menor": 1, "vento_maior": 1,
                      "rajada_maior": 1, "radiacao_maior": 1}
    assert out.count() == 9
    assert out.where(F.col("data").isNull()).count() == 0


def test_extremes_one_shuffle_pass(spark):
    d = dt.date(2024, 3, 1)
    out = extremes.gold_extremes(_silver(spark, [(1, d, {}), (2, d, {})]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _history(spark, values):
    rows = []
    for i, (day, temp, rain) in enumerate(values):
        rows.append((1, day, {"temp_max_c": temp, "temp_min_c": temp, "chuva_mm": rain}))
    return layers.gold.gold_daily_history(_silver(spark, rows))


def test_trends_gap_and_month_boundary(spark):
    hist = _history(spark, [
        (dt.date(2024, 1, 30), 20.0, 30.0),
        (dt.date(2024, 1, 31), 24.0, 15.0),
        (dt.date(2024, 2, 20), 28.0, 0.0),
    ])
    got = {r.data: r for r in trends.gold_trends(hist).collect()}
    a, b, c = got[dt.date(2024, 1, 30)], got[dt.date(2024, 1, 31)], got[dt.date(2024, 2, 20)]
    assert (a.media_movel_7d_temp, a.tendencia_temp, a.chuva_7d, a.chuva_mes_total) == (20, 0, 30, 45)
    assert (a.anomalia_temp, a.anomalia_chuva) == (0, 29)
    assert (b.media_movel_30d_temp, b.chuva_30d, b.chuva_mes_total, b.anomalia_temp) == (22, 45, 45, 2)
    assert b.anomalia_chuva == pytest.approx(13.5)
    assert (c.media_movel_7d_temp, c.chuva_7d, c.chuva_mes_total, c.anomalia_temp) == (24, 45, 0, 4)
    assert c.anomalia_chuva == pytest.approx(-1.5)


def test_trends_frame_edges(spark):
    hist = _history(spark, [(dt.date(2024, 1, d), float(d), float(d)) for d in range(1, 32)])
    last = [r for r in trends.gold_trends(hist).collect() if r.data == dt.date(2024, 1, 31)][0]
    assert last.media_movel_7d_temp == 28 and last.media_movel_30d_temp == 16.5
    assert last.tendencia_temp == 11.5 and last.chuva_7d == 196 and last.chuva_30d == 495
    assert last.chuva_mes_total == 496 and last.anomalia_temp == 14.5
    assert last.anomalia_chuva == pytest.approx(14.5)


def test_calendar_frames_skip_gaps(spark):
    hist = _history(spark, [
        (dt.date(2024, 1, 1), 10.0, 1.0),
        (dt.date(2024, 1, 1), 20.0, 1.0),
        (dt.date(2024, 1, 20), 40.0, 2.0),
    ])
    got = {(r.data, r.temp_media): r for r in trends.gold_trends_calendar(hist).collect()}
    first = got[(dt.date(2024, 1, 1), 10.0)]
    assert first.media_movel_7d_temp == 15 and first.chuva_7d == 2
    late = got[(dt.date(2024, 1, 20), 40.0)]
    assert late.media_movel_7d_temp == 40 and late.media_movel_30d_temp == pytest.approx(70 / 3)
    assert late.chuva_30d == 4 and late.anomalia_chuva == pytest.approx(2 - 4 / 30)


def test_no_window_needs_a_whole_location(spark):
    hist = _history(spark, [(dt.date(2024, 1, d), float(d), float(d)) for d in range(1, 5)])
    plan = trends.gold_trends(hist)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "__n#" not in line]
    assert windows and all("__block#" in w or "mes#" in w.split("], [")[1] for w in windows)


def test_trends_do_not_depend_on_block_size(spark, sf001):
    from garoa.operators import dedup
    from garoa.sources.tables import raw_daily
    from tests.oracle import rows

    silver = dedup.silver_daily_latest(layers.silver_daily(raw_daily(spark, sf001)))
    # Exact copies of one location's rows: interchangeable, so frames stay determined.
    some = silver.where(F.col("codigo_ibge") == F.lit(3500008))
    copies = some.where(F.col("dia") % 3 == 0)
    # Made up for the test: rows without a location, without a day, and in two sparse months.
    unnamed = some.withColumn("codigo_ibge", F.lit(None).cast("bigint")).where("mes % 5 = 1 AND dia < 9")
    undated = some.where("dia = 1 AND mes = 3").limit(1)
    for c in ("data", "ano", "mes", "dia"):
        undated = undated.withColumn(c, F.lit(None).cast(silver.schema[c].dataType))
    odd = silver.unionByName(copies).unionByName(copies).unionByName(unnamed).unionByName(undated)
    history = layers.gold.gold_daily_history(odd).cache()
    whole = trends.gold_trends(history, block_rows=1_000_000)
    blocked = trends.gold_trends(history, block_rows=50)
    cols = [c for c in whole.columns if c != "ingested_at"]
    found = rows(blocked.select(*cols).toPandas(), cols)
    assert len(found) == history.count()
    assert found == rows(whole.select(*cols).toPandas(), cols)
