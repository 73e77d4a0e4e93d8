"""Reports without a fixed statement: brute-force and accuracy checks on the data folders."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from garoa.jobs import daily, hourly
from garoa.plans import layers
from garoa.sources.tables import raw_daily, raw_hourly
from tests.oracle import duckdb_frame, rows

CALENDAR_SQL = """
WITH h AS ({history}),
b AS (SELECT *, (temp_max_c + temp_min_c) / 2 AS temp_media FROM h WHERE data IS NOT NULL)
SELECT data, codigo_ibge, temp_media,
  avg(temp_media) OVER w7 AS media_movel_7d_temp, avg(temp_media) OVER w30 AS media_movel_30d_temp,
  sum(chuva_mm) OVER w7 AS chuva_7d, sum(chuva_mm) OVER w30 AS chuva_30d,
  sum(chuva_mm) OVER (PARTITION BY codigo_ibge, ano, mes) AS chuva_mes_total,
  avg(radiacao_solar_mj_m2) OVER w7 AS radiacao_7d,
  chuva_mm - sum(chuva_mm) OVER w30 / 30 AS anomalia_chuva
FROM b
WINDOW w7 AS (PARTITION BY codigo_ibge ORDER BY data RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY codigo_ibge ORDER BY data RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calendar_trends_match_range_frames(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    got = daily.gold_trends_calendar(spark, sf)
    sql = CALENDAR_SQL.format(history=daily.GOLD_DAILY_HISTORY_SQL)
    cols = ["data", "codigo_ibge", "temp_media", "media_movel_7d_temp", "media_movel_30d_temp",
            "chuva_7d", "chuva_30d", "chuva_mes_total", "radiacao_7d", "anomalia_chuva"]
    assert rows(got.select(*cols).toPandas(), cols) == rows(duckdb_frame(sf, sql), cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_per_key_is_one_whole_silver_row(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    latest = daily.silver_daily_latest(spark, sf)
    assert latest.count() == latest.select("codigo_ibge", "data").distinct().count()
    silver = layers.silver_daily(raw_daily(spark, sf)).where(F.col("data").isNotNull())
    assert latest.count() == silver.select("codigo_ibge", "data").distinct().count()
    cols = [c for c in latest.columns if c != "ingested_at"]
    assert latest.select(*cols).exceptAll(silver.select(*cols)).count() == 0
    h = hourly.silver_hourly_latest(spark, sf)
    assert h.count() == h.select("municipio", "uf", "data_hora").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hottest_matches_brute_force_rank(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    got = daily.hottest_locations_daily(spark, sf)
    latest = daily.silver_daily_latest(spark, sf)
    w = Window.partitionBy("data").orderBy(F.col("temp_max_c").desc())
    want = latest.select(
        "data", F.rank().over(w).cast("int").alias("posicao"), "codigo_ibge", "municipio", "uf", "temp_max_c"
    ).where("posicao <= 5")
    assert sorted((r.data, r.codigo_ibge, r.posicao) for r in got.collect()) == sorted(
        (r.data, r.codigo_ibge, r.posicao) for r in want.collect()
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approximate_quantiles_within_rank_tolerance(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    got = daily.temp_quantiles_approx(spark, sf).toPandas()
    hist = layers.gold_daily_history(raw_daily(spark, sf)).where(F.col("data").isNotNull())
    values = hist.select("uf", "ano", "mes", "temp_max_c").toPandas()
    for _, g in got.iterrows():
        mask = (values["ano"] == g.ano) & (values["mes"] == g.mes) & (
            values["uf"].isna() if pd.isna(g.uf) else values["uf"] == g.uf)
        sample = sorted(values.loc[mask, "temp_max_c"])
        n = len(sample)
        assert n == g.n
        for q, v in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            ranks = [i for i, x in enumerate(sample) if x == v]
            assert ranks, "the estimate must be a value of the group"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approximate_reporting_cities(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    got = hourly.reporting_cities_approx(spark, sf).withColumnRenamed("locais", "est")
    raw = raw_hourly(spark, sf)
    ts = F.col("data_hora").try_cast("timestamp_ntz")
    exact = raw.where(ts.isNotNull()).groupBy("uf", ts.cast("date").alias("data")).agg(
        F.count_distinct("municipio").alias("true")
    )
    both = got.join(exact, [got.uf.eqNullSafe(exact.uf), got.data == exact.data]).select("est", "true").toPandas()
    assert len(both) == got.count() == exact.count()
    rel = (both.est - both.true).abs() / both.true.clip(lower=1)
    assert (rel ** 2).mean() ** 0.5 <= 0.05
    assert (rel <= 0.10).mean() >= 0.95
