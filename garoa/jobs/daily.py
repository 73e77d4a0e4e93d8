"""Jobs over the daily feed: the medallion tables and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import bronze, coverage, dedup, extremes, forecast, heat, quality, reports, trends, yearly
from garoa.plans import layers
from garoa.functions.states import STATE_CODES
from garoa.session import work_dir
from garoa.sources.tables import raw_daily


def bronze_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily rows as the all-text bronze table (batch form of the stream)."""
    return bronze.bronze_daily(raw_daily(spark, folder))


def silver_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised, zero-filled daily rows; nothing dropped."""
    return layers.silver_daily(raw_daily(spark, folder))


def gold_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver daily rows enriched with ranges, flags, classes and kWh/m²."""
    return layers.gold_daily_history(raw_daily(spark, folder))


def gold_daily_history_nulls_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Gold daily history with missing measures kept null, so nothing is biased by fake zeros."""
    return layers.gold_daily_history(raw_daily(spark, folder), fill_missing=False)


def gold_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the locations holding each of six national extremes, ties kept."""
    return layers.gold_extremes(raw_daily(spark, folder))


def gold_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and day: row-frame moving means, trend, rain sums and anomalies."""
    return layers.gold_trends(raw_daily(spark, folder))


def gold_trends_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Trends over true 7- and 30-day calendar frames."""
    return trends.gold_trends_calendar(layers.gold_daily_history(raw_daily(spark, folder)))


def state_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and day, the locations holding each of the six extremes."""
    return extremes.state_extremes(layers.silver_daily(raw_daily(spark, folder)))


def monthly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month, the national record holders of the six measures."""
    return extremes.monthly_extremes(layers.silver_daily(raw_daily(spark, folder)))


def extremes_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """How often each location held each daily extreme, shared and alone."""
    return extremes.extremes_leaderboard(layers.gold_extremes(raw_daily(spark, folder)))


def silver_daily_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Silver daily with exactly one row per (codigo_ibge, data), the last ingested."""
    return dedup.silver_daily_latest(layers.silver_daily(raw_daily(spark, folder)))


def monthly_city_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate summary per location."""
    return reports.monthly_city_climate(layers.gold_daily_history(raw_daily(spark, folder)))


def class_counts_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Days in each rain and temperature class per location and month."""
    return reports.class_counts_monthly(layers.gold_daily_history(raw_daily(spark, folder)))


def solar_energy_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly solar energy per location in kWh/m²."""
    return reports.solar_energy_monthly(layers.gold_daily_history(raw_daily(spark, folder)))


def state_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """State-level daily view of reporting locations, temperatures and rain."""
    return reports.state_daily_summary(layers.gold_daily_history(raw_daily(spark, folder)))


def state_monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """State-level monthly summary of locations, temperatures, rain and rainy share."""
    return reports.state_monthly_climate(gold_daily_history_nulls_kept(spark, folder))


def hottest_locations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The five hottest locations of each day, ties sharing a rank."""
    latest = dedup.silver_daily_latest(layers.silver_daily(raw_daily(spark, folder)))
    return reports.hottest_locations_daily(latest)


def latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's latest known day with its measures and classes."""
    return reports.latest_conditions(layers.gold_daily_history(raw_daily(spark, folder)))


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive dry days per location."""
    return reports.dry_spells(layers.gold_daily_history(raw_daily(spark, folder)))


def wet_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive rainy days per location."""
    return reports.wet_spells(layers.gold_daily_history(raw_daily(spark, folder)))


def gust_alerts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Days with a gust of 60 km/h or more per location, with alert days in the last 30 days."""
    silver = layers.silver_daily(raw_daily(spark, folder), fill_missing=False)
    return reports.gust_alerts_daily(silver)


def temp_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p10/p50/p90 of the daily maximum per state and month."""
    return reports.temp_quantiles_approx(layers.gold_daily_history(raw_daily(spark, folder)))


def validate_daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily rows that break the silver rules' assumptions, written to a quarantine table."""
    flagged = quality.validate_daily_rows(raw_daily(spark, folder))
    return quality.write_quarantine(flagged, work_dir(spark, "quarantine-daily"))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily keys delivered more than once and whether the copies agree."""
    return quality.duplicate_keys_report(raw_daily(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's missing days between its first and last delivered day."""
    return coverage.coverage_gaps(raw_daily(spark, folder))


def backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous ranges of missing days per location, ready to backfill."""
    return coverage.backfill_ranges(raw_daily(spark, folder))


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more days that are hot for their location and month."""
    return heat.heat_waves(raw_daily(spark, folder))


def wind_rose_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Days per compass sector of the dominant wind, per location and month."""
    return reports.wind_rose_monthly(layers.silver_daily(raw_daily(spark, folder), fill_missing=False))


def weather_code_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Days per WMO weather code, per location and month."""
    return reports.weather_code_monthly(layers.silver_daily(raw_daily(spark, folder)))


def next_day_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's maximum temperature forecast one day ahead, beside the observed one."""
    days = forecast.with_history(forecast.daily_maxima(raw_daily(spark, folder)))
    path = work_dir(spark, "daily-maxima")
    days.write.parquet(path)
    return forecast.next_day_temperature(spark.read.schema(days.schema).parquet(path))


def year_on_year_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's months beside the same months a year earlier."""
    return yearly.year_on_year(raw_daily(spark, folder))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the landed tables, stating what each job
# returns. Tests run it against the same files and compare results. Columns
# stamped with the ingestion time are left out of the statements.
# ---------------------------------------------------------------------------

_STATE_CASE = (
    "CASE nome_uf "
    + " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in STATE_CODES.items())
    + " END"
)

def _silver_daily_sql(fill: bool) -> str:
    """Silver daily as a statement; `fill` turns missing measures into 0."""

    def measure(name: str) -> str:
        return f"coalesce({name}, 0) AS {name}" if fill else f"{name}"

    measures = ",\n    ".join(
        measure(c)
        for c in (
            "temp_max_c", "temp_min_c", "sensacao_termica_max_c", "sensacao_termica_min_c",
            "precipitacao_total_mm", "chuva_mm", "neve_mm", "vento_velocidade_max_kmh",
            "rajadas_vento_max_kmh", "vento_direcao_dominante_graus", "radiacao_solar_mj_m2",
        )
    )
    return f"""
SELECT data, codigo_ibge, municipio, uf, latitude, longitude,
       temp_max_c, temp_min_c, sensacao_termica_max_c, sensacao_termica_min_c,
       precipitacao_total_mm, chuva_mm, neve_mm, vento_velocidade_max_kmh,
       rajadas_vento_max_kmh, vento_direcao_dominante_graus, radiacao_solar_mj_m2,
       codigo_tempo_wmo,
       CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
       CAST(day(data) AS INTEGER) AS dia
FROM (
  SELECT
    CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(data AS DATE) END AS data,
    codigo_ibge, upper(nome) AS municipio, {_STATE_CASE} AS uf, latitude, longitude,
    {measures},
    CAST(trunc(codigo_tempo_wmo) AS INTEGER) AS codigo_tempo_wmo
  FROM clima_diario_bruto
)
"""


SILVER_DAILY_SQL = _silver_daily_sql(fill=True)

GOLD_DAILY_HISTORY_SQL = f"""
SELECT *,
  temp_max_c - temp_min_c AS amplitude_termica_c,
  (sensacao_termica_max_c + sensacao_termica_min_c) / 2 AS sensacao_termica_media_c,
  CASE WHEN chuva_mm > 0 THEN 1 ELSE 0 END AS teve_chuva,
  CASE WHEN precipitacao_total_mm <= 5 THEN 'baixa'
       WHEN precipitacao_total_mm <= 20 THEN 'moderada' ELSE 'alta' END AS classificacao_chuva,
  CASE WHEN temp_max_c < 18 THEN 'frio'
       WHEN temp_max_c BETWEEN 18 AND 30 THEN 'agradavel'
       WHEN temp_max_c > 30 AND temp_max_c <= 35 THEN 'quente'
       ELSE 'muito_quente' END AS classificacao_temperatura,
  radiacao_solar_mj_m2 * 0.2778 AS radiacao_solar_kwh_m2
FROM ({SILVER_DAILY_SQL})
"""

def _extremes_by(group: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({SILVER_DAILY_SQL}) WHERE data IS NOT NULL),
u AS (
  SELECT *, 'temp_max_maior' AS tipo_extremo, temp_max_c AS v,
         max(temp_max_c) OVER (PARTITION BY {group}) AS valor FROM s
  UNION ALL SELECT *, 'temp_min_menor', temp_min_c, min(temp_min_c) OVER (PARTITION BY {group}) FROM s
  UNION ALL SELECT *, 'chuva_maior', precipitacao_total_mm,
         max(precipitacao_total_mm) OVER (PARTITION BY {group}) FROM s
  UNION ALL SELECT *, 'vento_maior', vento_velocidade_max_kmh,
         max(vento_velocidade_max_kmh) OVER (PARTITION BY {group}) FROM s
  UNION ALL SELECT *, 'rajada_maior', rajadas_vento_max_kmh,
         max(rajadas_vento_max_kmh) OVER (PARTITION BY {group}) FROM s
  UNION ALL SELECT *, 'radiacao_maior', radiacao_solar_mj_m2,
         max(radiacao_solar_mj_m2) OVER (PARTITION BY {group}) FROM s
)
"""


GOLD_EXTREMES_SQL = _extremes_by("data") + """
SELECT data, codigo_ibge, municipio, uf, latitude, longitude, temp_max_c, temp_min_c,
       precipitacao_total_mm, vento_velocidade_max_kmh, rajadas_vento_max_kmh,
       radiacao_solar_mj_m2, ano, mes, dia, tipo_extremo, valor
FROM u WHERE v = valor
"""

STATE_EXTREMES_SQL = _extremes_by("uf, data") + """
SELECT uf, data, codigo_ibge, municipio, latitude, longitude, tipo_extremo, valor
FROM u WHERE v = valor
"""

MONTHLY_EXTREMES_SQL = _extremes_by("ano, mes") + """
SELECT ano, mes, tipo_extremo, valor, data, codigo_ibge, municipio, uf
FROM u WHERE v = valor
"""

EXTREMES_LEADERBOARD_SQL = f"""
WITH x AS ({GOLD_EXTREMES_SQL}),
d AS (SELECT DISTINCT data, tipo_extremo, codigo_ibge, municipio, uf FROM x),
h AS (SELECT data, tipo_extremo, count(DISTINCT codigo_ibge) AS holders FROM d GROUP BY ALL)
SELECT codigo_ibge, max(municipio) AS municipio, max(uf) AS uf, tipo_extremo,
       count(DISTINCT d.data) AS dias,
       count(DISTINCT CASE WHEN holders = 1 THEN d.data END) AS dias_exclusivos
FROM d JOIN h USING (data, tipo_extremo)
GROUP BY codigo_ibge, tipo_extremo
"""

MONTHLY_CITY_CLIMATE_SQL = f"""
SELECT codigo_ibge, max(municipio) AS municipio, max(uf) AS uf, ano, mes,
       count(*) AS dias, avg(temp_max_c) AS temp_max_media, avg(temp_min_c) AS temp_min_media,
       max(temp_max_c) AS temp_max_maior, min(temp_min_c) AS temp_min_menor,
       sum(chuva_mm) AS chuva_total, sum(precipitacao_total_mm) AS precipitacao_total,
       CAST(sum(teve_chuva) AS BIGINT) AS dias_com_chuva
FROM ({GOLD_DAILY_HISTORY_SQL}) WHERE data IS NOT NULL
GROUP BY codigo_ibge, ano, mes
"""

CLASS_COUNTS_MONTHLY_SQL = f"""
WITH h AS (SELECT * FROM ({GOLD_DAILY_HISTORY_SQL}) WHERE data IS NOT NULL)
SELECT codigo_ibge, ano, mes, 'chuva' AS classe_tipo, classificacao_chuva AS classe,
       count(*) AS dias FROM h GROUP BY ALL
UNION ALL
SELECT codigo_ibge, ano, mes, 'temperatura', classificacao_temperatura, count(*)
FROM h GROUP BY ALL
"""

SOLAR_ENERGY_MONTHLY_SQL = f"""
SELECT codigo_ibge, ano, mes, count(*) AS dias,
       sum(radiacao_solar_kwh_m2) AS energia_kwh_m2,
       sum(radiacao_solar_kwh_m2) / count(*) AS media_diaria_kwh_m2
FROM ({GOLD_DAILY_HISTORY_SQL}) WHERE data IS NOT NULL
GROUP BY codigo_ibge, ano, mes
"""

STATE_DAILY_SUMMARY_SQL = f"""
SELECT uf, data, count(DISTINCT codigo_ibge) AS locais, count(*) AS linhas,
       avg(temp_max_c) AS temp_max_media, max(temp_max_c) AS temp_max_maior,
       min(temp_min_c) AS temp_min_menor, avg(chuva_mm) AS chuva_media,
       count(DISTINCT CASE WHEN teve_chuva = 1 THEN codigo_ibge END) AS locais_com_chuva
FROM ({GOLD_DAILY_HISTORY_SQL}) WHERE data IS NOT NULL
GROUP BY uf, data
"""

LATEST_CONDITIONS_SQL = f"""
WITH h AS (SELECT * FROM ({GOLD_DAILY_HISTORY_SQL}) WHERE data IS NOT NULL)
SELECT codigo_ibge, data, municipio, uf, temp_max_c, temp_min_c, chuva_mm,
       classificacao_chuva, classificacao_temperatura
FROM h WHERE data = (SELECT max(data) FROM h AS i WHERE i.codigo_ibge = h.codigo_ibge)
"""

_SPELLS_SQL = """
WITH d AS (
  SELECT codigo_ibge, data, max(teve_chuva) AS wet
  FROM ({history}) WHERE data IS NOT NULL GROUP BY ALL
),
dry AS (
  SELECT codigo_ibge, data,
         date_diff('day', DATE '1970-01-01', data)
           - row_number() OVER (PARTITION BY codigo_ibge ORDER BY data) AS isl
  FROM d WHERE wet = {wet}
),
s AS (
  SELECT codigo_ibge, min(data) AS inicio, max(data) AS fim, count(*) AS n
  FROM dry GROUP BY codigo_ibge, isl
)
SELECT codigo_ibge, CAST(max(n) AS INTEGER) AS {length},
       arg_min(inicio, (-n, inicio)) AS inicio, arg_min(fim, (-n, inicio)) AS fim
FROM s GROUP BY codigo_ibge
"""

DRY_SPELLS_SQL = _SPELLS_SQL.format(history=GOLD_DAILY_HISTORY_SQL, wet=0, length="maior_seca_dias")
WET_SPELLS_SQL = _SPELLS_SQL.format(history=GOLD_DAILY_HISTORY_SQL, wet=1, length="maior_chuva_dias")

VALIDATE_DAILY_ROWS_SQL = f"""
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY codigo_ibge, data) AS copies FROM clima_diario_bruto
),
m AS (
  SELECT codigo_ibge, data, nome, nome_uf, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND try_cast(data AS DATE) IS NOT NULL, false) THEN 'data_invalida' END,
    CASE WHEN ({_STATE_CASE}) IS NULL THEN 'uf_desconhecida' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'sem_coordenadas' END,
    CASE WHEN temp_max_c IS NULL OR temp_min_c IS NULL OR sensacao_termica_max_c IS NULL
           OR sensacao_termica_min_c IS NULL OR precipitacao_total_mm IS NULL
           OR chuva_mm IS NULL OR neve_mm IS NULL OR vento_velocidade_max_kmh IS NULL
           OR rajadas_vento_max_kmh IS NULL OR vento_direcao_dominante_graus IS NULL
           OR radiacao_solar_mj_m2 IS NULL OR codigo_tempo_wmo IS NULL
         THEN 'medida_nula' END,
    CASE WHEN copies > 1 THEN 'chave_repetida' END], lambda x: x IS NOT NULL) AS motivos
  FROM r
)
SELECT * FROM m WHERE len(motivos) > 0
"""

DUPLICATE_KEYS_REPORT_SQL = """
SELECT codigo_ibge, data, sum(n)::BIGINT AS linhas, count(*) AS versoes, count(*) = 1 AS iguais
FROM (SELECT *, count(*) AS n FROM clima_diario_bruto GROUP BY ALL)
GROUP BY codigo_ibge, data HAVING sum(n) > 1
"""

_DAYS_SQL = """
SELECT DISTINCT codigo_ibge, CAST(data AS DATE) AS d FROM clima_diario_bruto
WHERE regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(data AS DATE) IS NOT NULL
"""

COVERAGE_GAPS_SQL = f"""
WITH days AS ({_DAYS_SQL}),
b AS (SELECT codigo_ibge, min(d) AS f, max(d) AS l FROM days GROUP BY ALL),
cal AS (
  SELECT codigo_ibge, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS data FROM b
)
SELECT codigo_ibge, data FROM cal
WHERE NOT EXISTS (SELECT 1 FROM days WHERE days.codigo_ibge = cal.codigo_ibge AND days.d = cal.data)
"""

BACKFILL_RANGES_SQL = f"""
WITH g AS ({COVERAGE_GAPS_SQL}),
n AS (
  SELECT codigo_ibge, data,
         date_diff('day', DATE '1970-01-01', data)
           - row_number() OVER (PARTITION BY codigo_ibge ORDER BY data) AS isl
  FROM g
)
SELECT codigo_ibge, min(data) AS inicio, max(data) AS fim, CAST(count(*) AS INTEGER) AS dias
FROM n GROUP BY codigo_ibge, isl
"""

WIND_ROSE_MONTHLY_SQL = f"""
SELECT codigo_ibge, ano, mes,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][
         CAST(floor(((vento_direcao_dominante_graus + 22.5) % 360 + 360) % 360 / 45) AS INTEGER) + 1
       ] AS setor,
       count(*) AS dias, avg(vento_velocidade_max_kmh) AS vento_medio_kmh
FROM (
  SELECT CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_cast(data AS DATE) END AS d,
         codigo_ibge, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
         vento_direcao_dominante_graus, vento_velocidade_max_kmh
  FROM clima_diario_bruto
)
WHERE d IS NOT NULL AND vento_direcao_dominante_graus IS NOT NULL
GROUP BY ALL
"""

WEATHER_CODE_MONTHLY_SQL = f"""
SELECT codigo_ibge, ano, mes, codigo_tempo_wmo, count(*) AS dias
FROM ({SILVER_DAILY_SQL}) WHERE data IS NOT NULL AND codigo_tempo_wmo IS NOT NULL
GROUP BY ALL
"""

# Exact for locations without differing copies of a day; where copies of a day
# differ, their order inside the frames is not determined.
GOLD_TRENDS_SQL = f"""
WITH b AS (
  SELECT data, codigo_ibge, municipio, uf, latitude, longitude, temp_max_c, temp_min_c,
         precipitacao_total_mm, chuva_mm, radiacao_solar_mj_m2, ano, mes, dia,
         (temp_max_c + temp_min_c) / 2 AS temp_media
  FROM ({GOLD_DAILY_HISTORY_SQL})
)
SELECT *,
  avg(temp_media) OVER w7 AS media_movel_7d_temp,
  avg(temp_media) OVER w30 AS media_movel_30d_temp,
  avg(temp_media) OVER w7 - avg(temp_media) OVER w30 AS tendencia_temp,
  sum(chuva_mm) OVER w7 AS chuva_7d,
  sum(chuva_mm) OVER w30 AS chuva_30d,
  sum(chuva_mm) OVER (PARTITION BY codigo_ibge, ano, mes) AS chuva_mes_total,
  avg(radiacao_solar_mj_m2) OVER w7 AS radiacao_7d,
  temp_media - avg(temp_media) OVER w30 AS anomalia_temp,
  chuva_mm - sum(chuva_mm) OVER w30 / 30 AS anomalia_chuva
FROM b
WINDOW w7 AS (PARTITION BY codigo_ibge ORDER BY data NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY codigo_ibge ORDER BY data NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

GUST_ALERTS_DAILY_SQL = """
WITH d AS (
  SELECT codigo_ibge, CAST(data AS DATE) AS data, max(rajadas_vento_max_kmh) AS rajada_max_kmh
  FROM clima_diario_bruto
  WHERE regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(data AS DATE) IS NOT NULL
  GROUP BY ALL
),
f AS (
  SELECT *, CASE WHEN rajada_max_kmh >= 60 THEN 1 ELSE 0 END AS alert FROM d
)
SELECT codigo_ibge, data, rajada_max_kmh,
       CAST(sum(alert) OVER (PARTITION BY codigo_ibge ORDER BY data
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS alertas_30d
FROM f QUALIFY alert = 1
"""

# Silver with nulls kept, then the history derivations, null when their input is null.
_SILVER_DAILY_NULLS_SQL = _silver_daily_sql(fill=False)

GOLD_DAILY_HISTORY_NULLS_KEPT_SQL = f"""
SELECT *,
  temp_max_c - temp_min_c AS amplitude_termica_c,
  (sensacao_termica_max_c + sensacao_termica_min_c) / 2 AS sensacao_termica_media_c,
  CASE WHEN chuva_mm > 0 THEN 1 WHEN chuva_mm IS NOT NULL THEN 0 END AS teve_chuva,
  CASE WHEN precipitacao_total_mm <= 5 THEN 'baixa'
       WHEN precipitacao_total_mm <= 20 THEN 'moderada'
       WHEN precipitacao_total_mm IS NOT NULL THEN 'alta' END AS classificacao_chuva,
  CASE WHEN temp_max_c < 18 THEN 'frio'
       WHEN temp_max_c BETWEEN 18 AND 30 THEN 'agradavel'
       WHEN temp_max_c > 30 AND temp_max_c <= 35 THEN 'quente'
       WHEN temp_max_c IS NOT NULL THEN 'muito_quente' END AS classificacao_temperatura,
  radiacao_solar_mj_m2 * 0.2778 AS radiacao_solar_kwh_m2
FROM ({_SILVER_DAILY_NULLS_SQL})
"""

STATE_MONTHLY_CLIMATE_SQL = f"""
SELECT uf, ano, mes, count(DISTINCT codigo_ibge) AS locais, count(*) AS linhas,
       avg(temp_max_c) AS temp_max_media, max(temp_max_c) AS temp_max_maior,
       min(temp_min_c) AS temp_min_menor, sum(chuva_mm) AS chuva_total,
       sum(teve_chuva) / count(teve_chuva) AS fracao_dias_chuva
FROM ({GOLD_DAILY_HISTORY_NULLS_KEPT_SQL}) WHERE data IS NOT NULL
GROUP BY uf, ano, mes
"""

YEAR_ON_YEAR_CLIMATE_SQL = """
WITH d AS (
  SELECT codigo_ibge, try_cast(data AS DATE) AS dia, max(temp_max_c) AS t, max(chuva_mm) AS c
  FROM clima_diario_bruto WHERE regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY ALL HAVING dia IS NOT NULL AND t IS NOT NULL AND c IS NOT NULL
)
SELECT a.codigo_ibge, CAST(year(a.dia) AS INTEGER) AS ano, CAST(month(a.dia) AS INTEGER) AS mes, count(*) AS dias,
       avg(a.t) AS temp_max_media, avg(b.t) AS temp_max_media_anterior, sum(a.c) AS chuva_total, sum(b.c) AS chuva_total_anterior
FROM d a JOIN d b ON a.codigo_ibge = b.codigo_ibge AND year(a.dia) = year(b.dia) + 1
  AND month(a.dia) = month(b.dia) AND day(a.dia) = day(b.dia)
GROUP BY ALL
"""

#: What the forecast is measured against: observed values and those of the day before.
NEXT_DAY_OBSERVED_SQL = """
WITH d AS (
  SELECT codigo_ibge, CAST(data AS DATE) AS data, max(temp_max_c) AS observado FROM clima_diario_bruto
  WHERE temp_max_c IS NOT NULL GROUP BY ALL
)
SELECT a.*, b.observado AS persistencia FROM d a JOIN d b ON a.codigo_ibge = b.codigo_ibge AND a.data = b.data + 1
WHERE a.data >= DATE '2025-09-01'
"""

HEAT_WAVES_SQL = """
WITH days AS (
    SELECT codigo_ibge, try_cast(data AS DATE) AS dia, max(temp_max_c) AS maior
    FROM clima_diario_bruto
    WHERE regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(data AS DATE) IS NOT NULL
    GROUP BY ALL HAVING max(temp_max_c) IS NOT NULL
), limits AS (
    SELECT codigo_ibge, month(dia) AS mes, list_sort(list(maior)) AS sorted FROM days GROUP BY ALL
), hot AS (
    SELECT d.codigo_ibge, dia, maior, sorted[(len(sorted) * 9 + 9) // 10] AS limite
    FROM days d JOIN limits l ON d.codigo_ibge = l.codigo_ibge AND month(dia) = mes
    WHERE maior > sorted[(len(sorted) * 9 + 9) // 10]
), marked AS (
    SELECT *, dia - CAST(row_number() OVER (PARTITION BY codigo_ibge ORDER BY dia) AS INTEGER) AS onda FROM hot
)
SELECT codigo_ibge, min(dia) AS inicio, max(dia) AS fim, CAST(count(*) AS INTEGER) AS dias,
    max(maior) AS pico_c, avg(maior - limite) AS excesso_medio_c
FROM marked GROUP BY codigo_ibge, onda HAVING count(*) >= 3
"""
