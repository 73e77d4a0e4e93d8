"""Jobs over the hourly feed, the location list, and daily/hourly reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa.operators import bronze, coverage, dedup, hourly, identity, quality, rain
from garoa.plans import layers
from garoa.functions.states import STATE_CODES
from garoa.jobs import daily
from garoa.session import work_dir
from garoa.sources.tables import locations, raw_daily, raw_hourly


def bronze_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hourly rows as the all-text bronze table (batch form of the stream)."""
    return bronze.bronze_hourly(raw_hourly(spark, folder))


def silver_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised, zero-filled hourly rows; nothing dropped."""
    return layers.silver_hourly(raw_hourly(spark, folder))


def gold_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Silver hourly rows with day, hour, period, rain flag and temperature class."""
    return layers.gold_hourly(raw_hourly(spark, folder))


def silver_hourly_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Silver hourly with one row per (municipio, uf, data_hora), the last ingested."""
    return dedup.silver_hourly_latest(layers.silver_hourly(raw_hourly(spark, folder)))


def hourly_period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, day and period of the day: temperature, humidity, rain and wind."""
    return hourly.hourly_period_profile(layers.gold_hourly(raw_hourly(spark, folder)))


def hourly_temp_class_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in each hourly temperature class per location and day."""
    return hourly.hourly_temp_class_hours(layers.gold_hourly(raw_hourly(spark, folder)))


def daily_from_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Daily extremes, rain and humidity per location derived from the hourly rows."""
    return hourly.daily_from_hourly(layers.silver_hourly(raw_hourly(spark, folder)))


def daily_hourly_rain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily precipitation reconciled against summed hourly precipitation."""
    days = hourly.daily_from_hourly(layers.silver_hourly(raw_hourly(spark, folder)))
    return hourly.daily_hourly_rain_check(layers.silver_daily(raw_daily(spark, folder)), days)


def validate_hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hourly rows that break the silver rules' assumptions, written to a quarantine table."""
    flagged = quality.validate_hourly_rows(raw_hourly(spark, folder))
    return quality.write_quarantine(flagged, work_dir(spark, "quarantine-hourly"))


def hourly_incomplete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Location-days of the hourly feed missing some of the 24 hours."""
    return coverage.hourly_incomplete_days(raw_hourly(spark, folder))


def reporting_cities_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct locations reporting hourly data per state text and day."""
    return hourly.reporting_cities_approx(raw_hourly(spark, folder))


def hourly_city_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by several listed locations, ambiguous for the id-less hourly rows."""
    return quality.hourly_city_key_conflicts(locations(spark, folder))


def unmapped_states(spark: SparkSession, folder: str) -> DataFrame:
    """State texts of the location list that map to no state code."""
    return quality.unmapped_states(locations(spark, folder))



def rain_events_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's rain events with start, end, total and peak."""
    return rain.rain_events(raw_hourly(spark, folder))


def hourly_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw hourly row with the id of the one listed location that fits its name and state."""
    return identity.hourly_location_ids(raw_hourly(spark, folder), locations(spark, folder))

# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the landed tables, stating what each job
# returns. Columns stamped with the ingestion time are left out.
# ---------------------------------------------------------------------------

_STATE_CASE = (
    "CASE uf "
    + " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in STATE_CODES.items())
    + " END"
)
_HOUR_OK = (
    "coalesce(regexp_full_match(data_hora, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')"
    " AND try_cast(data_hora AS TIMESTAMP) IS NOT NULL, false)"
)

SILVER_HOURLY_SQL = f"""
SELECT data_hora, municipio, uf, latitude, longitude,
       temperatura_c, umidade_relativa, precipitacao_mm, velocidade_vento_ms,
       CAST(year(data_hora) AS INTEGER) AS ano, CAST(month(data_hora) AS INTEGER) AS mes,
       CAST(day(data_hora) AS INTEGER) AS dia
FROM (
  SELECT try_cast(data_hora AS TIMESTAMP) AS data_hora, upper(municipio) AS municipio,
         {_STATE_CASE} AS uf, latitude, longitude,
         coalesce(temperatura_c, 0) AS temperatura_c,
         coalesce(umidade_relativa, 0) AS umidade_relativa,
         coalesce(precipitacao_mm, 0) AS precipitacao_mm,
         coalesce(velocidade_vento_ms, 0) AS velocidade_vento_ms
  FROM clima_horario_bruto
)
"""

GOLD_HOURLY_SQL = f"""
SELECT data_hora, CAST(data_hora AS DATE) AS data, municipio, uf, latitude, longitude,
       temperatura_c, umidade_relativa, precipitacao_mm, velocidade_vento_ms, ano, mes, dia,
       CAST(hour(data_hora) AS INTEGER) AS hora,
       CASE WHEN hour(data_hora) BETWEEN 5 AND 11 THEN 'manha'
            WHEN hour(data_hora) BETWEEN 12 AND 17 THEN 'tarde'
            WHEN hour(data_hora) BETWEEN 18 AND 23 THEN 'noite' ELSE 'madrugada' END AS periodo_dia,
       CASE WHEN precipitacao_mm > 0 THEN 1 ELSE 0 END AS teve_chuva,
       CASE WHEN temperatura_c < 15 THEN 'frio'
            WHEN temperatura_c BETWEEN 15 AND 25 THEN 'agradavel'
            WHEN temperatura_c > 25 AND temperatura_c <= 32 THEN 'quente'
            ELSE 'muito_quente' END AS classificacao_temperatura
FROM ({SILVER_HOURLY_SQL})
"""

HOURLY_PERIOD_PROFILE_SQL = f"""
SELECT municipio, uf, data, periodo_dia, count(*) AS horas, avg(temperatura_c) AS temp_media,
       avg(umidade_relativa) AS umidade_media, CAST(sum(teve_chuva) AS BIGINT) AS horas_com_chuva,
       sum(precipitacao_mm) AS precipitacao_total, max(velocidade_vento_ms) AS vento_maximo
FROM ({GOLD_HOURLY_SQL}) GROUP BY ALL
"""

HOURLY_TEMP_CLASS_HOURS_SQL = f"""
SELECT municipio, uf, data, classificacao_temperatura, count(*) AS horas
FROM ({GOLD_HOURLY_SQL}) GROUP BY ALL
"""

DAILY_FROM_HOURLY_SQL = f"""
SELECT municipio, uf, CAST(data_hora AS DATE) AS data, count(DISTINCT data_hora) AS horas,
       max(temperatura_c) AS temp_max, min(temperatura_c) AS temp_min,
       sum(precipitacao_mm) AS precipitacao_total, avg(umidade_relativa) AS umidade_media
FROM (SELECT DISTINCT * FROM ({SILVER_HOURLY_SQL}) WHERE data_hora IS NOT NULL)
GROUP BY ALL
"""

DAILY_HOURLY_RAIN_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({daily.SILVER_DAILY_SQL}) WHERE data IS NOT NULL),
h AS ({DAILY_FROM_HOURLY_SQL})
SELECT d.codigo_ibge, d.municipio, d.uf, d.data, d.precipitacao_total_mm AS precip_diaria,
       h.precipitacao_total AS precip_horaria,
       d.precipitacao_total_mm - h.precipitacao_total AS diferenca_mm, h.horas
FROM d JOIN h ON d.municipio = h.municipio AND d.uf = h.uf AND d.data = h.data
"""

VALIDATE_HOURLY_ROWS_SQL = f"""
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY municipio, uf, data_hora) AS copies
  FROM clima_horario_bruto
),
m AS (
  SELECT data_hora, municipio, uf, list_filter([
    CASE WHEN NOT {_HOUR_OK} THEN 'data_hora_invalida' END,
    CASE WHEN ({_STATE_CASE}) IS NULL THEN 'uf_desconhecida' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'sem_coordenadas' END,
    CASE WHEN temperatura_c IS NULL OR umidade_relativa IS NULL OR precipitacao_mm IS NULL
           OR velocidade_vento_ms IS NULL THEN 'medida_nula' END,
    CASE WHEN copies > 1 THEN 'chave_repetida' END], lambda x: x IS NOT NULL) AS motivos
  FROM r
)
SELECT * FROM m WHERE len(motivos) > 0
"""

HOURLY_INCOMPLETE_DAYS_SQL = f"""
WITH h AS (
  SELECT DISTINCT municipio, uf, CAST(try_cast(data_hora AS TIMESTAMP) AS DATE) AS data,
         CAST(hour(try_cast(data_hora AS TIMESTAMP)) AS INTEGER) AS hr
  FROM clima_horario_bruto WHERE {_HOUR_OK}
)
SELECT municipio, uf, data, CAST(count(*) AS INTEGER) AS horas,
       list_filter(range(0, 24), lambda x: NOT list_contains(list(hr), x))::INTEGER[] AS faltantes
FROM h GROUP BY municipio, uf, data HAVING count(*) < 24
"""

HOURLY_CITY_KEY_CONFLICTS_SQL = """
SELECT upper(regexp_replace(nome, '^\\s+|\\s+$', '', 'g')) AS nome_normalizado,
       count(DISTINCT codigo_ibge) AS locais,
       list_sort(list_distinct(list(nome_uf) FILTER (WHERE nome_uf IS NOT NULL))) AS ufs
FROM municipios GROUP BY 1 HAVING count(DISTINCT codigo_ibge) >= 2
"""

UNMAPPED_STATES_SQL = f"""
SELECT nome_uf, count(*) AS locais FROM municipios
WHERE ({daily._STATE_CASE}) IS NULL GROUP BY nome_uf
"""

RAIN_EVENTS_HOURLY_SQL = """
WITH h AS (
  SELECT municipio, uf, try_strptime(data_hora, '%Y-%m-%dT%H:%M') AS hora, max(precipitacao_mm) AS mm
  FROM clima_horario_bruto
  WHERE precipitacao_mm > 0 AND regexp_full_match(data_hora, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
  GROUP BY ALL
),
g AS (SELECT *, coalesce(hora - lag(hora) OVER w > INTERVAL 6 HOUR, true) AS novo FROM h WHERE hora IS NOT NULL
      WINDOW w AS (PARTITION BY municipio, uf ORDER BY hora)),
e AS (SELECT *, sum(CAST(novo AS INTEGER)) OVER (PARTITION BY municipio, uf ORDER BY hora) AS evento FROM g)
SELECT municipio, uf, min(hora) AS inicio, max(hora) AS fim, count(*) AS horas_com_chuva,
       sum(mm) AS precipitacao_total, max(mm) AS pico_mm
FROM e GROUP BY municipio, uf, evento
"""

HOURLY_LOCATION_IDS_SQL = """
WITH n AS (SELECT nome, nome_uf, count(*) AS n, min(codigo_ibge) AS id FROM municipios GROUP BY ALL)
SELECT CASE WHEN n = 1 THEN id END AS codigo_ibge, coalesce(n, 0) AS candidatos, data_hora, municipio, uf,
       temperatura_c, umidade_relativa, precipitacao_mm, velocidade_vento_ms
FROM clima_horario_bruto LEFT JOIN n ON municipio = nome AND uf IS NOT DISTINCT FROM nome_uf
"""
