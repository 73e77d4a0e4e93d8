"""Declared schemas and column lists for every layer of the weather tables.

Every boundary of the pipeline reads or writes with one of these schemas, so a
file whose physical types drift (an integer weather code, a missing column) is
cast into shape instead of changing the tables downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve daily measures, in table order. The first eleven are zero-filled
# in silver; the weather code is an integer and keeps its nulls.
DAILY_MEASURES = [
    "temp_max_c",
    "temp_min_c",
    "sensacao_termica_max_c",
    "sensacao_termica_min_c",
    "precipitacao_total_mm",
    "chuva_mm",
    "neve_mm",
    "vento_velocidade_max_kmh",
    "rajadas_vento_max_kmh",
    "vento_direcao_dominante_graus",
    "radiacao_solar_mj_m2",
    "codigo_tempo_wmo",
]
DAILY_FILLED = DAILY_MEASURES[:-1]

# The four hourly measures, in table order; all are zero-filled in silver.
HOURLY_MEASURES = [
    "temperatura_c",
    "umidade_relativa",
    "precipitacao_mm",
    "velocidade_vento_ms",
]

# API variable names of the daily payload, paired with the column each lands in.
DAILY_API_NAMES = {
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "apparent_temperature_max": "sensacao_termica_max_c",
    "apparent_temperature_min": "sensacao_termica_min_c",
    "precipitation_sum": "precipitacao_total_mm",
    "rain_sum": "chuva_mm",
    "snowfall_sum": "neve_mm",
    "windspeed_10m_max": "vento_velocidade_max_kmh",
    "windgusts_10m_max": "rajadas_vento_max_kmh",
    "winddirection_10m_dominant": "vento_direcao_dominante_graus",
    "shortwave_radiation_sum": "radiacao_solar_mj_m2",
    "weathercode": "codigo_tempo_wmo",
}

# API variable names of the hourly payload, paired with the column each lands in.
HOURLY_API_NAMES = {
    "temperature_2m": "temperatura_c",
    "relative_humidity_2m": "umidade_relativa",
    "precipitation": "precipitacao_mm",
    "wind_speed_10m": "velocidade_vento_ms",
}


_TYPES = {
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable StructType from flat `name TYPE, ...` text (usable before a session exists)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


LOCATIONS = _struct(
    "codigo_ibge BIGINT, nome STRING, nome_uf STRING, latitude DOUBLE, longitude DOUBLE"
)

RAW_DAILY = _struct(
    "data STRING, "
    + ", ".join(f"{c} DOUBLE" for c in DAILY_MEASURES)
    + ", codigo_ibge BIGINT, nome STRING, nome_uf STRING, latitude DOUBLE,"
    " longitude DOUBLE, date STRING"
)

RAW_HOURLY = _struct(
    "data_hora STRING, municipio STRING, uf STRING, latitude DOUBLE, longitude DOUBLE, "
    + ", ".join(f"{c} DOUBLE" for c in HOURLY_MEASURES)
    + ", date STRING"
)

RESPONSES = _struct(
    "resposta_id BIGINT, execucao_id BIGINT, modo STRING, grao STRING, endpoint STRING,"
    " codigo_ibge BIGINT, latitude DOUBLE, longitude DOUBLE, data_pedida STRING,"
    " tentativa INT, status_http INT, erro STRING, corpo STRING, recebido_em TIMESTAMP"
)

LEDGER = _struct("feed STRING, last_date STRING")

BRONZE_DAILY_COLUMNS = (
    ["data", "codigo_ibge", "municipio", "uf", "latitude", "longitude"]
    + DAILY_MEASURES
    + ["ingested_at"]
)
BRONZE_HOURLY_COLUMNS = (
    ["data_hora", "municipio", "uf", "latitude", "longitude"]
    + HOURLY_MEASURES
    + ["ingested_at"]
)

BRONZE_DAILY = _struct(
    ", ".join(f"{c} STRING" for c in BRONZE_DAILY_COLUMNS[:-1]) + ", ingested_at TIMESTAMP"
)
BRONZE_HOURLY = _struct(
    ", ".join(f"{c} STRING" for c in BRONZE_HOURLY_COLUMNS[:-1]) + ", ingested_at TIMESTAMP"
)

SILVER_DAILY_COLUMNS = (
    ["data", "codigo_ibge", "municipio", "uf", "latitude", "longitude"]
    + DAILY_MEASURES
    + ["ano", "mes", "dia", "ingested_at"]
)
SILVER_HOURLY_COLUMNS = (
    ["data_hora", "municipio", "uf", "latitude", "longitude"]
    + HOURLY_MEASURES
    + ["ano", "mes", "dia", "ingested_at"]
)

GOLD_HISTORY_EXTRA = [
    "amplitude_termica_c",
    "sensacao_termica_media_c",
    "teve_chuva",
    "classificacao_chuva",
    "classificacao_temperatura",
    "radiacao_solar_kwh_m2",
]
GOLD_HISTORY_COLUMNS = (
    ["data", "codigo_ibge", "municipio", "uf", "latitude", "longitude"]
    + DAILY_MEASURES
    + GOLD_HISTORY_EXTRA
    + ["ano", "mes", "dia", "ingested_at"]
)

EXTREMES_BASE_COLUMNS = [
    "data",
    "codigo_ibge",
    "municipio",
    "uf",
    "latitude",
    "longitude",
    "temp_max_c",
    "temp_min_c",
    "precipitacao_total_mm",
    "vento_velocidade_max_kmh",
    "rajadas_vento_max_kmh",
    "radiacao_solar_mj_m2",
    "ano",
    "mes",
    "dia",
    "ingested_at",
]
EXTREMES_COLUMNS = EXTREMES_BASE_COLUMNS + ["tipo_extremo", "valor"]

TRENDS_BASE_COLUMNS = [
    "data",
    "codigo_ibge",
    "municipio",
    "uf",
    "latitude",
    "longitude",
    "temp_max_c",
    "temp_min_c",
    "precipitacao_total_mm",
    "chuva_mm",
    "radiacao_solar_mj_m2",
    "ano",
    "mes",
    "dia",
    "ingested_at",
]
TRENDS_METRICS = [
    "temp_media",
    "media_movel_7d_temp",
    "media_movel_30d_temp",
    "tendencia_temp",
    "chuva_7d",
    "chuva_30d",
    "chuva_mes_total",
    "radiacao_7d",
    "anomalia_temp",
    "anomalia_chuva",
]
TRENDS_COLUMNS = TRENDS_BASE_COLUMNS + TRENDS_METRICS

GOLD_HOURLY_COLUMNS = [
    "data_hora",
    "data",
    "municipio",
    "uf",
    "latitude",
    "longitude",
] + HOURLY_MEASURES + [
    "ano",
    "mes",
    "dia",
    "ingested_at",
    "hora",
    "periodo_dia",
    "teve_chuva",
    "classificacao_temperatura",
]
