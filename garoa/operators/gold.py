"""Gold row-level enrichments: daily history and hourly analytics.

Both are narrow projections (no shuffle), so they stream as well as they batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garoa import schemas
from garoa.functions.classes import (
    day_period,
    rain_class,
    rain_flag,
    temp_class_daily,
    temp_class_hourly,
)

# MJ/m² -> kWh/m² as published (0.2778 rather than 1/3.6).
SOLAR_KWH_FACTOR = 0.2778


def gold_daily_history(silver: DataFrame) -> DataFrame:
    """Silver daily + thermal range, mean apparent temperature, rain flag, classes, kWh/m².

    The rain flag reads `chuva_mm` while the rain class reads the precipitation
    total. With zero-filled silver a missing maximum is 'frio' and a dry day
    'baixa'; with null-keeping silver those derivations are null instead.
    """
    return silver.select(
        *schemas.GOLD_HISTORY_COLUMNS[:18],
        (F.col("temp_max_c") - F.col("temp_min_c")).alias("amplitude_termica_c"),
        ((F.col("sensacao_termica_max_c") + F.col("sensacao_termica_min_c")) / 2).alias(
            "sensacao_termica_media_c"
        ),
        rain_flag("chuva_mm").alias("teve_chuva"),
        rain_class("precipitacao_total_mm").alias("classificacao_chuva"),
        temp_class_daily("temp_max_c").alias("classificacao_temperatura"),
        (F.col("radiacao_solar_mj_m2") * F.lit(SOLAR_KWH_FACTOR)).alias("radiacao_solar_kwh_m2"),
        "ano",
        "mes",
        "dia",
        "ingested_at",
    )


def gold_hourly(silver: DataFrame) -> DataFrame:
    """Silver hourly + day, hour, period of the day, rain flag and hourly temperature class.

    `data_hora` is TIMESTAMP_NTZ, so the day and hour are wall-clock values that
    no session time zone can shift.
    """
    hour = F.hour("data_hora")
    return silver.select(
        "data_hora",
        F.col("data_hora").cast("date").alias("data"),
        "municipio",
        "uf",
        "latitude",
        "longitude",
        *schemas.HOURLY_MEASURES,
        "ano",
        "mes",
        "dia",
        "ingested_at",
        hour.alias("hora"),
        day_period(hour).alias("periodo_dia"),
        rain_flag("precipitacao_mm").alias("teve_chuva"),
        temp_class_hourly("temperatura_c").alias("classificacao_temperatura"),
    )
