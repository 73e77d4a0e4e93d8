"""Silver layer: typed, normalised and zero-filled rows.

Silver drops and deduplicates nothing: one row per bronze row. Casts are
`try_cast`, so malformed text becomes null instead of failing the stream.
Missing measures become 0 (the published behaviour); `fill_missing=False`
keeps them null for the bias-free variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from garoa import schemas
from garoa.functions.calendar import calendar_parts, parse_day, parse_local_hour
from garoa.functions.states import state_code


def _typed(df: DataFrame, name: str, target: T.DataType) -> Column:
    """The column as `target`: kept as is when already of that type, else `try_cast`.

    Bronze holds text, but the same rules also run straight on typed raw rows
    (a batch rebuild), where a text round trip would only burn CPU: the JVM
    renders doubles so that they read back to the same value.
    """
    if df.schema[name].dataType == target:
        return F.col(name)
    return F.col(name).try_cast(target)


def _measure(df: DataFrame, name: str, fill_missing: bool) -> Column:
    value = _typed(df, name, T.DoubleType())
    return (F.coalesce(value, F.lit(0.0)) if fill_missing else value).alias(name)


def weather_code(c: Column | str) -> Column:
    """Weather code read through its number, so '61.0' gives 61; junk gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("double").try_cast("int")


def silver_daily(bronze: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Bronze daily -> silver daily (22 columns), one row per input row.

    Accepts the all-text bronze table or a typed frame with the same column names.
    """
    typed = bronze.select(
        parse_day("data").alias("data"),
        _typed(bronze, "codigo_ibge", T.LongType()).alias("codigo_ibge"),
        F.upper("municipio").alias("municipio"),
        state_code("uf").alias("uf"),
        _typed(bronze, "latitude", T.DoubleType()).alias("latitude"),
        _typed(bronze, "longitude", T.DoubleType()).alias("longitude"),
        *[_measure(bronze, c, fill_missing) for c in schemas.DAILY_FILLED],
        weather_code("codigo_tempo_wmo").alias("codigo_tempo_wmo"),
        F.col("ingested_at"),
    )
    ano, mes, dia = calendar_parts("data")
    return typed.select(
        *schemas.SILVER_DAILY_COLUMNS[:-4],
        ano.alias("ano"),
        mes.alias("mes"),
        dia.alias("dia"),
        "ingested_at",
    )


def silver_hourly(bronze: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Bronze hourly -> silver hourly (13 columns), one row per input row.

    Accepts the all-text bronze table or a typed frame with the same column names.
    """
    typed = bronze.select(
        parse_local_hour("data_hora").alias("data_hora"),
        F.upper("municipio").alias("municipio"),
        state_code("uf").alias("uf"),
        _typed(bronze, "latitude", T.DoubleType()).alias("latitude"),
        _typed(bronze, "longitude", T.DoubleType()).alias("longitude"),
        *[_measure(bronze, c, fill_missing) for c in schemas.HOURLY_MEASURES],
        F.col("ingested_at"),
    )
    ano, mes, dia = calendar_parts("data_hora")
    return typed.select(
        *schemas.SILVER_HOURLY_COLUMNS[:-4],
        ano.alias("ano"),
        mes.alias("mes"),
        dia.alias("dia"),
        "ingested_at",
    )
