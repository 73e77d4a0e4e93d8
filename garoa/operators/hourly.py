"""Reports over the hourly feed and its reconciliation with the daily feed.

Hourly rows carry no location id, so a location is (municipio, uf) and a null
uf is a value of its own; `groupBy` already groups nulls together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garoa import schemas
from garoa.functions.calendar import parse_local_hour, valid_local_hour


def hourly_period_profile(gold_hourly: DataFrame) -> DataFrame:
    """Per location, day and period: mean temperature and humidity, rainy hours, rain, peak wind."""
    return gold_hourly.groupBy("municipio", "uf", "data", "periodo_dia").agg(
        F.count("*").alias("horas"),
        F.avg("temperatura_c").alias("temp_media"),
        F.avg("umidade_relativa").alias("umidade_media"),
        F.sum("teve_chuva").cast("bigint").alias("horas_com_chuva"),
        F.sum("precipitacao_mm").alias("precipitacao_total"),
        F.max("velocidade_vento_ms").alias("vento_maximo"),
    )


def hourly_temp_class_hours(gold_hourly: DataFrame) -> DataFrame:
    """Hours spent in each hourly temperature class per location and day."""
    return gold_hourly.groupBy("municipio", "uf", "data", "classificacao_temperatura").agg(
        F.count("*").alias("horas")
    )


def daily_from_hourly(silver_hourly: DataFrame) -> DataFrame:
    """Daily temperature extremes, rain and humidity per location, derived from the hours.

    Exact repeats (ingested_at aside) count once: rows are first reduced to
    their distinct contents, then grouped per day. Distinct hours are counted
    with a per-day set of timestamps, bounded by the minutes of a day, so no
    COUNT(DISTINCT) expansion is needed. Both steps share one shuffle by location
    and day, in which the hours of a day stay together and compress well.
    """
    derived = ("ano", "mes", "dia", "ingested_at")  # the first three follow from data_hora
    cols = [c for c in schemas.SILVER_HOURLY_COLUMNS if c not in derived]
    distinct = (
        silver_hourly.where(F.col("data_hora").isNotNull())
        .select(*cols, F.col("data_hora").cast("date").alias("data"))
        .repartition("municipio", "uf", "data")
        .distinct()
    )
    return distinct.groupBy("municipio", "uf", "data").agg(
        F.size(F.collect_set("data_hora")).cast("bigint").alias("horas"),
        F.max("temperatura_c").alias("temp_max"),
        F.min("temperatura_c").alias("temp_min"),
        F.sum("precipitacao_mm").alias("precipitacao_total"),
        F.avg("umidade_relativa").alias("umidade_media"),
    )


def daily_hourly_rain_check(silver_daily: DataFrame, hourly_days: DataFrame) -> DataFrame:
    """Daily precipitation against summed hourly precipitation, per location and day.

    Daily rows are taken once per distinct content (ingested_at aside); names
    and states must match exactly and a null state matches nothing. They are dealt
    by location and day, as the hourly days are, so the join needs no shuffle of its own.
    """
    derived = ("ano", "mes", "dia", "ingested_at")  # the first three follow from data
    cols = [c for c in schemas.SILVER_DAILY_COLUMNS if c not in derived]
    daily = (
        silver_daily.where(F.col("data").isNotNull())
        .select(*cols)
        .repartition("municipio", "uf", "data")
        .distinct()
        .select("codigo_ibge", "municipio", "uf", "data", "precipitacao_total_mm")
    )
    return daily.join(hourly_days, ["municipio", "uf", "data"]).select(
        "codigo_ibge",
        "municipio",
        "uf",
        "data",
        F.col("precipitacao_total_mm").alias("precip_diaria"),
        F.col("precipitacao_total").alias("precip_horaria"),
        (F.col("precipitacao_total_mm") - F.col("precipitacao_total")).alias("diferenca_mm"),
        "horas",
    )


def reporting_cities_approx(raw_hourly: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct location names reporting per state text and day.

    A HyperLogLog++ sketch per group (`approx_count_distinct`) merges map-side,
    so memory per group is fixed; `rsd` is the target relative standard error.
    """
    ts = parse_local_hour("data_hora")
    return (
        raw_hourly.where(valid_local_hour("data_hora"))
        .groupBy("uf", ts.cast("date").alias("data"))
        .agg(F.approx_count_distinct("municipio", rsd).alias("locais"))
    )
