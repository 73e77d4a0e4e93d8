"""Comparing a location's months with the same months a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garoa.functions.calendar import parse_day


def year_on_year(raw: DataFrame) -> DataFrame:
    """Temperature and rain of each month and of the same month a year earlier, over days known in both.

    Each day also stands for itself a year later, so both years meet by grouping
    and no join is needed. 29 February has no counterpart. A day without a known
    temperature or rain is left out.
    """
    days = (
        raw.select("codigo_ibge", parse_day("data").alias("data"), "temp_max_c", "chuva_mm")
        .where("data IS NOT NULL")
        .groupBy("codigo_ibge", "data")
        .agg(F.max("temp_max_c").alias("temp"), F.max("chuva_mm").alias("chuva"))
        .where("temp IS NOT NULL AND chuva IS NOT NULL")
    )
    values = F.struct("temp", "chuva")
    leap_day = (F.month("data") == 2) & (F.dayofmonth("data") == 29)
    later = F.when(~leap_day, F.add_months("data", 12))
    none = F.lit(None).cast("struct<temp: double, chuva: double>")
    both = F.inline(F.array(
        F.struct(F.col("data").alias("dia"), values.alias("now"), none.alias("before")),
        F.struct(later.alias("dia"), none.alias("now"), values.alias("before")),
    ))
    pairs = (
        days.select("codigo_ibge", both)
        .groupBy("codigo_ibge", "dia")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .where("dia IS NOT NULL AND now IS NOT NULL AND before IS NOT NULL")
    )
    return pairs.groupBy("codigo_ibge", F.year("dia").alias("ano"), F.month("dia").alias("mes")).agg(
        F.count("*").alias("dias"),
        F.avg("now.temp").alias("temp_max_media"),
        F.avg("before.temp").alias("temp_max_media_anterior"),
        F.sum("now.chuva").alias("chuva_total"),
        F.sum("before.chuva").alias("chuva_total_anterior"),
    )
