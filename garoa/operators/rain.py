"""Rain events: rainy hours of a location that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garoa.functions.calendar import parse_local_hour, valid_local_hour

#: Rainy hours up to so many hours apart belong to one event.
DRY_HOURS = 6


def rain_events(raw: DataFrame, dry_hours: int = DRY_HOURS) -> DataFrame:
    """Each location's rain events with their first and last hour, rainy hours, total and peak.

    Dry rows are dropped where they are read and repeated hours are merged first,
    so the window over a location holds at most one row per rainy hour. Names and
    states are compared exactly, with null as a value of its own.
    """
    place = ["municipio", "uf"]
    hours = (
        raw.where((F.col("precipitacao_mm") > 0) & valid_local_hour("data_hora"))
        .groupBy(*place, parse_local_hour("data_hora").alias("hora"))
        .agg(F.max("precipitacao_mm").alias("mm"))
    )
    in_order = Window.partitionBy(*place).orderBy("hora")
    joined = F.lag("hora").over(in_order) + F.expr(f"INTERVAL '{dry_hours}' HOUR") >= F.col("hora")
    started = hours.withColumn("starts", F.when(joined, 0).otherwise(1))
    return (
        started.withColumn("event", F.sum("starts").over(in_order))
        .groupBy(*place, "event")
        .agg(
            F.min("hora").alias("inicio"),
            F.max("hora").alias("fim"),
            F.count("*").alias("horas_com_chuva"),
            F.sum("mm").alias("precipitacao_total"),
            F.max("mm").alias("pico_mm"),
        )
        .drop("event")
    )
