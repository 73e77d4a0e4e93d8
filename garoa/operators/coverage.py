"""Coverage of the raw feeds: missing days, backfill ranges and incomplete hours.

Rows are reduced to distinct (location, day) first, so windows only ever sort
one location's calendar, however many copies the feed delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garoa.functions.calendar import parse_day, parse_local_hour, valid_local_hour


def _gaps(raw: DataFrame) -> DataFrame:
    """One row per run of missing days between delivered days: codigo_ibge, inicio, fim."""
    days = (
        raw.select("codigo_ibge", parse_day("data").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    nxt = F.lead("d").over(Window.partitionBy("codigo_ibge").orderBy("d"))
    return (
        days.select("codigo_ibge", "d", nxt.alias("nxt"))
        .where(F.datediff("nxt", "d") > 1)
        .select(
            "codigo_ibge",
            F.date_add("d", 1).alias("inicio"),
            F.date_sub("nxt", 1).alias("fim"),
        )
    )


def coverage_gaps(raw: DataFrame) -> DataFrame:
    """Each location's missing days strictly between its first and last delivered day."""
    return _gaps(raw).select(
        "codigo_ibge", F.explode(F.sequence("inicio", "fim")).alias("data")
    )


def backfill_ranges(raw: DataFrame) -> DataFrame:
    """Maximal runs of consecutive missing days per location: the ranges to backfill."""
    return _gaps(raw).select(
        "codigo_ibge", "inicio", "fim", (F.datediff("fim", "inicio") + 1).alias("dias")
    )


def hourly_incomplete_days(raw: DataFrame) -> DataFrame:
    """Location-days of the hourly feed with fewer than 24 distinct hours, and the hours missing.

    Hours present are folded into a 24-bit mask with a bitwise-or aggregate, so
    the state per group is one integer however many copies arrive.
    """
    ts = parse_local_hour("data_hora")
    rows = raw.where(valid_local_hour("data_hora")).select(
        "municipio", "uf", ts.cast("date").alias("data"), F.hour(ts).alias("h")
    )
    masks = rows.groupBy("municipio", "uf", "data").agg(
        F.expr("bit_or(shiftleft(1, h))").alias("mask")
    )
    return masks.select(
        "municipio",
        "uf",
        "data",
        F.bit_count("mask").cast("int").alias("horas"),
        F.expr("filter(sequence(0, 23), x -> ((mask >> x) & 1) = 0)").alias("faltantes"),
    ).where(F.col("horas") < 24)
