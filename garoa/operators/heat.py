"""Heat waves: days in a row that are hot for their place and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garoa.functions.calendar import parse_day

#: Hot days in a row that make a heat wave.
SHORTEST_WAVE = 3


def heat_waves(raw: DataFrame, shortest: int = SHORTEST_WAVE) -> DataFrame:
    """Each location's heat waves with their days, peak and mean excess over the usual limit.

    A day is hot above the value that 90% of the location's days in that calendar
    month, all years together, do not exceed. Repeated days are merged first, so no
    later group holds more than one row per day. A day without a value ends a wave.
    """
    days = (
        raw.select("codigo_ibge", parse_day("data").alias("dia"), "temp_max_c")
        .where("dia IS NOT NULL AND temp_max_c IS NOT NULL")
        .groupBy("codigo_ibge", "dia")
        .agg(F.max("temp_max_c").alias("maior"))
        .withColumn("mes", F.month("dia"))
    )
    counts = Window.partitionBy("codigo_ibge", "mes")
    upto = counts.orderBy("maior").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    usual = F.when(F.count("*").over(upto) * 10 >= F.count("*").over(counts) * 9, F.col("maior"))
    hot = (
        days.withColumn("usual", usual)
        .withColumn("limite", F.min("usual").over(counts))
        .where("maior > limite")
    )
    in_order = Window.partitionBy("codigo_ibge").orderBy("dia")
    return (
        hot.withColumn("onda", F.date_sub("dia", F.row_number().over(in_order)))
        .groupBy("codigo_ibge", "onda")
        .agg(
            F.min("dia").alias("inicio"),
            F.max("dia").alias("fim"),
            F.count("*").cast("int").alias("dias"),
            F.max("maior").alias("pico_c"),
            F.avg(F.col("maior") - F.col("limite")).alias("excesso_medio_c"),
        )
        .where(F.col("dias") >= shortest)
        .drop("onda")
    )
