"""Forecasting a location's next daily maximum temperature from its own history.

Tomorrow is mostly like today, but drifts back to what is usual. How fast it does so
is learned from all locations together, by linear regression on how far yesterday
lay from the days, weeks and months before it, and on the season.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garoa.functions.calendar import parse_day

#: Days before this one are learned from; this one and later ones are forecast.
FROM_DAY = "2025-09-01"
#: Stretches of days whose means are compared with the day before.
SPANS = (3, 7, 15, 30, 90)
YEAR = 365.2425


def daily_maxima(raw: DataFrame) -> DataFrame:
    """The greatest known maximum temperature of each location and day."""
    days = raw.select("codigo_ibge", parse_day("data").alias("data"), "temp_max_c").where("data IS NOT NULL AND temp_max_c IS NOT NULL")
    return days.groupBy("codigo_ibge", "data").agg(F.max("temp_max_c").alias("observado"))


def with_history(days: DataFrame) -> DataFrame:
    """Each day whose day before is known, with `persistencia` and features taken from earlier days only.

    A location's window holds one row per day of its calendar.
    """
    before = Window.partitionBy("codigo_ibge").orderBy(F.unix_date("data"))
    yesterday = F.max("observado").over(before.rangeBetween(-1, -1))
    means = {f"mean_{n}": F.avg("observado").over(before.rangeBetween(-n, -1)) for n in SPANS}
    means["mean_all"] = F.avg("observado").over(before.rangeBetween(Window.unboundedPreceding, -1))
    means["day_2"] = F.coalesce(F.max("observado").over(before.rangeBetween(-2, -2)), yesterday)
    season = 2 * math.pi / YEAR * F.unix_date("data")
    rows = days.select("*", yesterday.alias("persistencia"), *[c.alias(n) for n, c in means.items()]).where("persistencia IS NOT NULL")
    return rows.select(
        "codigo_ibge", "data", "observado", "persistencia",
        *[(F.col(n) - F.col("persistencia")).alias(n) for n in means],
        F.sin(season).alias("sin"), F.cos(season).alias("cos"),
    )


def next_day_temperature(days: DataFrame, from_day: str = FROM_DAY) -> DataFrame:
    """A forecast (`previsto`) for each day from `from_day` on whose day before is known.

    `days` comes from `with_history` and is read twice. The model sees only days
    before `from_day`; each forecast uses only days before its own. Without any
    days to learn from, the forecast is the value of the day before.
    """
    features = [c for c in days.columns if c not in ("codigo_ibge", "data", "observado", "persistencia")]
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(days)
    rows = rows.withColumn("change", F.col("observado") - F.col("persistencia"))
    past, coming = rows.where(F.col("data") < F.lit(from_day).cast("date")), rows.where(F.col("data") >= F.lit(from_day).cast("date"))
    if past.isEmpty():
        coming = coming.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="change", regParam=1e-6, solver="normal").fit(past)
        coming = model.transform(coming)
    return coming.select(
        "codigo_ibge", "data", (F.col("persistencia") + F.col("prediction")).alias("previsto"), "observado", "persistencia"
    )
