"""Per-location rolling trends over the gold daily history.

Row frames (`gold_trends`) follow the published definition: "7d" and "30d"
count rows, so frames stretch across gaps. Each location's rows are numbered
month by month and windowed in blocks of these numbers, whatever their count.

Calendar frames (`gold_trends_calendar`) count days instead. Rows are first
pre-aggregated per (location, day), so repeated copies of a day never widen a
window task, and the day-level sums are joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garoa import schemas

# Consecutive rows of one location that are windowed together.
BLOCK_ROWS = 10_000


def _base(history: DataFrame) -> DataFrame:
    return history.select(*schemas.TRENDS_BASE_COLUMNS).withColumn(
        "temp_media", (F.col("temp_max_c") + F.col("temp_min_c")) / 2
    )


def _in_blocks(base: DataFrame, block_rows: int, reach: int) -> DataFrame:
    """Rows with their place in the location's order, dealt into blocks of places.

    `__p` counts from 1. Ranks within a month, plus the rows of earlier months,
    give the place, so no task needs all rows of a location. The last `reach` rows
    of a block also join the next one, with `__own` false, where frames look back on them.
    """
    month = ["codigo_ibge", "ano", "mes"]
    in_month = Window.partitionBy(*month)
    rows = base.select(
        "*",
        F.row_number().over(in_month.orderBy(F.col("data").asc_nulls_first())).alias("__nth"),
        F.sum("chuva_mm").over(in_month).alias("chuva_mes_total"),
    )
    earlier = (
        Window.partitionBy("codigo_ibge")
        .orderBy(F.col("ano").asc_nulls_first(), F.col("mes").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        base.groupBy(*month)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(*[F.col(c).alias(f"__{c}") for c in month], F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in month]
    placed = rows.join(offsets, same).withColumn("__p", F.col("__before") + F.col("__nth"))
    block = F.floor((F.col("__p") - 1) / block_rows)
    last = F.pmod(F.col("__p") - 1, F.lit(block_rows)) >= block_rows - reach
    return placed.withColumn(
        "__block", F.explode(F.when(last, F.array(block, block + 1)).otherwise(F.array(block)))
    ).withColumn("__own", F.col("__block") == block)


def gold_trends(
    history: DataFrame,
    short: int = 7,
    long: int = 30,
    carry: tuple[str, ...] = (),
    position: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Moving means, trend, rain sums, monthly rain and anomalies over row frames.

    `carry` names extra input columns to pass through; `position`, when given,
    names an output column holding each row's 1-based place in its location's
    order (the same order the frames use). Rows without a location or without a
    day are kept; the latter come first. `block_rows` must be at least `long`.
    """
    base = history.select(*schemas.TRENDS_BASE_COLUMNS, *carry).withColumn(
        "temp_media", (F.col("temp_max_c") + F.col("temp_min_c")) / 2
    )
    frame = Window.partitionBy("codigo_ibge", "__block").orderBy("__p")
    w_short = frame.rowsBetween(-(short - 1), Window.currentRow)
    w_long = frame.rowsBetween(-(long - 1), Window.currentRow)
    out = _in_blocks(base, block_rows, long - 1).select(
        "*",
        F.avg("temp_media").over(w_short).alias("media_movel_7d_temp"),
        F.avg("temp_media").over(w_long).alias("media_movel_30d_temp"),
        F.sum("chuva_mm").over(w_short).alias("chuva_7d"),
        F.sum("chuva_mm").over(w_long).alias("chuva_30d"),
        F.avg("radiacao_solar_mj_m2").over(w_short).alias("radiacao_7d"),
    )
    return out.where("__own").select(
        *schemas.TRENDS_BASE_COLUMNS,
        *carry,
        *([F.col("__p").cast("int").alias(position)] if position else []),
        "temp_media",
        "media_movel_7d_temp",
        "media_movel_30d_temp",
        (F.col("media_movel_7d_temp") - F.col("media_movel_30d_temp")).alias("tendencia_temp"),
        "chuva_7d",
        "chuva_30d",
        "chuva_mes_total",
        "radiacao_7d",
        (F.col("temp_media") - F.col("media_movel_30d_temp")).alias("anomalia_temp"),
        (F.col("chuva_mm") - F.col("chuva_30d") / F.lit(float(long))).alias("anomalia_chuva"),
    )


def gold_trends_calendar(history: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """The trends with true calendar frames [data - n + 1 days, data], all rows of a day included.

    Rows with a null day are left out. Means and sums are over the rows present;
    the rain anomaly still divides the long sum by `long`.
    """
    base = _base(history).where(F.col("data").isNotNull())
    daily = base.groupBy("codigo_ibge", "data").agg(
        F.count("temp_media").alias("n_t"),
        F.sum("temp_media").alias("s_t"),
        F.count("chuva_mm").alias("n_c"),
        F.sum("chuva_mm").alias("s_c"),
        F.count("radiacao_solar_mj_m2").alias("n_r"),
        F.sum("radiacao_solar_mj_m2").alias("s_r"),
    )
    day_no = F.unix_date("data")
    by_day = Window.partitionBy("codigo_ibge").orderBy(day_no)
    w_short = by_day.rangeBetween(-(short - 1), Window.currentRow)
    w_long = by_day.rangeBetween(-(long - 1), Window.currentRow)

    def mean(s: str, n: str, w: Window) -> F.Column:
        return F.sum(s).over(w) / F.nullif(F.sum(n).over(w), F.lit(0))

    def total(s: str, n: str, w: Window) -> F.Column:
        return F.when(F.sum(n).over(w) > 0, F.sum(s).over(w))

    frames = daily.select(
        "codigo_ibge",
        "data",
        mean("s_t", "n_t", w_short).alias("media_movel_7d_temp"),
        mean("s_t", "n_t", w_long).alias("media_movel_30d_temp"),
        total("s_c", "n_c", w_short).alias("chuva_7d"),
        total("s_c", "n_c", w_long).alias("chuva_30d"),
        mean("s_r", "n_r", w_short).alias("radiacao_7d"),
    )
    monthly = base.groupBy("codigo_ibge", "ano", "mes").agg(
        F.sum("chuva_mm").alias("chuva_mes_total")
    )
    joined = base.join(frames, ["codigo_ibge", "data"]).join(
        monthly, ["codigo_ibge", "ano", "mes"]
    )
    return joined.select(
        *schemas.TRENDS_BASE_COLUMNS,
        "temp_media",
        "media_movel_7d_temp",
        "media_movel_30d_temp",
        (F.col("media_movel_7d_temp") - F.col("media_movel_30d_temp")).alias("tendencia_temp"),
        "chuva_7d",
        "chuva_30d",
        "chuva_mes_total",
        "radiacao_7d",
        (F.col("temp_media") - F.col("media_movel_30d_temp")).alias("anomalia_temp"),
        (F.col("chuva_mm") - F.col("chuva_30d") / F.lit(float(long))).alias("anomalia_chuva"),
    )
