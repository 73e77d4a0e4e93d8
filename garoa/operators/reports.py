"""Aggregated reports over the gold and silver tables.

Every report is a grouped aggregate with partial (map-side) aggregation, so a
hot group is combined before the shuffle. Where a report needs a per-group
per-group value (the latest day, the top temperatures of a day) it is
computed as a small aggregate and joined back, which adaptive execution turns
into a broadcast join when the measured size allows and a skew-split
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("data").isNotNull())


def location_names(rows: DataFrame, key: str = "codigo_ibge", names: tuple[str, ...] = ("municipio", "uf")) -> DataFrame:
    """One (name, state) per location, taken from the rows themselves.

    Distinct (id, name, state) first, a hash aggregate that leaves about one
    row per location; only that small set goes through the string `max`,
    which cannot use a hash buffer and would otherwise sort every row.
    """
    return (
        rows.select(key, *names)
        .distinct()
        .groupBy(key)
        .agg(*[F.max(n).alias(n) for n in names])
    )


def monthly_city_climate(history: DataFrame) -> DataFrame:
    """Per location and month: mean and extreme temperatures, rain totals, rainy days."""
    rows = _dated(history)
    return (
        rows.groupBy("codigo_ibge", "ano", "mes")
        .agg(
            F.count("*").alias("dias"),
            F.avg("temp_max_c").alias("temp_max_media"),
            F.avg("temp_min_c").alias("temp_min_media"),
            F.max("temp_max_c").alias("temp_max_maior"),
            F.min("temp_min_c").alias("temp_min_menor"),
            F.sum("chuva_mm").alias("chuva_total"),
            F.sum("precipitacao_total_mm").alias("precipitacao_total"),
            F.sum("teve_chuva").cast("bigint").alias("dias_com_chuva"),
        )
        .join(location_names(rows), "codigo_ibge")
        .select(
            "codigo_ibge", "municipio", "uf", "ano", "mes", "dias",
            "temp_max_media", "temp_min_media", "temp_max_maior", "temp_min_menor",
            "chuva_total", "precipitacao_total", "dias_com_chuva",
        )
    )


def class_counts_monthly(history: DataFrame) -> DataFrame:
    """Days per rain class and per temperature class, per location and month."""
    pairs = F.array(
        F.struct(F.lit("chuva").alias("classe_tipo"), F.col("classificacao_chuva").alias("classe")),
        F.struct(
            F.lit("temperatura").alias("classe_tipo"),
            F.col("classificacao_temperatura").alias("classe"),
        ),
    )
    return (
        _dated(history)
        .select("codigo_ibge", "ano", "mes", F.inline(pairs))
        .where(F.col("classe").isNotNull())
        .groupBy("codigo_ibge", "ano", "mes", "classe_tipo", "classe")
        .agg(F.count("*").alias("dias"))
    )


def solar_energy_monthly(history: DataFrame) -> DataFrame:
    """Monthly solar energy per location in kWh/m², with the mean per day."""
    return (
        _dated(history)
        .groupBy("codigo_ibge", "ano", "mes")
        .agg(
            F.count("*").alias("dias"),
            F.sum("radiacao_solar_kwh_m2").alias("energia_kwh_m2"),
        )
        .withColumn("media_diaria_kwh_m2", F.col("energia_kwh_m2") / F.col("dias"))
    )


def state_daily_summary(history: DataFrame) -> DataFrame:
    """Per state and day: locations reporting, temperatures, mean rain, locations with rain.

    Distinct counts are taken in two grouped steps (location within state-day,
    then state-day) instead of COUNT(DISTINCT), which would expand every row.
    """
    per_loc = (
        _dated(history)
        .groupBy("uf", "data", "codigo_ibge")
        .agg(
            F.count("*").alias("n"),
            F.count("temp_max_c").alias("n_tmax"),
            F.sum("temp_max_c").alias("s_tmax"),
            F.max("temp_max_c").alias("tmax"),
            F.min("temp_min_c").alias("tmin"),
            F.count("chuva_mm").alias("n_chuva"),
            F.sum("chuva_mm").alias("s_chuva"),
            F.max(F.when(F.col("teve_chuva") == 1, 1).otherwise(0)).alias("wet"),
        )
    )
    return per_loc.groupBy("uf", "data").agg(
        F.count("codigo_ibge").alias("locais"),
        F.sum("n").alias("linhas"),
        (F.sum("s_tmax") / F.sum("n_tmax")).alias("temp_max_media"),
        F.max("tmax").alias("temp_max_maior"),
        F.min("tmin").alias("temp_min_menor"),
        (F.sum("s_chuva") / F.sum("n_chuva")).alias("chuva_media"),
        F.count(F.when((F.col("wet") == 1) & F.col("codigo_ibge").isNotNull(), True)).alias(
            "locais_com_chuva"
        ),
    )


def top_k_with_ties(
    rows: DataFrame,
    group_cols: list[str],
    value_col: str,
    k: int,
    rank_col: str = "posicao",
) -> DataFrame:
    """Rows ranked by `value_col` descending within each group, keeping ranks <= k.

    A row's rank is 1 plus the number of rows of its group with a strictly
    greater value, so ties share a rank and may give more than k rows.

    Scales with hot groups: rows are reduced to distinct values with their
    counts, each task passes on only its k greatest values per group, and the
    few ranked values are joined back to the rows.
    """
    values = rows.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count("*").alias("__n"))
    by_value = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    above = F.sum("__n").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    ranked = (
        values.withColumn("__place", F.row_number().over(by_value))
        .where(F.col("__place") <= k)
        .select(*group_cols, value_col, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias(rank_col))
        .where(F.col(rank_col) <= k)
    )
    return rows.join(ranked, [*group_cols, value_col])


def hottest_locations_daily(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k hottest locations of each day by maximum temperature, ties sharing a rank."""
    rows = _dated(latest).select("data", "codigo_ibge", "municipio", "uf", "temp_max_c")
    return top_k_with_ties(rows, ["data"], "temp_max_c", k).select(
        "data", "posicao", "codigo_ibge", "municipio", "uf", "temp_max_c"
    )


def latest_conditions(history: DataFrame) -> DataFrame:
    """Each location's rows on its latest known day (all of them when the day repeats)."""
    rows = _dated(history)
    latest = rows.groupBy("codigo_ibge").agg(F.max("data").alias("data"))
    return rows.join(latest, ["codigo_ibge", "data"]).select(
        "codigo_ibge", "data", "municipio", "uf", "temp_max_c", "temp_min_c", "chuva_mm",
        "classificacao_chuva", "classificacao_temperatura",
    )


def longest_spells(history: DataFrame, wet: bool = False, length_col: str = "maior_seca_dias") -> DataFrame:
    """Longest run of consecutive present calendar days that are all dry (or all wet) per location.

    A location's day is wet when any of its rows that day has the rain flag
    set. Rows are first reduced to one per (location, day), so the window
    only ever sorts a location's calendar. Consecutive chosen days share
    `day number - row number`, which labels each spell; a missing day ends
    one. Ties on length go to the earliest spell.
    """
    days = (
        _dated(history)
        .groupBy("codigo_ibge", "data")
        .agg(F.max(F.coalesce(F.col("teve_chuva"), F.lit(0))).alias("wet"))
        .where(F.col("wet") == (1 if wet else 0))
    )
    order = Window.partitionBy("codigo_ibge").orderBy("data")
    spells = (
        days.withColumn("__island", F.unix_date("data") - F.row_number().over(order))
        .groupBy("codigo_ibge", "__island")
        .agg(F.min("data").alias("inicio"), F.max("data").alias("fim"), F.count("*").alias("n"))
    )
    best = spells.groupBy("codigo_ibge").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "inicio", "fim")).alias("b")
    )
    return best.select(
        "codigo_ibge",
        (-F.col("b.neg")).cast("int").alias(length_col),
        F.col("b.inicio").alias("inicio"),
        F.col("b.fim").alias("fim"),
    )


def dry_spells(history: DataFrame) -> DataFrame:
    """Longest run of consecutive present, dry calendar days per location (a drought indicator)."""
    return longest_spells(history, wet=False, length_col="maior_seca_dias")


def wet_spells(history: DataFrame) -> DataFrame:
    """Longest run of consecutive present, rainy calendar days per location (a flood-watch indicator)."""
    return longest_spells(history, wet=True, length_col="maior_chuva_dias")


def temp_quantiles_approx(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10, p50 and p90 of the daily maximum per state and month.

    `percentile_approx` keeps a mergeable quantile sketch per group, so the cost
    is one partial aggregate whatever the group size; rank error is at most
    n / accuracy.
    """
    q = F.percentile_approx("temp_max_c", [0.1, 0.5, 0.9], accuracy)
    return (
        _dated(history)
        .groupBy("uf", "ano", "mes")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "uf", "ano", "mes", "n",
            F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
        )
    )


# Compass sectors of 45 degrees, clockwise from north.
WIND_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def wind_rose_monthly(silver_nulls_kept: DataFrame) -> DataFrame:
    """Days per location and month by compass sector of the dominant wind direction.

    Reads silver rows that keep their nulls, so a missing direction is left out
    instead of counting as north.
    """
    deg = F.col("vento_direcao_dominante_graus")
    sector = F.floor(F.pmod(deg + 22.5, F.lit(360.0)) / 45).cast("int")
    labels = F.array(*[F.lit(s) for s in WIND_SECTORS])
    return (
        _dated(silver_nulls_kept)
        .where(deg.isNotNull())
        .groupBy("codigo_ibge", "ano", "mes", F.element_at(labels, sector + 1).alias("setor"))
        .agg(F.count("*").alias("dias"), F.avg("vento_velocidade_max_kmh").alias("vento_medio_kmh"))
    )


def weather_code_monthly(silver: DataFrame) -> DataFrame:
    """Days per location and month for each WMO weather code reported (null codes left out)."""
    return (
        _dated(silver)
        .where(F.col("codigo_tempo_wmo").isNotNull())
        .groupBy("codigo_ibge", "ano", "mes", "codigo_tempo_wmo")
        .agg(F.count("*").alias("dias"))
    )


def gust_alerts_daily(silver: DataFrame, threshold_kmh: float = 60.0, days: int = 30) -> DataFrame:
    """Days on which a location's strongest gust reached `threshold_kmh`, with the alert
    days of that location in the trailing `days` calendar days (the day included).

    Rows are reduced to one per (location, day) first, so the calendar window
    only sorts a location's days; missing gusts never raise an alert.
    """
    per_day = (
        _dated(silver)
        .groupBy("codigo_ibge", "data")
        .agg(F.max("rajadas_vento_max_kmh").alias("rajada_max_kmh"))
        .withColumn("__alert", (F.col("rajada_max_kmh") >= threshold_kmh).cast("int"))
    )
    trailing = (
        Window.partitionBy("codigo_ibge")
        .orderBy(F.unix_date("data"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return (
        per_day.withColumn("alertas_30d", F.sum("__alert").over(trailing).cast("bigint"))
        .where(F.col("__alert") == 1)
        .select("codigo_ibge", "data", "rajada_max_kmh", "alertas_30d")
    )


def state_monthly_climate(history: DataFrame) -> DataFrame:
    """Per state and month: locations reporting, location-days, temperatures, rain and rainy share.

    `history` keeps missing measures null: they count in no mean, extreme or
    share. A null state is a group of its own. Locations are counted in two
    grouped steps (location within state-month, then state-month), not COUNT(DISTINCT).
    """
    per_loc = (
        _dated(history)
        .groupBy("uf", "ano", "mes", "codigo_ibge")
        .agg(
            F.count("*").alias("n"),
            F.sum("temp_max_c").alias("s_tmax"),
            F.count("temp_max_c").alias("n_tmax"),
            F.max("temp_max_c").alias("tmax"),
            F.min("temp_min_c").alias("tmin"),
            F.sum("chuva_mm").alias("s_chuva"),
            F.sum("teve_chuva").alias("wet"),
            F.count("teve_chuva").alias("n_wet"),
        )
    )
    return per_loc.groupBy("uf", "ano", "mes").agg(
        F.count("codigo_ibge").alias("locais"),
        F.sum("n").alias("linhas"),
        F.try_divide(F.sum("s_tmax"), F.sum("n_tmax")).alias("temp_max_media"),
        F.max("tmax").alias("temp_max_maior"),
        F.min("tmin").alias("temp_min_menor"),
        F.sum("s_chuva").alias("chuva_total"),
        F.try_divide(F.sum("wet"), F.sum("n_wet")).alias("fracao_dias_chuva"),
    )
