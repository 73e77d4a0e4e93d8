"""Extreme holders: every row equal to its group's highest or lowest value, ties kept.

The plan is one partial aggregate per group (map-side combine, so a day with
millions of locations costs the same as any other) joined back to the rows
on the group keys. Adaptive execution measures the aggregate's real size and
broadcasts it when small, otherwise it keeps a sort-merge join and splits
skewed partitions. A window over the group would instead put every row of a
hot day into one task.

The six labels become rows through `inline` of a filtered array of structs,
so the rows are scanned once rather than six times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garoa import schemas

# Label, measure and direction of the six daily extremes.
DAILY_EXTREMES = [
    ("temp_max_maior", "temp_max_c", "max"),
    ("temp_min_menor", "temp_min_c", "min"),
    ("chuva_maior", "precipitacao_total_mm", "max"),
    ("vento_maior", "vento_velocidade_max_kmh", "max"),
    ("rajada_maior", "rajadas_vento_max_kmh", "max"),
    ("radiacao_maior", "radiacao_solar_mj_m2", "max"),
]


def _null_safe_join(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on `keys` where null equals null (a null group is a group of its own)."""
    renamed = other.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        *[c for c in other.columns if c not in keys],
    )
    cond = [rows[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
    return rows.join(renamed, cond).drop(*[f"__k_{k}" for k in keys])


def extreme_holders(
    rows: DataFrame,
    group_cols: list[str],
    measures: list[tuple[str, str, str]] = DAILY_EXTREMES,
    keep: list[str] | None = None,
) -> DataFrame:
    """One output row per (input row, label) where the row's measure equals the group extreme.

    Repeated input rows give repeated outputs. Null measures never hold a label.
    Output columns: `keep` (default: all input columns), `tipo_extremo`, `valor`.
    """
    keep = keep or rows.columns
    aggs = []
    for i, (_, measure, how) in enumerate(measures):
        fn = F.max if how == "max" else F.min
        aggs.append(fn(measure).alias(f"__ext{i}"))
    extremes = rows.groupBy(*group_cols).agg(*aggs)

    joined = _null_safe_join(rows, extremes, group_cols)
    held: list[Column] = []
    for i, (label, measure, _) in enumerate(measures):
        held.append(
            F.when(
                F.col(measure) == F.col(f"__ext{i}"),
                F.struct(F.lit(label).alias("tipo_extremo"), F.col(f"__ext{i}").alias("valor")),
            )
        )
    labelled = joined.select(
        *keep, F.filter(F.array(*held), lambda s: s.isNotNull()).alias("__held")
    )
    return labelled.select(*keep, F.inline("__held"))


def gold_extremes(silver: DataFrame) -> DataFrame:
    """Per day, the rows holding each of the six national daily extremes, ties kept."""
    rows = silver.where(F.col("data").isNotNull()).select(*schemas.EXTREMES_BASE_COLUMNS)
    return extreme_holders(rows, ["data"]).select(*schemas.EXTREMES_COLUMNS)


def state_extremes(silver: DataFrame) -> DataFrame:
    """The six extremes within each (uf, data) group; a null uf is a group of its own."""
    rows = silver.where(F.col("data").isNotNull())
    out = extreme_holders(
        rows,
        ["uf", "data"],
        keep=["uf", "data", "codigo_ibge", "municipio", "latitude", "longitude"],
    )
    return out.select(
        "uf", "data", "codigo_ibge", "municipio", "latitude", "longitude", "tipo_extremo", "valor"
    )


def monthly_extremes(silver: DataFrame) -> DataFrame:
    """Per calendar month, the rows holding each national monthly record, ties kept."""
    rows = silver.where(F.col("data").isNotNull())
    out = extreme_holders(
        rows, ["ano", "mes"], keep=["ano", "mes", "data", "codigo_ibge", "municipio", "uf"]
    )
    return out.select(
        "ano", "mes", "tipo_extremo", "valor", "data", "codigo_ibge", "municipio", "uf"
    )


def extremes_leaderboard(extremes: DataFrame) -> DataFrame:
    """Per location and label: days holding it, and days holding it alone.

    A day held alone is one whose holders are a single location, which an
    aggregate per (day, label) tells. So a dry day on which every location
    holds 'chuva_maior' is combined map-side instead of landing in one task.
    """
    held = extremes.groupBy("data", "tipo_extremo", "codigo_ibge").agg(
        F.max("municipio").alias("municipio"), F.max("uf").alias("uf")
    )
    alone = (
        held.groupBy("data", "tipo_extremo")
        .agg(F.count("*").alias("holders"), F.max("codigo_ibge").alias("codigo_ibge"))
        .where("holders = 1")
        .select("tipo_extremo", "codigo_ibge", F.lit(0).alias("day"), F.lit(1).alias("alone"))
    )
    days = held.drop("data").withColumns({"day": F.lit(1), "alone": F.lit(0)})
    return (
        days.unionByName(alone, allowMissingColumns=True)
        .groupBy("codigo_ibge", "tipo_extremo")
        .agg(
            F.max("municipio").alias("municipio"),
            F.max("uf").alias("uf"),
            F.sum("day").alias("dias"),
            F.sum("alone").alias("dias_exclusivos"),
        )
        .select("codigo_ibge", "municipio", "uf", "tipo_extremo", "dias", "dias_exclusivos")
    )
