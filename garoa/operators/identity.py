"""Hourly rows carry names, not location ids: finding the location a name stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garoa import schemas

ROW = ["data_hora", "municipio", "uf", *schemas.HOURLY_MEASURES]


def hourly_location_ids(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Every hourly row with the id of its location and the number of listed locations it may be.

    Names and states are compared exactly; a missing state equals a missing
    state, a missing name equals nothing. The id is null unless exactly one
    location fits. The list is counted by name first, so the join never multiplies
    rows.
    """
    names = locations.groupBy(F.col("nome").alias("__nome"), F.col("nome_uf").alias("__uf")).agg(
        F.count("*").alias("__n"), F.min("codigo_ibge").alias("__id")
    )
    same = (F.col("municipio") == F.col("__nome")) & F.col("uf").eqNullSafe(F.col("__uf"))
    return raw.select(*ROW).join(names, same, "left").select(
        F.when(F.col("__n") == 1, F.col("__id")).alias("codigo_ibge"), F.coalesce("__n", F.lit(0)).alias("candidatos"), *ROW
    )


def landing_audit(outcomes: DataFrame, locations: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Location-days that were answered usefully but never landed, with the last run that had them.

    `outcomes` has one row per request. Daily rows are found by id, hourly ones by
    the name and state that the list gives. Landed rows are reduced to distinct
    location-days before they are compared.
    """
    answered = (
        outcomes.where("outcome = 'ok'")
        .groupBy("grao", "codigo_ibge", "data_pedida")
        .agg(F.max("execucao_id").alias("ultima_execucao"))
    )
    landed_days = daily.select("codigo_ibge", F.col("date").alias("data_pedida")).distinct()
    days = answered.where("grao = 'diario'").join(landed_days, ["codigo_ibge", "data_pedida"], "left_anti")

    landed_hours = hourly.select("municipio", "uf", "date").distinct()
    listed = locations.select("codigo_ibge", "nome", "nome_uf")
    same = (
        (F.col("municipio") == F.col("nome")) & F.col("uf").eqNullSafe(F.col("nome_uf")) & (F.col("date") == F.col("data_pedida"))
    )
    hours = answered.where("grao = 'horario'").join(listed, "codigo_ibge", "left").join(landed_hours, same, "left_anti")
    return days.unionByName(hours.drop("nome", "nome_uf")).select("grao", "codigo_ibge", "data_pedida", "ultima_execucao")
