"""Reading the landed tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa import schemas

DECLARED = {
    "municipios": schemas.LOCATIONS,
    "clima_diario_bruto": schemas.RAW_DAILY,
    "clima_horario_bruto": schemas.RAW_HOURLY,
    "respostas_api": schemas.RESPONSES,
    "marcador_coleta": schemas.LEDGER,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema (no inference)."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))


def raw_daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clima_diario_bruto")


def raw_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clima_horario_bruto")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "municipios")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "respostas_api")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marcador_coleta")
