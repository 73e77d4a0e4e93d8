"""Jobs over the landing zone: the location list and the raw Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa import schemas
from garoa.session import work_dir
from garoa.sources import raw_files
from garoa.sources.tables import raw_daily, raw_hourly, table_path


def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The location list with its declared schema; fails when the list is missing."""
    return raw_files.scan_locations(spark, table_path(folder, "municipios"))


def write_raw_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Lands both raw feeds as Snappy Parquet per landing day; returns the daily root read back."""
    root = work_dir(spark, "raw")
    raw_files.publish_raw(raw_daily(spark, folder), f"{root}/clima/diario", schemas.RAW_DAILY)
    raw_files.publish_raw(raw_hourly(spark, folder), f"{root}/clima/horario", schemas.RAW_HOURLY)
    return raw_files.read_raw(spark, f"{root}/clima/diario", schemas.RAW_DAILY)
