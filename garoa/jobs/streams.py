"""Streaming jobs: the raw files of a data folder pushed through the medallion tables.

Each job streams into the tables under `root` and returns the resulting table
read back in batch. Started again on the same root, it takes up only files that
it has not read yet. Without a root it fills a fresh set of tables under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa import schemas
from garoa.jobs import daily, hourly
from garoa.plans.replay import last_landings
from garoa.session import work_dir
from garoa.sources import payloads, raw_files
from garoa.sources.tables import locations, raw_daily, raw_hourly, responses
from garoa.streaming import medallion
from garoa.streaming.medallion import Layout

DATABASE = "garoa"


def _landed(folder: str, name: str) -> str:
    """The landed table as a stream source, whether it is one file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def _daily_files(folder: str) -> str:
    return _landed(folder, "clima_diario_bruto")


def _hourly_files(folder: str) -> str:
    return _landed(folder, "clima_horario_bruto")


def _read(spark: SparkSession, layout: Layout, layer: str, name: str, shape: str) -> DataFrame:
    return medallion.read_table(spark, layout, layer, name, medallion.table_schemas(spark)[shape])


def bronze_daily(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw daily files streamed into the all-text bronze daily table."""
    layout = Layout(root or work_dir(spark, "bronze-daily"))
    medallion.stream_bronze_daily(spark, _daily_files(folder), layout)
    medallion.register_daily_tables(spark, layout, DATABASE, medallion.table_schemas(spark), ("bronze",))
    return _read(spark, layout, "bronze", "clima_diario", "bronze_daily")


def silver_daily(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw daily files streamed through bronze into silver daily."""
    layout = Layout(root or work_dir(spark, "silver-daily"))
    medallion.stream_bronze_daily(spark, _daily_files(folder), layout)
    medallion.stream_silver_daily(spark, layout)
    medallion.register_daily_tables(
        spark, layout, DATABASE, medallion.table_schemas(spark), ("bronze", "silver")
    )
    return _read(spark, layout, "silver", "clima_diario", "silver_daily")


def daily_stream_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw daily files streamed through bronze, silver and gold history; returns gold history."""
    layout = medallion.refresh_daily(
        spark, _daily_files(folder), root or work_dir(spark, "daily-stream"), database=DATABASE
    )
    return _read(spark, layout, "gold", "clima_diario_historico", "gold_daily_history")


def bronze_hourly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw hourly files streamed into the all-text bronze hourly table."""
    layout = Layout(root or work_dir(spark, "bronze-hourly"))
    medallion.stream_bronze_hourly(spark, _hourly_files(folder), layout)
    medallion.register_hourly_tables(spark, layout, DATABASE, medallion.table_schemas(spark), ("bronze",))
    return _read(spark, layout, "bronze", "clima_horario", "bronze_hourly")


def silver_hourly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw hourly files streamed through bronze into silver hourly."""
    layout = Layout(root or work_dir(spark, "silver-hourly"))
    medallion.stream_bronze_hourly(spark, _hourly_files(folder), layout)
    medallion.stream_silver_hourly(spark, layout)
    medallion.register_hourly_tables(
        spark, layout, DATABASE, medallion.table_schemas(spark), ("bronze", "silver")
    )
    return _read(spark, layout, "silver", "clima_horario", "silver_hourly")


def hourly_stream_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw hourly files streamed through bronze and silver, then hourly analytics rebuilt."""
    layout = medallion.refresh_hourly(
        spark, _hourly_files(folder), root or work_dir(spark, "hourly-stream"), database=DATABASE
    )
    return _read(spark, layout, "gold", "clima_horario_analitico", "gold_hourly")


def gold_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The table of national daily extremes, rebuilt, stored by month and registered."""
    return _published(spark, daily.gold_extremes(spark, folder), "clima_extremos")


def gold_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The table of rolling trends per location, rebuilt, stored by month and registered."""
    return _published(spark, daily.gold_trends(spark, folder), "clima_tendencias")


def gold_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The table of hourly analytics, rebuilt, stored by month and registered."""
    return _published(spark, hourly.gold_hourly(spark, folder), "clima_horario_analitico")


def _published(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    return medallion.publish_batch_table(spark, rows, Layout(work_dir(spark, name)), name, DATABASE)


def refresh_batch_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Streams both feeds, then rebuilds extremes, trends and hourly analytics in order.

    Returns the row count of every table of the refreshed layout.
    """
    root = work_dir(spark, "medallion")
    layout = medallion.refresh_daily(spark, _daily_files(folder), root, database=DATABASE)
    medallion.refresh_hourly(spark, _hourly_files(folder), root, database=DATABASE)
    medallion.rebuild_batch_tables(spark, layout, DATABASE)
    return medallion.table_counts(spark, layout)


def replay_collection_to_gold(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every stored daily run landed again, and the gold history built from what is left of them.

    A run replaces the landing days for which it has rows. So the rows of each day's
    last such run are picked in one plan and landed once, under `root/diario`.
    """
    root = root or work_dir(spark, "replay")
    answers = responses(spark, folder)
    rows = work_dir(spark, "replayed-rows")
    payloads.raw_daily_from_responses(answers, locations(spark, folder)).write.parquet(rows)
    raw_files.publish_raw(
        payloads.landed_daily(last_landings(spark.read.parquet(rows), answers)), f"{root}/diario", schemas.RAW_DAILY
    )
    layout = medallion.refresh_daily(spark, f"{root}/diario", work_dir(spark, "replayed-tables"), database=DATABASE)
    return _read(spark, layout, "gold", "clima_diario_historico", "gold_daily_history")


def rebuild_lakehouse(spark: SparkSession, folder: str) -> DataFrame:
    """All eight tables rebuilt from the landed rows and registered, with what the catalog then says of each.

    The tables are built in a new place, and the catalog moves to them when they are
    complete, so readers never meet half a table.
    """
    layout = Layout(work_dir(spark, "lakehouse"))
    medallion.rebuild_everything(spark, raw_daily(spark, folder), raw_hourly(spark, folder), layout, DATABASE)
    return medallion.catalog_report(spark, DATABASE)
