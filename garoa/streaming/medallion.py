"""Streaming refresh of the medallion tables: raw files -> bronze -> silver -> gold history.

Each layer is an append-only Structured Streaming query reading the previous
layer's files, with its own checkpoint, run with an `availableNow` trigger so
a refresh processes everything that arrived and stops. A stop at any point
loses and repeats nothing: the file source remembers which files it has
read and the file sink commits each micro-batch atomically through its
`_spark_metadata` log, which downstream readers follow.

The transforms are projections only, so no state or watermark is needed.
The batch gold tables (extremes, trends, hourly analytics) are rebuilt from
the streamed tables afterwards; their windows cannot run on a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from garoa import schemas
from garoa.functions.calendar import parse_day, parse_local_hour, valid_local_hour
from garoa.operators import bronze, extremes, gold, silver, trends
from garoa.streaming.catalog import register_table


@dataclass(frozen=True)
class Layout:
    """Where each table and its stream checkpoint live under one root folder."""

    root: str

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root}/_checkpoints/{layer}_{name}"


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def table_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schemas of the streamed tables, derived from the transforms themselves."""
    b_day = bronze.bronze_daily(_empty(spark, schemas.RAW_DAILY))
    b_hour = bronze.bronze_hourly(_empty(spark, schemas.RAW_HOURLY))
    s_day = silver.silver_daily(b_day)
    s_hour = silver.silver_hourly(b_hour)
    return {
        "bronze_daily": b_day.schema,
        "bronze_hourly": b_hour.schema,
        "silver_daily": s_day.schema,
        "silver_hourly": s_hour.schema,
        "gold_daily_history": gold.gold_daily_history(s_day).schema,
        "gold_hourly": gold.gold_hourly(s_hour).schema,
    }


# Files per micro-batch: a large backlog is committed in steps, so a restart
# resumes after the last committed step instead of redoing everything.
MAX_FILES_PER_TRIGGER = 2000


def read_raw_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """New raw files under `source` (date folders allowed) matching `glob`, as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )


def run_available_now(
    df: DataFrame, path: str, checkpoint: str, partition_cols: list[str] | None = None
) -> None:
    """Appends everything currently available to the Parquet table at `path`, then stops."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    query = writer.start(path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER).parquet(path)


def stream_bronze_daily(
    spark: SparkSession, source: str, layout: Layout, glob: str = "*.parquet"
) -> None:
    """Appends new raw daily files to bronze daily."""
    raw = read_raw_stream(spark, source, schemas.RAW_DAILY, glob)
    run_available_now(
        bronze.bronze_daily(raw),
        layout.table("bronze", "clima_diario"),
        layout.checkpoint("bronze", "clima_diario"),
    )


def stream_silver_daily(spark: SparkSession, layout: Layout) -> None:
    """Appends the new bronze daily rows, typed and cleaned, to silver daily."""
    shapes = table_schemas(spark)
    b = _read_table_stream(spark, layout.table("bronze", "clima_diario"), shapes["bronze_daily"])
    run_available_now(
        silver.silver_daily(b),
        layout.table("silver", "clima_diario"),
        layout.checkpoint("silver", "clima_diario"),
        ["ano", "mes"],
    )


def stream_gold_history(spark: SparkSession, layout: Layout) -> None:
    """Appends the new silver daily rows, enriched, to gold daily history."""
    shapes = table_schemas(spark)
    s = _read_table_stream(spark, layout.table("silver", "clima_diario"), shapes["silver_daily"])
    run_available_now(
        gold.gold_daily_history(s),
        layout.table("gold", "clima_diario_historico"),
        layout.checkpoint("gold", "clima_diario_historico"),
        ["ano", "mes"],
    )


def stream_bronze_hourly(
    spark: SparkSession, source: str, layout: Layout, glob: str = "*.parquet"
) -> None:
    """Appends new raw hourly files to bronze hourly."""
    raw = read_raw_stream(spark, source, schemas.RAW_HOURLY, glob)
    run_available_now(
        bronze.bronze_hourly(raw),
        layout.table("bronze", "clima_horario"),
        layout.checkpoint("bronze", "clima_horario"),
    )


def stream_silver_hourly(spark: SparkSession, layout: Layout) -> None:
    """Appends the new bronze hourly rows, typed and cleaned, to silver hourly."""
    shapes = table_schemas(spark)
    b = _read_table_stream(spark, layout.table("bronze", "clima_horario"), shapes["bronze_hourly"])
    run_available_now(
        silver.silver_hourly(b),
        layout.table("silver", "clima_horario"),
        layout.checkpoint("silver", "clima_horario"),
        ["ano", "mes"],
    )


def refresh_daily(
    spark: SparkSession, source: str, root: str, glob: str = "*.parquet", database: str | None = None
) -> Layout:
    """Streams new raw daily files through bronze, silver and gold daily history, in order."""
    layout = Layout(root)
    stream_bronze_daily(spark, source, layout, glob)
    stream_silver_daily(spark, layout)
    stream_gold_history(spark, layout)
    if database:
        register_daily_tables(spark, layout, database, table_schemas(spark))
    return layout


def refresh_hourly(
    spark: SparkSession, source: str, root: str, glob: str = "*.parquet", database: str | None = None
) -> Layout:
    """Streams new raw hourly files through bronze and silver, then rebuilds hourly analytics."""
    layout = Layout(root)
    stream_bronze_hourly(spark, source, layout, glob)
    stream_silver_hourly(spark, layout)
    rebuild_gold_hourly(spark, layout)
    if database:
        register_hourly_tables(spark, layout, database, table_schemas(spark))
    return layout


def read_table(spark: SparkSession, layout: Layout, layer: str, name: str, schema: T.StructType) -> DataFrame:
    """A streamed or rebuilt table read back in batch, columns in their declared order."""
    return spark.read.schema(schema).parquet(layout.table(layer, name)).select(*schema.names)


def by_month(df: DataFrame) -> DataFrame:
    """Rows gathered by month, so that a month has few files; large months are split over several tasks."""
    return df.hint("rebalance", "ano", "mes")


def _overwrite(df: DataFrame, path: str, gathered: bool = False) -> None:
    """Replaces the table at `path`, which is partitioned by month.

    `gathered` says that the rows come from a table that was itself stored by month.
    They are then written as they are read, as that gives few files a month, too.
    """
    (df if gathered else by_month(df)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "ano", "mes"
    ).parquet(path)


# Weather rows take few bytes when stored, so the usual 128 MB are tens of millions of rows for one task.
TASK_BYTES = 32 << 20

REBUILD_SETTINGS = {
    # Enough tasks to share out evenly.
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
    # Months that a task writes at the same time. Only rows of further months are sorted by month first.
    "spark.sql.maxConcurrentOutputFileWriters": 24,
}


@contextmanager
def _rebuild_settings(spark: SparkSession) -> Iterator[None]:
    """The session with `REBUILD_SETTINGS`, and with its own settings again afterwards."""
    before = {name: spark.conf.get(name) for name in REBUILD_SETTINGS}
    for name, value in REBUILD_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _write_bronze(rows: DataFrame, path: str) -> None:
    """Replaces a bronze table, in row groups that separate tasks can read."""
    rows.write.mode("overwrite").option("parquet.block.size", TASK_BYTES).parquet(path)


def _side_by_side(spark: SparkSession, *builds: Callable[[], None]) -> None:
    """Runs independent builds at once, so that one uses the cores that the other leaves idle."""
    with ThreadPoolExecutor(len(builds)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(build)) for build in builds]
    for build in running:
        build.result()


def rebuild_gold_hourly(
    spark: SparkSession, layout: Layout, shapes: dict[str, T.StructType] | None = None, gathered: bool = False
) -> None:
    """Replaces the hourly analytics table with a rebuild from silver hourly.

    `gathered` says that silver was stored by month in batch, not in the small files of a stream.
    """
    shapes = shapes or table_schemas(spark)
    s = read_table(spark, layout, "silver", "clima_horario", shapes["silver_hourly"])
    _overwrite(gold.gold_hourly(s), layout.table("gold", "clima_horario_analitico"), gathered)


def _rebuild_extremes_and_trends(
    spark: SparkSession, layout: Layout, shapes: dict[str, T.StructType]
) -> dict[str, T.StructType]:
    """Replaces both tables from the daily ones; returns their schemas."""
    s_day = read_table(spark, layout, "silver", "clima_diario", shapes["silver_daily"])
    history = read_table(spark, layout, "gold", "clima_diario_historico", shapes["gold_daily_history"])
    rebuilt = {"clima_extremos": extremes.gold_extremes(s_day), "clima_tendencias": trends.gold_trends(history)}
    for name, rows in rebuilt.items():
        _overwrite(rows, layout.table("gold", name))
    return {name: rows.schema for name, rows in rebuilt.items()}


def rebuild_batch_tables(spark: SparkSession, layout: Layout, database: str | None = None) -> None:
    """Rebuilds extremes and trends from the daily tables, then hourly analytics, in order.

    With `database`, the three tables are registered there with a comment and a quality tag.
    """
    shapes = table_schemas(spark)
    stored = _rebuild_extremes_and_trends(spark, layout, shapes)
    rebuild_gold_hourly(spark, layout, shapes)
    stored["clima_horario_analitico"] = shapes["gold_hourly"]
    for name in BATCH_TABLES if database else ():
        register_batch_table(spark, stored[name], layout, name, database)


def rebuild_everything(spark: SparkSession, daily: DataFrame, hourly: DataFrame, layout: Layout, database: str) -> None:
    """Builds all eight tables from raw rows in batch and, once they are complete, registers them.

    The daily and the hourly tables do not depend on each other and are built side by side.
    Unlike folders that streams write, these can be registered with their partition columns.
    """
    shapes = table_schemas(spark)
    stored = {"clima_horario_analitico": shapes["gold_hourly"]}

    def hourly_tables() -> None:
        _write_bronze(bronze.bronze_hourly(hourly), layout.table("bronze", "clima_horario"))
        b_hour = read_table(spark, layout, "bronze", "clima_horario", shapes["bronze_hourly"])
        _overwrite(silver.silver_hourly(b_hour), layout.table("silver", "clima_horario"))
        rebuild_gold_hourly(spark, layout, shapes, gathered=True)

    def daily_tables() -> None:
        _write_bronze(bronze.bronze_daily(daily), layout.table("bronze", "clima_diario"))
        b_day = read_table(spark, layout, "bronze", "clima_diario", shapes["bronze_daily"])
        _overwrite(silver.silver_daily(b_day), layout.table("silver", "clima_diario"))
        s_day = read_table(spark, layout, "silver", "clima_diario", shapes["silver_daily"])
        _overwrite(gold.gold_daily_history(s_day), layout.table("gold", "clima_diario_historico"), gathered=True)
        stored.update(_rebuild_extremes_and_trends(spark, layout, shapes))

    with _rebuild_settings(spark):
        _side_by_side(spark, hourly_tables, daily_tables)
    for name in BATCH_TABLES:
        register_batch_table(spark, stored[name], layout, name, database)
    register_daily_tables(spark, layout, database, shapes)
    register_hourly_tables(spark, layout, database, shapes, ("bronze", "silver"))


BATCH_TABLES = {
    "clima_extremos": "Gold: holders of six national extremes per day",
    "clima_tendencias": "Gold: rolling temperature, rain and radiation trends per location",
    "clima_horario_analitico": "Gold: hourly analytics with periods and classes",
}


def publish_batch_table(spark: SparkSession, df: DataFrame, layout: Layout, name: str, database: str) -> DataFrame:
    """Replaces a batch gold table with `df`, registers it, and returns it as stored."""
    path = layout.table("gold", name)
    _overwrite(df, path)
    register_batch_table(spark, df.schema, layout, name, database)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def register_batch_table(
    spark: SparkSession, schema: T.StructType, layout: Layout, name: str, database: str
) -> None:
    path, months = layout.table("gold", name), ["ano", "mes"]
    register_table(spark, f"{database}.gold_{name}", path, schema, months, BATCH_TABLES[name], "gold")
    spark.sql(f"MSCK REPAIR TABLE {database}.gold_{name}")  # finds the months that are already there


_LAYERS = ("bronze", "silver", "gold")


def register_daily_tables(spark, layout: Layout, database: str, shapes, layers=_LAYERS) -> None:
    """Registers the daily tables of `layout` in `database`, with comments and quality tags."""
    entries = [
        ("bronze", "clima_diario", "bronze_daily", [], "Bronze: raw daily rows as text"),
        ("silver", "clima_diario", "silver_daily", ["ano", "mes"], "Silver: typed, normalised daily rows"),
        ("gold", "clima_diario_historico", "gold_daily_history", ["ano", "mes"],
         "Gold: daily history with derived measures and classes"),
    ]
    for layer, name, shape, parts, comment in entries:
        if layer in layers:
            register_table(spark, f"{database}.{layer}_{name}", layout.table(layer, name),
                           shapes[shape], parts, comment, layer)


def register_hourly_tables(spark, layout: Layout, database: str, shapes, layers=_LAYERS) -> None:
    """Registers the hourly tables of `layout` in `database`, with comments and quality tags."""
    entries = [
        ("bronze", "clima_horario", "bronze_hourly", [], "Bronze: raw hourly rows as text"),
        ("silver", "clima_horario", "silver_hourly", ["ano", "mes"], "Silver: typed, normalised hourly rows"),
        ("gold", "clima_horario_analitico", "gold_hourly", ["ano", "mes"],
         "Gold: hourly analytics with periods and classes"),
    ]
    for layer, name, shape, parts, comment in entries:
        if layer in layers:
            register_table(spark, f"{database}.{layer}_{name}", layout.table(layer, name),
                           shapes[shape], parts, comment, layer)


TABLES = [
    ("bronze", "clima_diario"),
    ("bronze", "clima_horario"),
    ("silver", "clima_diario"),
    ("silver", "clima_horario"),
    ("gold", "clima_diario_historico"),
    ("gold", "clima_extremos"),
    ("gold", "clima_tendencias"),
    ("gold", "clima_horario_analitico"),
]


def catalog_report(spark: SparkSession, database: str) -> DataFrame:
    """What the catalog and the stored rows say of each table: quality tag, partition columns, rows and days."""
    reports = []
    for layer, name in TABLES:
        table = f"{database}.{layer}_{name}"
        months = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        if months:
            spark.sql(f"MSCK REPAIR TABLE {table}")  # finds the months that are there
        (quality,) = [r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == "quality"]
        rows = spark.table(table)
        moment = "data" if "data" in rows.columns else "data_hora"
        day, count = F.col(moment), F.count("*")
        if layer == "bronze":  # kept as text, valid or not; each text is parsed once
            rows, count = rows.groupBy(moment).agg(count.alias("n")), F.coalesce(F.sum("n"), F.lit(0))
            day = parse_day(day) if moment == "data" else F.when(valid_local_hour(day), parse_local_hour(day))
        reports.append(
            rows.agg(count.alias("linhas"), F.min(day).cast("date").alias("primeiro_dia"), F.max(day).cast("date").alias("ultimo_dia"))
            .select(
                F.lit(layer).alias("camada"), F.lit(name).alias("tabela"), F.lit(quality).alias("qualidade"),
                F.array(*map(F.lit, months)).cast("array<string>").alias("particoes"), "linhas", "primeiro_dia", "ultimo_dia",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count per table of the layout, computed by Spark from the table files."""
    frames = [
        spark.read.schema("ano int").parquet(layout.table(layer, name)).select(  # a table without rows has no schema
            F.lit(layer).alias("camada"), F.lit(name).alias("tabela")
        )
        for layer, name in TABLES
    ]
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return stacked.groupBy("camada", "tabela").agg(F.count("*").alias("linhas"))
