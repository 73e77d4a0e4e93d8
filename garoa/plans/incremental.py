"""Keeping the partitioned batch tables current when late rows arrive.

Tables are Parquet folders partitioned by (ano, mes), that of extremes by day
below these. An update computes the new contents of only the partitions the late rows can reach, writes them to
a staging folder under the session's shared checkpoint root (which also
cuts the lineage), and then replaces exactly those partitions with a dynamic
partition overwrite. The rest of the table is never read or rewritten, and
the result equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from garoa import schemas
from garoa.operators import dedup, extremes, trends
from garoa.session import work_dir

PARTITIONS = ["ano", "mes"]
DAY_PARTITIONS = [*PARTITIONS, "dia"]


def _overwrite(df: DataFrame, path: str, mode: str, by: list[str]) -> None:
    """Rows are gathered by partition first, so that each has few files; large ones are split over several tasks."""
    df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        *by
    ).parquet(path)


def write_table(df: DataFrame, path: str, by: list[str] = PARTITIONS) -> None:
    """Replaces the whole table at `path` with `df`, partitioned by the columns `by`."""
    _overwrite(df, path, "static", by)


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def stage(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Writes `rows` under the shared checkpoint root and reads them back (a lineage cut)."""
    staging = work_dir(spark, "staging")
    rows.write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging).select(*rows.columns)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, by: list[str] = PARTITIONS) -> None:
    """Stages `rows`, then overwrites only the partitions they contain."""
    _overwrite(stage(spark, rows), path, "dynamic", by)


def _partition_predicate(parts: DataFrame) -> Column:
    """A literal predicate on (ano, mes) selecting exactly the given partitions.

    The partition list is planning metadata, at most one row per month of
    history, so it is fetched to the driver and the scan is pruned statically
    to those folders (the null partition holds rows without a day).
    """
    keys = {(r["ano"], r["mes"]) for r in parts.select(*PARTITIONS).distinct().collect()}
    dated = sorted(a * 100 + m for a, m in keys if a is not None and m is not None)
    predicate = (F.col("ano") * 100 + F.col("mes")).isin(dated) if dated else F.lit(False)
    if any(a is None or m is None for a, m in keys):
        predicate = predicate | F.col("ano").isNull() | F.col("mes").isNull()
    return predicate


def _in_partitions(table: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of `table` in the given (ano, mes) partitions, read from those folders only."""
    return table.where(_partition_predicate(parts))


def update_extremes(
    spark: SparkSession, path: str, silver_all: DataFrame, silver_new: DataFrame
) -> None:
    """Recomputes the extremes of every day touched by `silver_new` and rewrites only these days.

    The table at `path` must be partitioned by DAY_PARTITIONS, and `silver_all`
    must already include the new rows. Each touched day is recomputed over all
    of its rows, ties included; the files of other days stay as they are.
    """
    touched = silver_new.where(F.col("data").isNotNull()).select(*PARTITIONS, "data").distinct().cache()
    months = touched.select(*PARTITIONS).distinct()
    in_months = silver_all.where(_partition_predicate(months))
    recomputed = extremes.gold_extremes(in_months.join(touched, [*PARTITIONS, "data"], "left_semi"))
    replace_partitions(spark, recomputed, path, DAY_PARTITIONS)
    touched.unpersist()


def _by_location(rows: DataFrame, others: DataFrame, how: str = "inner", also: Column | None = None) -> DataFrame:
    """`rows` joined with `others` by location, where a missing location equals a missing one."""
    others = others.withColumnRenamed("codigo_ibge", "__place")
    same = F.col("codigo_ibge").eqNullSafe(F.col("__place"))
    return rows.join(others, same if also is None else same & also, how).drop("__place")


def update_trends(
    spark: SparkSession,
    path: str,
    history_old: DataFrame,
    history_new: DataFrame,
    long: int = 30,
    lookback_days: int = 62,
) -> None:
    """Brings the trends table up to date after `history_new` rows arrive.

    Only locations with new rows are recomputed, and only from a recent cut:
    `lookback_days` before the month of the earliest new row. A location's
    rows before the month of its own first new row cannot change (frames look
    back, monthly totals of earlier months are untouched), so they keep their
    stored values. Every recomputed row written has a complete frame: a
    location is recomputed from the cut only when at least `long - 1` of its
    rows lie between the cut and that month, otherwise (or when a new row has
    no day, which sorts first) from its whole history.

    A row can change if it lies between the location's first new row and
    `long - 1` rows past its last new row (row frames), or in a month that
    received new rows (monthly totals). The partitions holding such rows are
    rewritten: recomputed rows for the affected locations from their first
    new month, stored rows for everything else.
    """
    import datetime as dt

    month_key = F.col("ano") * 100 + F.col("mes")
    flagged = history_old.withColumn("__new", F.lit(False)).unionByName(
        history_new.withColumn("__new", F.lit(True))
    )
    firsts = (
        history_new.groupBy("codigo_ibge")
        .agg(
            F.min("data").alias("__d0"),
            F.max(F.col("data").isNull().cast("int")).alias("__undated"),
        )
        .withColumn("__m0", F.when(F.col("__undated") == 0, F.trunc("__d0", "month")))
        .withColumn("__m0_key", F.year("__m0") * 100 + F.month("__m0"))
        .cache()
    )
    earliest = firsts.agg(F.min("__m0")).first()[0]
    if earliest is None:
        candidates = _by_location(flagged, firsts.select("codigo_ibge"), "left_semi")
    else:
        cut = earliest - dt.timedelta(days=lookback_days)
        cut_key = cut.year * 100 + cut.month
        recent = flagged.where((month_key >= cut_key) & (F.col("data") >= F.lit(cut)))
        context = (
            _by_location(recent, firsts.select("codigo_ibge", "__m0"))
            .where(~F.col("__new") & (F.col("data") < F.col("__m0")))
            .groupBy("codigo_ibge")
            .agg(F.count("*").alias("__ctx"))
        )
        bounded = (
            _by_location(firsts, context, "left")
            .where(F.col("__m0").isNotNull() & (F.coalesce(F.col("__ctx"), F.lit(0)) >= long - 1))
            .select("codigo_ibge")
        )
        whole = _by_location(firsts.select("codigo_ibge"), bounded, "left_anti")
        candidates = _by_location(recent, bounded, "left_semi").unionByName(
            _by_location(flagged, whole, "left_semi")
        )
    recomputed = stage(
        spark, trends.gold_trends(candidates, long=long, carry=("__new",), position="__rn")
    )
    spans = recomputed.where(F.col("__new")).groupBy("codigo_ibge").agg(
        F.min("__rn").alias("__first"), F.max("__rn").alias("__last")
    )
    new_months = (
        recomputed.where(F.col("__new"))
        .select("codigo_ibge", *PARTITIONS)
        .distinct()
        .withColumn("__month_new", F.lit(True))
    )
    same_month = F.col("ano").eqNullSafe(F.col("__ano")) & F.col("mes").eqNullSafe(F.col("__mes"))
    new_months = new_months.withColumnsRenamed({"ano": "__ano", "mes": "__mes"})
    reach = _by_location(_by_location(recomputed, spans), new_months, "left", same_month)
    changed = reach.where(
        F.col("__rn").between(F.col("__first"), F.col("__last") + (long - 1))
        | F.coalesce(F.col("__month_new"), F.lit(False))
    )
    months = changed.select(*PARTITIONS).distinct()
    starts = firsts.select("codigo_ibge", "__m0_key")
    # Recomputed rows count from the location's first new month (all months if a new row is undated).
    # Rows without a day lie before any month.
    from_start = F.col("__m0_key").isNull() | F.coalesce(month_key >= F.col("__m0_key"), F.lit(False))
    fresh = (
        _by_location(_in_partitions(recomputed, months), starts)
        .where(from_start)
        .select(*schemas.TRENDS_COLUMNS)
    )
    current = _in_partitions(read_table(spark, path, schemas.TRENDS_COLUMNS), months)
    kept = _by_location(current, starts, "left_anti").unionByName(
        _by_location(current, starts).where(~from_start).select(*schemas.TRENDS_COLUMNS)
    )
    replace_partitions(spark, kept.unionByName(fresh), path)
    firsts.unpersist()


def merge_into(
    spark: SparkSession, path: str, batch: DataFrame, keys: tuple[str, ...] = ("codigo_ibge", "data")
) -> None:
    """Upserts `batch` into the deduplicated table at `path`, one row per key.

    A key lives in exactly one (ano, mes) partition, so only the partitions of
    the batch's keys are read, merged and rewritten. Rows with a null day are
    dropped. The winner among candidate rows is deterministic, so applying the
    same batch again leaves the table unchanged.
    """
    rows = batch.where(F.col("data").isNotNull())
    months = rows.select(*PARTITIONS).distinct()
    columns = rows.columns
    current = _in_partitions(read_table(spark, path, columns), months)
    merged = dedup.merge_latest(current, rows, list(keys))
    replace_partitions(spark, merged.select(*columns), path)
