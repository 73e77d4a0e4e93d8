"""Collection runs: plan requests, fetch on executors, store the log, land raw rows, advance the ledger.

Order matters because plain Parquet has no transactions: the response log is
stored first (one folder per run and grain, replaced if the run is redone),
raw rows are derived from the stored log and published per landing day, and
only then does an incremental run append its progress to the ledger. A crash
at any point leaves the ledger behind, so the next run redoes the same days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garoa import schemas
from garoa.plans import outcomes
from garoa.plans.requests import FEEDS, day_range, pending_ranges, request_grid
from garoa.sources import fetch as fetching
from garoa.sources import payloads, raw_files


def run_id_for(day: str | dt.date, number: int = 1) -> int:
    """Run id: the run day as yyyymmdd times 100 plus the run's number that day."""
    d = dt.date.fromisoformat(str(day))
    return int(d.strftime("%Y%m%d")) * 100 + number


def store_log(log: DataFrame, log_root: str) -> None:
    """Writes a run's attempt log, replacing that run and grain if it was stored before."""
    log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "execucao_id", "grao"
    ).parquet(log_root)


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(log_root).select(*schemas.RESPONSES.names)


def collect_grain(
    spark: SparkSession,
    requests: DataFrame,
    grain: str,
    policy: fetching.RetryPolicy,
    run_id: int,
    mode: str,
    locations: DataFrame,
    landing_root: str,
    log_root: str,
    **fetch_options,
) -> DataFrame:
    """Fetches one grain's requests, stores the log, publishes raw rows; returns the outcomes.

    `fetch_options` go to `sources.fetch.fetch`: transport, sleep, recorded,
    partitions, in_flight, endpoints.
    """
    log = fetching.fetch(requests, grain, policy, run_id, mode, **fetch_options)
    store_log(log, log_root)
    stored = read_log(spark, log_root).where(
        (F.col("execucao_id") == run_id) & (F.col("grao") == grain)
    )
    if grain == "diario":
        rows = payloads.landed_daily(payloads.raw_daily_from_responses(stored, locations))
        raw_files.publish_raw(rows, f"{landing_root}/diario", schemas.RAW_DAILY)
    else:
        rows = payloads.landed_hourly(payloads.raw_hourly_from_responses(stored, locations))
        raw_files.publish_raw(rows, f"{landing_root}/horario", schemas.RAW_HOURLY)
    return outcomes.classify_responses(stored)


def _policy(grain: str, mode: str) -> fetching.RetryPolicy:
    if mode == "backfill":
        return fetching.BACKFILL
    return fetching.DAILY if grain == "diario" else fetching.HOURLY


def collect_incremental(
    spark: SparkSession,
    locations: DataFrame,
    ledger_path: str,
    landing_root: str,
    log_root: str,
    as_of: str | dt.date,
    grains: tuple[str, ...] = FEEDS,
    run_number: int = 1,
    **fetch_options,
) -> DataFrame:
    """Collects every pending day of the chosen grains and advances their markers.

    Returns the failure summary of the run (per grain and day: requests,
    failures, empty answers).
    """
    run_id = run_id_for(as_of, run_number)
    ledger = spark.read.schema(schemas.LEDGER).parquet(ledger_path)
    ranges = pending_ranges(ledger, as_of, grains).where(F.col("inicio") <= F.col("fim")).cache()
    results = []
    for grain in grains:
        planned = ranges.where(F.col("feed") == grain)
        requests = (
            locations.select("codigo_ibge", "latitude", "longitude", F.lit(grain).alias("feed"))
            .join(F.broadcast(planned), "feed")
            .select(
                "codigo_ibge", "latitude", "longitude",
                F.explode(
                    F.transform(day_range(F.col("inicio"), F.col("fim")), lambda d: d.cast("string"))
                ).alias("data_pedida"),
            )
        )
        results.append(
            collect_grain(
                spark, requests, grain, _policy(grain, "incremental"), run_id, "incremental",
                locations, landing_root, log_root, **fetch_options,
            )
        )
    # Progress is recorded only after the raw rows are published.
    advanced = ranges.select(
        F.col("feed"), F.date_format("fim", "yyyy-MM-dd").alias("last_date")
    )
    advanced.write.mode("append").parquet(ledger_path)
    ranges.unpersist()
    summary = results[0]
    for extra in results[1:]:
        summary = summary.unionByName(extra)
    return outcomes.split_failures(summary)


def collect_backfill(
    spark: SparkSession,
    locations: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    landing_root: str,
    log_root: str,
    run_id: int,
    **fetch_options,
) -> DataFrame:
    """Collects an explicit range of days for both grains and replaces those landing days.

    The progress ledger is not touched. Returns the run's failure summary.
    """
    grid = request_grid(locations, start, end, FEEDS)
    results = []
    for grain in FEEDS:
        requests = grid.where(F.col("grao") == grain).select(
            "codigo_ibge", "latitude", "longitude", F.col("data").cast("string").alias("data_pedida")
        )
        results.append(
            collect_grain(
                spark, requests, grain, _policy(grain, "backfill"), run_id, "backfill",
                locations, landing_root, log_root, **fetch_options,
            )
        )
    return outcomes.split_failures(results[0].unionByName(results[1]))
