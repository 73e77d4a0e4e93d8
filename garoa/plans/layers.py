"""Batch compositions of the layer transforms, raw rows to each gold table.

The same transforms back the streaming tables; these compositions are what a
full rebuild runs. Everything stays one lazy plan, so Catalyst prunes the raw
scan to the columns a table needs and fuses the projections into one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from garoa.operators import bronze, extremes, gold, silver, trends


def silver_daily(
    raw: DataFrame, ingested_at: Column | None = None, fill_missing: bool = True
) -> DataFrame:
    """Raw daily rows -> silver daily, typed directly (same values as through bronze text)."""
    return silver.silver_daily(bronze.typed_daily(raw, ingested_at), fill_missing=fill_missing)


def silver_hourly(
    raw: DataFrame, ingested_at: Column | None = None, fill_missing: bool = True
) -> DataFrame:
    """Raw hourly rows -> silver hourly, typed directly (same values as through bronze text)."""
    return silver.silver_hourly(bronze.typed_hourly(raw, ingested_at), fill_missing=fill_missing)


def gold_daily_history(
    raw: DataFrame, ingested_at: Column | None = None, fill_missing: bool = True
) -> DataFrame:
    return gold.gold_daily_history(silver_daily(raw, ingested_at, fill_missing))


def gold_extremes(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return extremes.gold_extremes(silver_daily(raw, ingested_at))


def gold_trends(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return trends.gold_trends(gold_daily_history(raw, ingested_at))


def gold_hourly(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    return gold.gold_hourly(silver_hourly(raw, ingested_at))
