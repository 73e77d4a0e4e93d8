"""One row per key: latest-ingested deduplication and merges of late batches.

Deduplication is a grouped `max` over a struct of (`ingested_at`, rest of the row).
It aggregates partially before the shuffle, so a key delivered many times is
combined map-side; the winner is always one whole input row, and because the
whole row breaks ties the choice is deterministic, which makes merges
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: list[str], order_col: str = "ingested_at") -> DataFrame:
    """Exactly one row per key: the one with the greatest `order_col` (any of tied rows)."""
    others = [c for c in rows.columns if c not in keys]
    ordered = F.struct(
        F.col(order_col).alias("__o"), F.struct(*[F.col(c) for c in others]).alias("__row")
    )
    return rows.groupBy(*keys).agg(F.max(ordered).alias("__w")).select(
        *[F.col(f"__w.__row.{c}").alias(c) if c in others else F.col(c) for c in rows.columns]
    )


def silver_daily_latest(silver: DataFrame) -> DataFrame:
    """Silver daily deduplicated to one row per (codigo_ibge, data), null days dropped."""
    return latest_per_key(silver.where(F.col("data").isNotNull()), ["codigo_ibge", "data"])


def silver_hourly_latest(silver: DataFrame) -> DataFrame:
    """Silver hourly deduplicated to one row per (municipio, uf, data_hora), null hours dropped.

    Few hours are delivered twice, so combining them before the shuffle saves little.
    Rows are dealt by location and day instead: the hours of a day stay together and
    compress well, and they are sorted once.
    """
    day = ["municipio", "uf", "ano", "mes", "dia"]
    return latest_per_key(
        silver.where(F.col("data_hora").isNotNull()).repartition(*day), [*day, "data_hora"]
    )


def merge_latest(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: keys in the batch take one of their batch rows; other keys keep their row.

    Both sides may repeat keys. The result has exactly one row per key present
    in either side, and merging the same batch again changes nothing.
    """
    batch_one = latest_per_key(batch, keys)
    kept = existing.join(batch_one.select(*keys), keys, "left_anti")
    kept_one = latest_per_key(kept, keys)
    return kept_one.unionByName(batch_one)
