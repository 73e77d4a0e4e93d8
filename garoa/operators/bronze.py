"""Bronze layer: raw rows as text, stamped with the ingestion time.

Bronze keeps every raw row exactly as delivered, only rendered as text, so a
later change to the typing rules can be replayed without refetching. These are
plain projections and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garoa import schemas
from garoa.functions.text import as_text

# Raw daily column -> bronze column; the landing partition `date` is not carried.
_DAILY_SOURCES = {"municipio": "nome", "uf": "nome_uf"}


def _stamp(ingested_at: Column | None) -> Column:
    return (ingested_at if ingested_at is not None else F.current_timestamp()).cast("timestamp")


def bronze_daily(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw daily rows -> the 19-column all-text bronze daily table.

    `ingested_at` defaults to the processing time of the batch (one value per
    micro-batch on a stream); tests can pin it with a literal.
    """
    types = {f.name: f.dataType for f in raw.schema}
    cols = []
    for name in schemas.BRONZE_DAILY_COLUMNS[:-1]:
        source = _DAILY_SOURCES.get(name, name)
        cols.append(as_text(F.col(source), types.get(source)).alias(name))
    return raw.select(*cols, _stamp(ingested_at).alias("ingested_at"))


def bronze_hourly(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw hourly rows -> the 10-column all-text bronze hourly table."""
    types = {f.name: f.dataType for f in raw.schema}
    cols = [
        as_text(F.col(name), types.get(name)).alias(name)
        for name in schemas.BRONZE_HOURLY_COLUMNS[:-1]
    ]
    return raw.select(*cols, _stamp(ingested_at).alias("ingested_at"))


def typed_daily(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw daily rows under bronze column names, types kept: the batch shortcut to silver."""
    cols = [F.col(_DAILY_SOURCES.get(n, n)).alias(n) for n in schemas.BRONZE_DAILY_COLUMNS[:-1]]
    return raw.select(*cols, _stamp(ingested_at).alias("ingested_at"))


def typed_hourly(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw hourly rows under bronze column names, types kept: the batch shortcut to silver."""
    cols = [F.col(n) for n in schemas.BRONZE_HOURLY_COLUMNS[:-1]]
    return raw.select(*cols, _stamp(ingested_at).alias("ingested_at"))
