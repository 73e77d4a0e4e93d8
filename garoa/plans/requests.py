"""Planning a collection run: which (location, day, grain) requests are owed.

The progress ledger holds one row per feed and run (`feed`, `last_date`).
Plans are built without a cross join: every location row explodes the literal
list of grains and its day range, and per-feed ranges (one row per feed, a
proven-small broadcast) are attached by an equi-join on the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garoa.functions.calendar import parse_day

FEEDS = ("diario", "horario")


def _day(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def day_range(start: Column, end: Column) -> Column:
    """Inclusive days from start to end; empty (never reversed) when start is after end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def request_grid(
    locations: DataFrame,
    start: str | dt.date = "2025-11-08",
    end: str | dt.date = "2025-11-14",
    grains: tuple[str, ...] = FEEDS,
) -> DataFrame:
    """Every listed location x every day of [start, end] x every chosen grain."""
    return (
        locations.select(
            "codigo_ibge", "latitude", "longitude",
            F.explode(day_range(_day(start), _day(end))).alias("data"),
        )
        .select(
            "codigo_ibge", "data", F.explode(F.array(*[F.lit(g) for g in grains])).alias("grao"),
            "latitude", "longitude",
        )
    )


def pending_ranges(
    ledger: DataFrame, as_of: str | dt.date = "2025-12-01", feeds: tuple[str, ...] = FEEDS
) -> DataFrame:
    """Per feed, the first and last pending day (start after end means nothing is pending).

    A feed's marker is its greatest valid `last_date`; invalid text counts as
    absent. Without a marker only yesterday (as_of - 1) is pending. The ledger
    folds into one row with a global aggregate, then one row per feed.
    """
    day = parse_day("last_date")
    markers = ledger.agg(
        *[F.max(F.when(F.col("feed") == f, day)).alias(f"m{i}") for i, f in enumerate(feeds)]
    )
    yesterday = F.date_sub(_day(as_of), 1)
    per_feed = markers.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feed"), F.col(f"m{i}").alias("marker"))
                    for i, f in enumerate(feeds)
                ]
            )
        )
    )
    return per_feed.select(
        "feed",
        F.coalesce(F.date_add("marker", 1), yesterday).alias("inicio"),
        yesterday.alias("fim"),
    )


def pending_dates(
    ledger: DataFrame, as_of: str | dt.date = "2025-12-01", feeds: tuple[str, ...] = FEEDS
) -> DataFrame:
    """One row per feed and day still to collect, through yesterday in São Paulo."""
    return pending_ranges(ledger, as_of, feeds).select(
        "feed", F.explode(day_range(F.col("inicio"), F.col("fim"))).alias("data")
    )


def latest_planned_days(responses: DataFrame) -> DataFrame:
    """Ledger rows to append: per (incremental run, grain), the latest day it requested.

    Backfill runs add nothing, and a run advances its marker whether or not its
    requests succeeded (failed days are replayed from their outcomes instead).
    """
    latest = F.coalesce(
        F.date_format(F.max(parse_day("data_pedida")), "yyyy-MM-dd"), F.max("data_pedida")
    )
    return (
        responses.where(F.col("modo") == "incremental")
        .groupBy("execucao_id", "grao")
        .agg(latest.alias("last_date"))
        .select(F.col("grao").alias("feed"), "last_date")
    )


def requests_to_fetch(
    locations: DataFrame,
    ledger: DataFrame,
    outcomes: DataFrame,
    as_of: str | dt.date = "2025-12-01",
    feeds: tuple[str, ...] = FEEDS,
) -> DataFrame:
    """Pending (grain, location, day) requests minus those already answered usefully."""
    ranges = pending_ranges(ledger, as_of, feeds)
    grid = (
        locations.select(
            "codigo_ibge", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("grao")
        )
        .join(F.broadcast(ranges), F.col("grao") == F.col("feed"))
        .select("grao", "codigo_ibge", F.explode(day_range(F.col("inicio"), F.col("fim"))).alias("data"))
    )
    answered = outcomes.where(F.col("outcome").isin("ok", "empty")).select(
        "grao", "codigo_ibge", parse_day("data_pedida").alias("data")
    )
    return grid.join(answered, ["grao", "codigo_ibge", "data"], "left_anti")
