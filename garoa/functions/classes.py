"""Flags and class labels of the gold tables.

Each is an ordered CASE chain, so where bands touch the first match wins: a
daily maximum of exactly 30 °C is 'agradavel', not 'quente'. Thresholds are
parameters with the published weather defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rain_flag(c: Column | str) -> Column:
    """1 when the amount is positive, else 0; null stays null."""
    c = _col(c)
    return F.when(c > 0, F.lit(1)).when(c.isNotNull(), F.lit(0)).cast("int")


def rain_class(c: Column | str, low: float = 5.0, high: float = 20.0) -> Column:
    """'baixa' up to `low` mm, 'moderada' up to `high` mm, else 'alta'; null stays null."""
    c = _col(c)
    return (
        F.when(c <= low, "baixa")
        .when(c <= high, "moderada")
        .when(c.isNotNull(), "alta")
    )


def _temp_class(c: Column, cold: float, mild: float, hot: float) -> Column:
    return (
        F.when(c < cold, "frio")
        .when(c.between(cold, mild), "agradavel")
        .when((c > mild) & (c <= hot), "quente")
        .when(c.isNotNull(), "muito_quente")
    )


def temp_class_daily(
    c: Column | str, cold: float = 18.0, mild: float = 30.0, hot: float = 35.0
) -> Column:
    """Daily maximum temperature band: frio < 18 <= agradavel <= 30 < quente <= 35 < muito_quente."""
    return _temp_class(_col(c), cold, mild, hot)


def temp_class_hourly(
    c: Column | str, cold: float = 15.0, mild: float = 25.0, hot: float = 32.0
) -> Column:
    """Hourly temperature band: frio < 15 <= agradavel <= 25 < quente <= 32 < muito_quente."""
    return _temp_class(_col(c), cold, mild, hot)


def day_period(hour: Column | str) -> Column:
    """'manha' 5-11, 'tarde' 12-17, 'noite' 18-23, and 'madrugada' for 0-4 or a null hour."""
    h = _col(hour)
    return (
        F.when(h.between(5, 11), "manha")
        .when(h.between(12, 17), "tarde")
        .when(h.between(18, 23), "noite")
        .otherwise("madrugada")
    )
