"""Rendering typed values as the text the bronze layer stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_decimal(c: Column) -> Column:
    """A double in plain decimal notation (no exponent), with at least one digit after the point.

    The JVM switches to scientific notation below 1e-3 and from 1e7 on (1.0E-4,
    1.23456789E8). The same digits are written out around the point, so every
    finite value reads back unchanged.
    """
    # Through an array of one value, which computes the text once and keeps generated code small.
    plain = F.get(F.transform(F.array(F.abs(c).cast("string")), _written_out), F.lit(0))
    return F.when(c < 0, F.concat(F.lit("-"), plain)).otherwise(plain)


def _written_out(text: Column) -> Column:
    digits = F.regexp_replace(F.replace(F.substring_index(text, "E", 1), F.lit("."), F.lit("")), "0+$", "")
    shift = F.substring_index(text, "E", -1).cast("int") + 1  # digits before the point
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift), digits)
    rest = F.substr(digits, shift + 1)
    large = F.concat(
        F.rpad(digits, shift, F.lit("0")), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest)
    )
    return F.when(shift <= 0, small).otherwise(large)


def as_text(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Value as text: integers as digits, doubles as the shortest round-trip decimal.

    Doubles read as the JVM renders them (61.0, 27.4, -23.5, 0.0): the shortest
    text that reads back to the same value, always with a fractional part.
    Strings pass through untouched: no trimming or case change.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        magnitude = F.abs(c)
        usual = (magnitude >= 1e-3) & (magnitude < 1e7) | (c == 0) | F.isnan(c) | (magnitude == float("inf"))
        return F.when(c.isNull(), F.lit(None).cast("string")).when(usual, c.cast("string")).otherwise(
            _plain_decimal(c)
        )
    return c.cast("string")
