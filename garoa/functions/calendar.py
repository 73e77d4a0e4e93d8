"""Day and wall-clock hour parsing.

Days are `YYYY-MM-DD` text and hours `YYYY-MM-DDTHH:MM` São Paulo wall-clock
text with no zone. Hours become TIMESTAMP_NTZ so a session time zone can never
shift them (a zoned cast would move midnight on a daylight-saving switch).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOCAL_HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """The text as a DATE when it is a valid `yyyy-MM-dd` calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))


def parse_local_hour(c: Column | str) -> Column:
    """Local text read as TIMESTAMP_NTZ the way a SQL cast reads it; unparsable gives null."""
    return _col(c).try_cast("timestamp_ntz")


def valid_local_hour(c: Column | str) -> Column:
    """True when the text is a real `YYYY-MM-DDTHH:MM` local time (false for null)."""
    c = _col(c)
    ok = c.rlike(LOCAL_HOUR_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()
    return F.coalesce(ok, F.lit(False))


def calendar_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day of month of a date or timestamp, as ints."""
    c = _col(c)
    return F.year(c), F.month(c), F.dayofmonth(c)
