"""Expressions over web-server access lines.

``ip - - dd/MM/yyyy:HH:mm:ss +0000 METHOD url HTTP/1.1 status bytes "-" "agent"``:
split on single spaces, field 3 is the time and field 6 the URL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fields(col: str | Column = "value") -> Column:
    return F.split(_c(col), " ")


def field(col: str | Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL when the line is shorter."""
    return F.get(fields(col), i)


def n_fields(col: str | Column = "value") -> Column:
    return F.size(fields(col))


def log_time(col: str | Column = "value") -> Column:
    """Field 3 parsed as ``dd/MM/yyyy:HH:mm:ss``; NULL for impossible times."""
    return F.try_to_timestamp(field(col, 3), F.lit(LOG_TIME_FORMAT))
