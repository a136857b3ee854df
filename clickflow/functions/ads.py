"""Expressions over ad-click messages: ``<epoch ms> <area> <city> <user_id> <ad_id>``.

A value is valid when, split on single spaces, it has exactly five fields and the
first, fourth and fifth are all digits that fit a time and 64-bit ids.  Anything else,
NULL included, is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid message value: five single-space separated fields, fields 1, 4 and 5 all digits.
VALID_MESSAGE = r"^[0-9]+ [^ ]* [^ ]* [0-9]+ [0-9]+\z"

# The same with numbers so short that they are in range; nearly all messages are of this kind.
SHORT_MESSAGE = r"^[0-9]{1,14} [^ ]* [^ ]* [0-9]{1,18} [0-9]{1,18}\z"

LAST_EPOCH_MS = 253_402_300_799_999  # the end of year 9999; later times are no valid message


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_message(col: str | Column = "value") -> Column:
    c = _c(col)
    parts = F.split(c, " ")
    in_range = ((F.get(parts, 0).try_cast("bigint") <= LAST_EPOCH_MS)
                & F.get(parts, 3).try_cast("bigint").isNotNull() & F.get(parts, 4).try_cast("bigint").isNotNull())
    return F.coalesce(c.rlike(SHORT_MESSAGE) | (c.rlike(VALID_MESSAGE) & in_range), F.lit(False))


def message_fields(col: str | Column = "value") -> list[Column]:
    """event_time, area, city, user_id, ad_id of a valid value (undefined for invalid ones)."""
    parts = F.split(_c(col), " ")
    ms = F.get(parts, 0).try_cast("bigint")
    return [
        F.timestamp_millis(F.when(ms.between(0, LAST_EPOCH_MS), ms)).alias("event_time"),
        F.get(parts, 1).alias("area"),
        F.get(parts, 2).alias("city"),
        F.get(parts, 3).try_cast("bigint").alias("user_id"),
        F.get(parts, 4).try_cast("bigint").alias("ad_id"),
    ]


def event_ms(col: str | Column = "event_time") -> Column:
    return F.unix_millis(_c(col))


def utc_day(col: str | Column = "event_time") -> Column:
    """``yyyy-MM-dd`` of a timestamp in the session zone (UTC for these jobs)."""
    return F.date_format(_c(col), "yyyy-MM-dd")
