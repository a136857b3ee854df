"""Expressions over the raw user action record.

The raw table keeps the source's sentinels: ``-1`` for "no click" and the text
``null`` for "no list".  Lists are comma-joined ids that may carry padding spaces,
repeats and trailing commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of the raw action record.
NO_CLICK = -1
NO_LIST = "null"

KIND_CLICK = 0
KIND_ORDER = 1
KIND_PAY = 2


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_click(col: str | Column = "click_category_id") -> Column:
    """A click row: the click id is neither NULL nor -1."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(NO_CLICK))


def has_list(col: str | Column) -> Column:
    """A list field holds a list: not NULL, not empty and not the text 'null'."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit(NO_LIST))


def is_order(col: str | Column = "order_category_ids") -> Column:
    return has_list(col)


def is_pay(col: str | Column = "pay_category_ids") -> Column:
    return has_list(col)


def id_list(col: str | Column) -> Column:
    """Comma list to ``array<bigint>``: elements trimmed, empty and non-integer ones skipped.

    NULL stays NULL; the text 'null' and an empty text give an empty array.  Element
    order and repeats are kept.  Built from ``split``, an array cast and
    ``array_compact`` so it runs in generated code (no lambda functions).
    """
    parts = F.split(F.trim(_c(col)), " *, *")
    return F.array_compact(parts.try_cast("array<bigint>"))


def id_list_or_null(col: str | Column) -> Column:
    """Like :func:`id_list`, but NULL for NULL or the text 'null'."""
    c = _c(col)
    return F.when(c.isNull() | (c == F.lit(NO_LIST)), F.lit(None)).otherwise(id_list(c))


def list_or_empty(col: str | Column) -> Column:
    """Elements of a list field, or an empty array when it holds no list."""
    return F.when(has_list(col), id_list(col)).otherwise(F.array().cast("array<bigint>"))


def action_utc(col: str | Column = "action_time") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (UTC) to a timestamp; NULL when invalid."""
    return F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd HH:mm:ss"))
