"""Scalar expressions that are independent of the session time zone and ANSI mode."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.schema import LABELS

_MICROS_PER_HOUR = 3_600_000_000


def status_to_label(status: Column, strict: bool = False) -> Column:
    """Map a status to its label by exact match. Unknown values give null, or raise if `strict`."""
    label = F.coalesce(
        *[F.when(status == name, class_id) for name, class_id in LABELS.items()]
    )
    if not strict:
        return label
    return F.coalesce(
        label, F.raise_error(F.format_string("invalid label: '%s'", status))
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, or null if it is invalid or outside the years 1 to 9999."""
    month_start = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
