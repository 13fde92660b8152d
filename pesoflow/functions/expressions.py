"""Column expressions. All are built-in Spark functions, so they stay inside codegen."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import lru_cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from pesoflow.config import LOCAL_ZONE



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch(seconds: str | Column) -> Column:
    """Epoch seconds, whole or fractional, to a naive UTC timestamp, independent of the session zone."""
    micros = F.round(col(seconds) * 1_000_000).try_cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_timestamp(text: str | Column) -> Column:
    """Date or date-time text to a naive timestamp; a bare date is midnight, bad text is NULL."""
    return col(text).try_cast("timestamp_ntz")


_HORIZON = dt.datetime(2100, 1, 1)


@lru_cache
def _steady_offset(zone: str) -> tuple[dt.datetime, int]:
    """The UTC midnight from which a zone keeps one offset until the horizon, and its seconds."""
    rules = ZoneInfo(zone)
    offset = lambda day: day.replace(tzinfo=dt.UTC).astimezone(rules).utcoffset()
    since, last = _HORIZON, offset(_HORIZON)
    while since.year > 1900 and offset(since - dt.timedelta(days=1)) == last:
        since -= dt.timedelta(days=1)
    return since, int(last.total_seconds())


def to_local_time(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Naive UTC timestamp to the wall-clock time of `zone` (daylight saving included).

    From the last change of the zone's offset on, adding that offset gives the same time
    much faster than a lookup of the zone's rules for each row.
    """
    since, offset = _steady_offset(zone)
    naive = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    steady = (col(ts) >= naive(since)) & (col(ts) < naive(_HORIZON))
    return F.when(steady, F.timestamp_add("SECOND", F.lit(offset), col(ts))).otherwise(
        F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts))
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a naive UTC timestamp."""
    return F.to_date(col(ts))


def local_date(ts_local: str | Column) -> Column:
    """Calendar date of a timestamp that is already local wall-clock time."""
    return F.to_date(col(ts_local))


def zero_fill(c: str | Column) -> Column:
    """NULL price to 0."""
    return F.coalesce(col(c), F.lit(0.0))


def price_fallback(side: str | Column, price: str | Column) -> Column:
    """A missing ask or bid takes the single quoted price, then 0."""
    return F.coalesce(col(side), col(price), F.lit(0.0))


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b - 1; NULL when b is 0 or either side is NULL."""
    b = col(b)
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(F.try_divide(col(a), b) - 1)


def _token_text(c: Column, dtype: str) -> Column:
    """Length-prefixed text of one value ("<length>:<text>"), or "N" for NULL.

    The prefix makes the joined text unambiguous whatever characters the values hold.
    """
    if dtype == "mean":
        # A mean's last bits depend on the order of its sum, so the token takes seven digits.
        c = c.cast("float")
    if dtype in ("double", "mean"):
        # -0.0 + 0.0 is +0.0, so zeros of either sign render alike.
        text = (c + F.lit(0).cast("float")).cast("string")
    elif dtype == "timestamp":
        text = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c).cast(
            "string"
        )
    else:
        text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def surrogate_key(columns: Sequence[tuple[str, str]]) -> Column:
    """32-hex MD5 over the encoded values joined by '-'.

    `columns` lists (name, type) pairs with type "string", "double", "mean" or "timestamp".
    Rows equal in all values get the same token; distinct rows get distinct texts.
    """
    parts: Iterable[Column] = (_token_text(F.col(n), t) for n, t in columns)
    return F.md5(F.concat_ws("-", *parts))


TOKEN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("exchange_name", "string"),
    ("indicator_description", "string"),
    ("source_reference", "string"),
    ("bid_price", "double"),
    ("total_bid_price", "double"),
    ("ask_price", "double"),
    ("total_ask_price", "double"),
    ("avg_total_bid_price", "mean"),
    ("avg_total_ask_price", "mean"),
    ("updated_ars_at", "timestamp"),
    ("extracted_ars_at", "timestamp"),
    ("processed_ars_at", "timestamp"),
)
