"""Zone-free timestamp helpers.

All times are ``timestamp_ntz``. Spark's ``date_trunc`` and pattern parsers return zoned
timestamps, so truncation here is interval arithmetic on the wall time and ISO-like text
goes through ``try_cast(... as timestamp_ntz)``; neither depends on the session zone.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _dec

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text layouts the lenient parser knows besides ISO ('YYYY-MM-DD[ T]HH:MM:SS[.ffffff]').
US_LAYOUT = "us"  # 'MM/DD/YYYY HH:MM:SS[.ffffff]'
ISO_LAYOUT = "iso"
DEFAULT_LAYOUTS = (ISO_LAYOUT, US_LAYOUT)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime, without zone conversion."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def _seconds(ts: Column) -> Column:
    # Seconds with their fraction, as decimal(8,6): exact to the microsecond.
    return F.extract(F.lit("SECOND"), ts)


def truncate_ms(ts: ColumnOrName) -> Column:
    """Cut a timestamp to whole milliseconds (drops the sub-millisecond digits)."""
    ts = _col(ts)
    sec = _seconds(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec % F.lit(_dec.Decimal("0.001")))


def truncate_seconds(ts: ColumnOrName) -> Column:
    """Cut a timestamp to whole seconds."""
    ts = _col(ts)
    sec = _seconds(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec - F.floor(sec))


def _us_to_iso(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})([ T])", "$3-$1-$2 ")


def _pad_iso(text: Column) -> Column:
    # A one-digit month or day from the US layout becomes two digits.
    return F.regexp_replace(
        F.regexp_replace(text, r"^(\d{4})-(\d)-", "$1-0$2-"), r"^(\d{4}-\d{2})-(\d)([ T])", "$1-0$2$3"
    )


def try_parse_ts(text: ColumnOrName, layouts: tuple[str, ...] = DEFAULT_LAYOUTS) -> Column:
    """Lenient parse of text to ``timestamp_ntz``: the first layout that parses wins.

    ``layouts`` holds ``"iso"``, ``"us"`` or Java datetime patterns. Blank text and junk
    give NULL. Java patterns go through Spark's zoned parser and back, which is exact in a
    session zone without daylight-saving gaps (UTC is recommended).
    """
    text = _col(text)
    attempts = []
    for layout in layouts:
        if layout == ISO_LAYOUT:
            attempts.append(F.trim(text).try_cast("timestamp_ntz"))
        elif layout == US_LAYOUT:
            iso = _pad_iso(_us_to_iso(text))
            us = F.when(text.rlike(r"^\s*\d{1,2}/\d{1,2}/\d{4}[ T]"), F.trim(iso).try_cast("timestamp_ntz"))
            attempts.append(us)
        else:
            attempts.append(F.try_to_timestamp(text, F.lit(layout)).cast("timestamp_ntz"))
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def parse_ts(text: ColumnOrName, layouts: tuple[str, ...] = DEFAULT_LAYOUTS,
             what: str = "timestamp") -> Column:
    """Strict parse: blank text is NULL and any other text that does not parse raises."""
    text = _col(text)
    unparseable = F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), text, F.lit("'"))).cast("timestamp_ntz")
    return F.coalesce(try_parse_ts(text, layouts), F.when(~is_blank(text), unparseable))


def parse_date(text: ColumnOrName, strict: bool = True, what: str = "date") -> Column:
    """Text to date via the timestamp parser, dropping the time of day."""
    text = _col(text)
    ts = parse_ts(text, what=what) if strict else try_parse_ts(text)
    return ts.cast("date")


def to_midnight(value: ColumnOrName) -> Column:
    """A date or timestamp widened to the midnight ``timestamp_ntz`` of its day."""
    return _col(value).cast("date").cast("timestamp_ntz")


def minus_interval(ts: Column, days: int = 0, hours: int = 0, minutes: int = 0,
                   seconds: float = 0) -> Column:
    """``ts`` minus a day-time interval (used for freshness windows)."""
    return ts - F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(seconds))
