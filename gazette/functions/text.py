"""Text column expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML escapes, applied in this order; '&' must come first.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]

# Fix-ups that turn Java form encoding (url_encode) into percent-encoding of UTF-8
# bytes where only ASCII letters, digits and _ . - ~ / stay literal: a space is %20,
# '*' is escaped, '~' and '/' are kept.
URL_FIXUPS = [("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")]


def html_escape(col: Column) -> Column:
    """Escape & < > " ' for HTML text and attributes; NULL stays NULL."""
    for raw, escaped in HTML_ESCAPES:
        col = F.replace(col, F.lit(raw), F.lit(escaped))
    return col


def percent_encode(col: Column) -> Column:
    """Percent-encode the UTF-8 bytes of a string, keeping letters, digits, _ . - ~ and /."""
    col = F.url_encode(col)
    for raw, fixed in URL_FIXUPS:
        col = F.replace(col, F.lit(raw), F.lit(fixed))
    return col


def code_points(col: Column) -> Column:
    """Length in Unicode code points, without trimming."""
    return F.char_length(col)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_utc(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC with microseconds, e.g. 2026-12-15T08:00:00.000000+00:00."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock time without zone, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
