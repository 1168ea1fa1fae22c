"""Time parsing and arithmetic as column expressions, independent of the session
time zone wherever the input carries its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP date as sent in a response header, e.g. "Sun, 02 Nov 2025 01:00:00 GMT";
# the weekday prefix is checked by shape and skipped, since Spark cannot parse it.
HTTP_DATE_PATTERN = r"^[A-Za-z]{3}, \d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} (GMT|UTC)$"


def http_date(value: Column) -> Column:
    """Instant of an HTTP date header value; NULL if absent or unparsable."""
    body = F.regexp_replace(F.substring(value, 6, 64), r" (GMT|UTC)$", "Z")
    return F.when(value.rlike(HTTP_DATE_PATTERN), F.try_to_timestamp(body, F.lit("dd MMM yyyy HH:mm:ssX")))


def iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 date-time; text without an offset is read as UTC."""
    has_offset = text.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$")
    with_zone = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(with_zone))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from start to end; negative when end precedes start.

    Seconds first, then hours, so the double matches ``timedelta.total_seconds() / 3600``.
    """
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 1e6 / 3600.0


def round_cents_half_even(x: Column) -> Column:
    """Round a double to cents as the exact binary value dictates, ties to even.

    ``round``/``bround`` go through the shortest decimal text of the double and
    differ on values such as 2.675; Java's DecimalFormat rounds the exact value.
    """
    return F.call_function("format_number", x, F.lit("0.00")).try_cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the day of an instant in UTC, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / 3_600_000_000), F.lit(24)).cast("bigint")


def weekday_abbrev(ts: Column) -> Column:
    """'Mon'..'Sun' of an instant in UTC."""
    return F.date_format(ts, "EEE")
