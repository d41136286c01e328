"""The probe line: its pattern, its reasons for rejection and its parsed fields.

A sensor writes one probe request per line::

    counter;address;date;time;signal;bssid;"ssid"
    000003;5E:88:13:A0:6F:C4;2016-03-09;18:02:11.480215;-61dB;Broadcast;"Casa-1"

Everything here is a plain Column expression, evaluated inside whole-stage
code generation; nothing runs in Python per row. The same expressions serve
stored capture lines, landed gzip files and topic records.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Years the capture format accepts.
DEFAULT_YEARS = "201[5-9]"


def valid_line_pattern(years: str = DEFAULT_YEARS) -> str:
    """Java regex matching a whole probe line, first to last character.

    Six digits; six upper-case hex pairs joined by colons; date; time whose
    separator before the six fraction digits may be any one character; a
    two-digit negative signal in dB; any BSSID; a double-quoted SSID. ``\\d`` is
    ASCII-only and ``.`` never matches a line break. Calendar validity is checked
    separately (see ``reject_reason``). ``years`` must match exactly four digits,
    which keeps every field before the signal at a fixed character position.
    """
    return (
        r"\A\d{6};"
        r"[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2}:[0-9A-F]{2};"
        + years + r"-[0-1][0-9]-[0-3][0-9];"
        r"[0-2][0-9]:[0-5][0-9]:[0-5][0-9].\d{6};"
        r"-\d{2}dB;"
        r'.*;".*"\z'
    )


VALID_LINE_PATTERN = valid_line_pattern()
# Session setting with the years to accept, as a regex for exactly four digits.
YEARS_CONF = "spark.probewatch.years"


def session_pattern(session: SparkSession | None = None) -> str:
    """The pattern for the years that ``session`` (else the active one) accepts.

    A thread that did not start the session has no active one, so jobs pass the
    session of the table that they work on.
    """
    session = session or SparkSession.getActiveSession()
    years = session.conf.get(YEARS_CONF, None) if session else None
    return valid_line_pattern(years or DEFAULT_YEARS)


# Reasons a line does not become a probe, in the order they are checked.
BAD_FORMAT = "bad_format"
BAD_TIMESTAMP = "bad_timestamp"
BAD_RSSI = "bad_rssi"
REASONS = (BAD_FORMAT, BAD_TIMESTAMP, BAD_RSSI)


def is_valid_line(value: Column, pattern: str | None = None) -> Column:
    """True when the whole line matches ``pattern`` (else the session's); false for null."""
    return F.coalesce(value.rlike(pattern or session_pattern()), F.lit(False))


# 1-based (position, length) of the fields that have a fixed place in every line
# matching the pattern: six-digit counter, address, date, and the time's first
# eight characters.
COUNTER_AT = (1, 6)
ADDRESS_AT = (8, 17)
DATE_AT = (26, 10)
CLOCK_AT = (37, 8)


def piece(value: Column, n: int) -> Column:
    """Piece ``n`` (from 1) of the line split at every ``;``."""
    return F.substring_index(F.substring_index(value, ";", n), ";", -1)


def _at(value: Column, where: tuple[int, int], offset: int = 0, length: int | None = None) -> Column:
    return F.substring(value, where[0] + offset, length if length is not None else where[1])


# Days in each month of a common year.
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def _clock_fields(value: Column) -> tuple[Column, ...]:
    """(year, month, day, hour, minute, second) as integers, from their fixed places."""
    def number(where: tuple[int, int], offset: int, length: int) -> Column:
        return _at(value, where, offset, length).try_cast("int")

    return (number(DATE_AT, 0, 4), number(DATE_AT, 5, 2), number(DATE_AT, 8, 2),
            number(CLOCK_AT, 0, 2), number(CLOCK_AT, 3, 2), number(CLOCK_AT, 6, 2))


def calendar_time_exists(year: Column, month: Column, day: Column,
                         hour: Column, minute: Column, second: Column) -> Column:
    """True when the fields name a real time (no month 13, 30 February or hour 24)."""
    leap = ((year % 4) == 0) & (((year % 100) != 0) | ((year % 400) == 0))
    month_days = (F.get(F.array(*[F.lit(n) for n in MONTH_DAYS]), month - 1)
                  + F.when(leap & (month == 2), 1).otherwise(0))
    return F.coalesce(day.between(1, month_days) & hour.between(0, 23)
                      & minute.between(0, 59) & second.between(0, 59), F.lit(False))


def _epoch_millis(year: Column, month: Column, day: Column,
                  hour: Column, minute: Column, second: Column) -> Column:
    days = F.unix_date(F.make_date(year, month, day)).cast("bigint")
    return (days * 86400 + hour * 3600 + minute * 60 + second) * 1000


def capture_time_exists(value: Column) -> Column:
    """Whether a pattern-matching line's date and time (to the second) exist."""
    return calendar_time_exists(*_clock_fields(value))


def capture_millis(value: Column) -> Column:
    """Epoch milliseconds (UTC) of the date (piece 3) and the time's first 8 characters.

    Defined for lines that match the pattern, where both sit at fixed places.
    The fraction of the second is dropped, so every value is a whole second.
    Impossible calendar times (month 13, 30 February, hour 24) give null.
    """
    fields = _clock_fields(value)
    return F.when(calendar_time_exists(*fields), _epoch_millis(*fields))


def reject_reason(value: Column, pattern: str | None = None) -> Column:
    """Why a line cannot become a probe, or null when it can.

    ``bad_format``: the line does not match the pattern. ``bad_timestamp``: the
    date and time are not a real calendar time. ``bad_rssi``: the fifth piece
    does not end in ``dB`` (a ``;`` before the microseconds shifts the pieces).
    """
    return (F.when(~is_valid_line(value, pattern), F.lit(BAD_FORMAT))
            .when(~capture_time_exists(value), F.lit(BAD_TIMESTAMP))
            .when(~F.coalesce(piece(value, 5).endswith("dB"), F.lit(False)),
                  F.lit(BAD_RSSI)))


def probe_fields(value: Column) -> list[Column]:
    """The six columns of the probes table, parsed from a line that passed every check.

    Apply only to lines whose ``reject_reason`` is null: the date is then known to
    exist, so it is converted without further checks.

    id_counter (sensor number, leading zeros dropped), co_mac (device address),
    ts_timestamp (epoch ms, whole seconds, UTC), qt_rssi (first three characters
    of piece 5, larger is stronger), co_BSSID (piece 6) and co_SSID (piece 7,
    quotes kept, cut at a ``;`` of the network name).
    """
    return [
        _at(value, COUNTER_AT).try_cast("int").alias("id_counter"),
        _at(value, ADDRESS_AT).alias("co_mac"),
        _epoch_millis(*_clock_fields(value)).alias("ts_timestamp"),
        F.substring(piece(value, 5), 1, 3).try_cast("int").alias("qt_rssi"),
        piece(value, 6).alias("co_BSSID"),
        piece(value, 7).alias("co_SSID"),
    ]


PROBE_COLUMNS = ["id_counter", "co_mac", "ts_timestamp", "qt_rssi", "co_BSSID", "co_SSID"]
