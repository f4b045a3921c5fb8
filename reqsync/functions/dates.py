"""Column expressions for mixed-format dates, spreadsheet serial dates and file name date stamps."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike, as_column

_YEAR = r"((?!0000)\d{4})"

# Maps each date format to a regex and a replacement that reorders it as year-month-day.
DATE_FORMATS = {
    "yyyy-MM-dd": (rf"{_YEAR}-(\d\d)-(\d\d)", "$1-$2-$3"),
    "MM-dd-yyyy": (rf"(\d\d)-(\d\d)-{_YEAR}", "$3-$1-$2"),
    "M/d/yyyy": (rf"(\d\d?)/(\d\d?)/{_YEAR}", "$3-$1-$2"),
    "M/d/yy": (r"(\d\d?)/(\d\d?)/(\d\d)", "20$3-$1-$2"),
    "yyyyMMdd": (rf"{_YEAR}(\d\d)(\d\d)", "$1-$2-$3"),
    "M.d.yy": (r"(\d\d?)\.(\d\d?)\.(\d\d)", "20$3-$1-$2"),
}
CELL_FORMATS = ("yyyy-MM-dd", "MM-dd-yyyy", "M/d/yyyy", "M/d/yy")
PADDED_STAMP = "yyyyMMdd"
SHORT_STAMP = "M.d.yy"

# The CRM's sentinel value for a missing start date.
UNKNOWN_DATE = date(1901, 1, 1)

# Epoch for spreadsheet serial dates; the limits correspond to the years 1 and 9999.
SERIAL_ORIGIN = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"
SERIAL_LIMITS = (-693593, 2958465.99999)
SECONDS_PER_DAY = 86400


def parse_timestamp(text: ColumnLike, formats: Iterable[str] = CELL_FORMATS) -> Column:
    """Parse a date in one of `formats`, with an optional `H:mm` or `HH:mm:ss`; null if invalid.

    The result has no time zone and does not depend on the session time zone or parser policy.
    """
    cases = []
    for date_format in formats:
        date_pattern, replacement = DATE_FORMATS[date_format]
        pattern = rf"\A{date_pattern}( \d\d?:\d\d| \d\d:\d\d:\d\d|)\z"
        normalized = F.regexp_replace(text, pattern, f"{replacement}$4")
        cases.append(F.when(as_column(text).rlike(pattern), normalized))
    return F.coalesce(*cases).try_cast("timestamp_ntz")


def parse_date(
    text: ColumnLike,
    formats: Iterable[str] = CELL_FORMATS,
    default: date = UNKNOWN_DATE,
) -> Column:
    """Parse the date before the first space. Return `default` for null input, null if invalid."""
    parsed = parse_timestamp(F.substring_index(text, " ", 1), formats).cast("date")
    return F.when(as_column(text).isNull(), F.lit(default)).otherwise(parsed)


def format_date_stamp(date_col: ColumnLike, date_format: str = PADDED_STAMP) -> Column:
    return F.date_format(date_col, date_format)


def extract_file_date(file_name: ColumnLike) -> Column:
    """Parse the first complete date stamp in a file name; `11.5.24` never matches as `1.5.24`."""
    stamp = F.regexp_extract(file_name, r"(?<!\d)(\d{8}|\d\d?\.\d\d?\.\d\d)(?!\d)", 1)
    return parse_timestamp(stamp, (PADDED_STAMP, SHORT_STAMP)).cast("date")


def from_serial(serial: ColumnLike) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second."""
    serial = as_column(serial)
    seconds = F.round(F.when(serial.between(*SERIAL_LIMITS), serial) * SECONDS_PER_DAY)
    return F.expr(SERIAL_ORIGIN) + F.make_dt_interval(secs=seconds)


def to_serial(timestamp: ColumnLike) -> Column:
    elapsed = as_column(timestamp).cast("timestamp_ntz") - F.expr(SERIAL_ORIGIN)
    return elapsed.cast("long") / SECONDS_PER_DAY
