"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    substring,
    unix_seconds,
)

from firmlake.schemas import LOADED_AT, MONTH

SECONDS_PER_DAY = 86_400

# HTTP header date format: "Sun, 14 Sep 2025 13:05:11 GMT".
_MONTH_NAMES = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_HTTP_DATE = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d) ([A-Z][a-z]{2}) (\d{4}) "
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d GMT\z"
)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def month_number(timestamp: Column) -> Column:
    """Return a timestamp's UTC month as months since year zero, for month arithmetic."""
    date = utc_date(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def format_month(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``YYYY-MM``."""
    return format_string(
        "%04d-%02d", floor(month_index / 12), pmod(month_index, lit(12)) + 1
    )


def month_start(month: Column) -> Column:
    """Return the start of a ``YYYY-MM`` month, which is its snapshot's effective timestamp."""
    return concat(month, lit("-01T00:00:00Z")).cast("timestamp")


def is_late_arrival(arrival_col: str = LOADED_AT) -> Column:
    """Check whether a row arrived after the end of its snapshot month."""
    return substring(utc_date(col(arrival_col)).cast("string"), 1, 7) > col(MONTH)


def format_load_time(run_time: datetime) -> str:
    """Format a run time for manifests and bronze: an ISO string in UTC, without an offset."""
    return run_time.astimezone(UTC).replace(tzinfo=None).isoformat()


def http_date(header: Column) -> Column:
    """Parse an HTTP date header to a date; return null for other formats and invalid dates."""
    day, month_name, year = (
        regexp_extract(header, _HTTP_DATE, group) for group in (1, 2, 3)
    )
    month = find_in_set(month_name, lit(_MONTH_NAMES)).cast("string")
    return concat_ws("-", year, month, day).try_cast("date")
