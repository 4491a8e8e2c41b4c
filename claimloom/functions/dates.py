"""Date and time functions. Timestamps are `timestamp_ntz`, so results do not depend on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_sub,
    lit,
    substring,
    when,
)

from claimloom.functions import ColumnOrName, as_column

US_DATE = "MM/dd/yyyy"


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: float) -> Column:
    """Create an interval literal from a number of seconds."""
    return lit(timedelta(seconds=seconds))


def interval_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the interval from the Unix epoch to a `timestamp_ntz`. Cast it to `long` for whole seconds."""
    return as_column(timestamp) - timestamp_ntz_lit(date(1970, 1, 1))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-mm-dd date, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_us_date(text: ColumnOrName, century: str = "") -> Column:
    """Parse a strict mm/dd/yyyy date, returning null if it is invalid. Set `century` (e.g. '20') to parse mm/dd/yy."""
    text = as_column(text)
    year_digits = 4 - len(century)
    year = concat(lit(century), substring(text, 7, year_digits))
    iso_date = concat_ws("-", year, substring(text, 1, 2), substring(text, 4, 2))
    matches_format = text.rlike(
        rf"\A[0-9]{{2}}/[0-9]{{2}}/(?!0000)[0-9]{{{year_digits}}}\z"
    )
    return when(matches_format, iso_date.try_cast("date"))


def date_window(end_date: ColumnOrName, lookback_days: int) -> tuple[Column, Column]:
    """Return the start and end dates of the lookback window as mm/dd/yyyy strings."""
    return date_format(date_sub(end_date, lookback_days), US_DATE), date_format(
        end_date, US_DATE
    )
