"""Date rules of the incident model and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberstar.functions.text import trim_space

# Accepted shape of a delivered incident date: YYYY-MM-DD, optionally followed by
# THH:MM:SS and a fraction of a second. Anything else (MM/DD/YYYY, N/A, '') is unusable.
INCIDENT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def incident_timestamp(c: Column | str) -> Column:
    """Read delivered date text as a timestamp without zone.

    Surrounding white space is removed, the text must have the accepted shape
    and be a real date (so 2019-02-29 fails); otherwise the result is NULL. A
    column that already holds dates or timestamps is converted as is.
    """

    def parsed(text: Column) -> Column:
        return F.when(text.rlike(INCIDENT_DATE_PATTERN), text.try_cast("timestamp_ntz"))

    # Nearly all texts are usable as delivered, so the costly trimming is left to the others.
    text = _col(c).cast("string")
    return F.coalesce(parsed(text), parsed(trim_space(text)))


def date_parts(ts: Column) -> dict[str, Column]:
    """Integer year, month and day of a timestamp; NULL gives NULL parts."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    }


def calendar_columns(day: Column) -> dict[str, Column]:
    """Calendar attributes of a date: midnight timestamp, numbers and unpadded texts.

    ``d_o_w`` is the English three-letter weekday; ``d_o_m`` and ``d_o_y`` the
    day of month and of year as decimal text without padding.
    """
    return {
        "date": day.cast("timestamp_ntz"),
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "quarter": F.quarter(day).cast("int"),
        "d_o_w": F.date_format(day, "EEE"),
        "d_o_m": F.dayofmonth(day).cast("string"),
        "d_o_y": F.dayofyear(day).cast("string"),
    }
