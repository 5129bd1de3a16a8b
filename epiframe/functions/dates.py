"""Dates delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a reporting day: ISO (2021-03-04) and US (3/4/2021,
# month and day with one or two digits).
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_report_date(text) -> Column:
    """Parse a reporting day from text, tolerating surrounding spaces.

    Accepts yyyy-MM-dd and M/d/yyyy naming a real calendar day; any other
    text, blank or NULL gives NULL rather than failing the job.
    """
    raw = F.col(text) if isinstance(text, str) else text
    t = F.trim(raw)
    return (F.when(t.rlike(ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(US_DAY), F.try_to_date(t, "M/d/yyyy")))


def parse_datetime_tolerant(text) -> Column:
    """Timestamp without zone from text or a date; NULL when it cannot be
    read.  ISO text and M/d/yyyy days are understood."""
    raw = F.col(text) if isinstance(text, str) else text
    iso = raw.cast("string").try_cast("timestamp_ntz")
    return F.coalesce(iso, parse_report_date(raw).cast("timestamp_ntz"))
