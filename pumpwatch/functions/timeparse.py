"""Parsing the feed's day-first ``lastupdated`` strings.

Times in the feed carry no zone; they are read as UTC wall-clock times.  Both
parsers build the instant from its parts (``unix_date`` plus seconds of the
day), so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col_of

# The fixed pattern dd/MM/yyyy HH:mm:ss, every field zero-padded.
STRICT_SHAPE = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"

# The lenient day-first shape: day, month and hour with one or two digits.
LENIENT_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"


def _from_parts(text: Column, shape: str) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, shape, i)

    day, month, year = part(1), part(2), part(3)
    hour, minute, second = (part(i).cast("int") for i in (4, 5, 6))
    date = F.try_to_date(
        F.concat_ws("/", F.lpad(day, 2, "0"), F.lpad(month, 2, "0"), year), "dd/MM/yyyy"
    )
    seconds = F.unix_date(date).cast("long") * 86400 + hour * 3600 + minute * 60 + second
    valid = text.rlike(shape) & date.isNotNull() & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, F.timestamp_seconds(seconds))


def parse_lastupdated(c: str | Column = "lastupdated") -> Column:
    """Strict parse with ``dd/MM/yyyy HH:mm:ss``; anything else (or an impossible date) is null."""
    return _from_parts(col_of(c), STRICT_SHAPE)


def parse_lastupdated_dayfirst(c: str | Column = "lastupdated") -> Column:
    """Lenient day-first parse: drops white space after colons and accepts unpadded day, month, hour."""
    text = F.regexp_replace(col_of(c), r":\s+", ":")
    return _from_parts(text, LENIENT_SHAPE)
