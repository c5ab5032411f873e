"""Time parsing. Every pattern reads text as UTC wall-clock time.

Single pattern letters accept one or two digits; doubled letters demand two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acbflow.functions.numbers import EPOCH_SECONDS
from acbflow.functions.text import clean

# Formats written by the exports and price files.
ORDER_CLOSE_TIME = "M/d/yyyy h:mm:ss a"  # order lines of LIMIT types, 12-hour clock
ORDER_CLOSE_DATE = "M/d/yyyy"  # order lines of other types, date only
TRANSFER_DATE = "MM/dd/yyyy"
WALLET_TIME = "MMM d, yyyy, H:mm"  # minute precision, short month name
BROKER_TIME = "M/d/yyyy H:mm:ss"
ISO_BAR_TIME = "yyyy-MM-dd'T'H:mm:ss"
FX_DATE = "yyyy-MM-dd"
SHEET_DATE = "MMMM d, yyyy"  # full month name


def parse_time(c: Column | str, pattern: str) -> Column:
    """Trimmed text to timestamp, NULL when it does not match the whole pattern."""
    return F.try_to_timestamp(clean(c), F.lit(pattern))


def parse_epoch_seconds(c: Column | str) -> Column:
    """Trimmed seconds to timestamp, NULL unless they name a time in the years 1 to 9999."""
    t = clean(c)
    seconds = F.when(t.rlike(EPOCH_SECONDS), t.try_cast("long"))
    return F.timestamp_seconds(F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds))


def year_of(c: Column | str) -> Column:
    return F.year(c).cast("int")


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(c), "month")


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def days_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000.0)
