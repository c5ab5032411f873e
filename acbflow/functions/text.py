"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def clean(c: Column | str) -> Column:
    """Trim white space at both ends, carriage returns and tabs included."""
    return F.trim(c, F.lit(WHITE_SPACE))


def upper_clean(c: Column | str) -> Column:
    return F.upper(clean(c))


def lower_clean(c: Column | str) -> Column:
    return F.lower(clean(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after trimming."""
    return F.coalesce(clean(c) == "", F.lit(True))


def joined_text(cols: list[Column | str], sep: str = ",") -> Column:
    """Values joined by ``sep`` with NULL shown as an empty field."""
    parts = [F.coalesce(_as_text(c), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def _as_text(c: Column | str) -> Column:
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
