"""English date labels used by the match, team and calendar pages.

Spark's datetime patterns are locale-independent in English, so the labels do
not depend on the host.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day the bundled snapshots treat as "today".
DEFAULT_AS_OF = dt.date(2026, 9, 30)

# A play date carries no time of day, so its kick-off shows as midnight.
MIDNIGHT = "12:00 AM"


def as_date(value: dt.date | str) -> Column:
    """A DATE literal from a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def padded_day_label(col: Column) -> Column:
    """Weekday padded with blanks to nine letters, then day and short month: ``Monday   , 05 May``."""
    return F.concat(
        F.rpad(F.date_format(col, "EEEE"), 9, " "), F.lit(", "), F.date_format(col, "dd MMM")
    )


def long_date(col: Column) -> Column:
    """British long date without padding: ``Monday 5 May 2025``."""
    return F.date_format(col, "EEEE d MMMM yyyy")


def strip_day_label(col: Column) -> Column:
    """Short weekday and unpadded day of month: ``Wed 30``."""
    return F.date_format(col, "EEE d")


def short_month(col: Column) -> Column:
    """Short English month: ``Sep``."""
    return F.date_format(col, "MMM")
