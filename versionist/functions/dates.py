"""Date parsing for dates delivered as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of an active interval, as the address source writes it.
OPEN_END = dt.date(2059, 12, 31)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(column: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` text to ``date``; anything else, a day-first date or an
    impossible calendar day included, gives NULL rather than a guess."""
    text = F.col(column) if isinstance(column, str) else column
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_valid_iso_date(column: str | Column) -> Column:
    """TRUE when the text names a real calendar day in strict ISO form."""
    return parse_iso_date(column).isNotNull()


def fill_open_end(column: str | Column, sentinel: dt.date = OPEN_END) -> Column:
    """Replaces a missing next start with the open-end date."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(value, F.lit(sentinel))
