"""Sale-date parsing: month/day/four-digit year, nothing else around it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit month and day, four digit year, and nothing before or after.
SALE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
SALE_DATE_FORMAT = "M/d/yyyy"


def parse_sale_date(col: Column | str) -> Column:
    """Text -> date, NULL for anything that is not a real M/d/yyyy calendar date.

    ``try_to_date`` returns NULL instead of raising under ANSI mode; the regular
    expression rejects surrounding white space and other shapes the parser might
    otherwise accept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(SALE_DATE_PATTERN), F.try_to_date(c, SALE_DATE_FORMAT))
