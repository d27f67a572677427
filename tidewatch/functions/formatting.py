"""Formatting of report values: times as text and half-up decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MARK_TIME_FORMAT = "HH:mm:ss"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def format_time(ts, fmt: str = REPORT_TIME_FORMAT) -> Column:
    return F.date_format(_c(ts), fmt)


def round_half_up(x, digits: int) -> Column:
    """Round half up on the shortest decimal form of the double (1.005 gives 1.01).

    Spark's ``round`` goes through the decimal text of the double, which is exactly this.
    """
    return F.round(_c(x), digits)
