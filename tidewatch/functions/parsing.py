"""Strict text-to-value parsing that turns anything not fully parseable into NULL.

The archive keeps every field as text.  ANSI mode makes a plain ``cast`` throw on bad
input, and a plain cast also trims spaces and accepts Java suffixes such as ``1d``; these
helpers accept only complete decimal numbers (and ``NaN``/``Infinity``) and return NULL
for everything else, without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete decimal number, optionally signed, with optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Special values a text archive may carry for doubles.
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity", "+Infinity")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_decimal_text(text) -> Column:
    """True when the whole text is a decimal number or NaN/Infinity (NULL for NULL)."""
    t = _c(text)
    return t.rlike(DECIMAL_PATTERN) | t.isin(*SPECIAL_DOUBLES)


def parse_double(text) -> Column:
    """Double from text; NULL unless the whole text is a decimal number or NaN/Infinity."""
    t = _c(text)
    ok = t.rlike(DECIMAL_PATTERN) | t.isin(*SPECIAL_DOUBLES)
    return F.when(ok, t.try_cast("double")).otherwise(F.lit(None).cast("double"))


ARCHIVE_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
# The archive's time layout as a whole-text pattern: day/month/year hour:minute:second.
ARCHIVE_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(text, fmt: str = ARCHIVE_TIME_FORMAT) -> Column:
    """Timestamp from text in ``fmt`` (session time zone); NULL when it does not parse.

    The archive's own layout is parsed from fixed fields with ``try_make_timestamp``,
    which rejects impossible dates and times exactly like a strict formatter but costs a
    fraction of a formatter call per row; any other layout goes through
    ``try_to_timestamp``.
    """
    t = _c(text)
    if fmt != ARCHIVE_TIME_FORMAT:
        return F.try_to_timestamp(t, F.lit(fmt))

    def field(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    sec = field(18, 2)
    made = F.try_make_timestamp(field(7, 4), field(4, 2), field(1, 2), field(12, 2), field(15, 2), sec)
    return F.when(t.rlike(ARCHIVE_TIME_PATTERN) & (sec < 60), made)
