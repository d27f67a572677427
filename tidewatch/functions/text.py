"""Text helpers: vessel name word flags, display labels and incident kind normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def name_has_any(name, words: Iterable[str]) -> Column:
    """True when ``name`` contains any of ``words`` (case-sensitive); NULL name gives NULL."""
    name = _c(name)
    cond = None
    for w in words:
        c = name.contains(w)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def vessel_label(mmsi, name) -> Column:
    """``"<name> (<mmsi>)"``; a NULL or empty name gives ``"MMSI <mmsi>"``."""
    mmsi, name = _c(mmsi), _c(name)
    return F.when(name.isNull() | (name == ""), F.concat(F.lit("MMSI "), mmsi)).otherwise(
        F.concat(name, F.lit(" ("), mmsi, F.lit(")"))
    )


def normalize_kind(kind) -> Column:
    """Lower-case and trim, make each run of spaces or underscores one underscore.

    NULL or empty (after trimming) gives ``'unknown'``; so ``'Near Miss'``,
    ``'near_miss'`` and ``'NEAR  MISS'`` all give ``near_miss``.
    """
    k = F.regexp_replace(F.trim(F.lower(_c(kind))), r"[ _]+", "_")
    return F.when(k.isNull() | (k == ""), F.lit("unknown")).otherwise(k)
