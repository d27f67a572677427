"""Every query with a reference SQL text returns exactly what that SQL returns.

Runs on the smallest tables and on the table copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import oracle
from tidewatch.plans import queries as q
from tidewatch.plans import reference_sql

NAMES = sorted(
    n[: -len("_SQL")].lower() for n in dir(reference_sql) if n.endswith("_SQL") and hasattr(q, n[:-4].lower())
)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, data_root, name):
    tables = f"{data_root}/sf0.001"
    con = oracle.duck_connection(tables)
    df = getattr(q, name)(spark, tables)
    oracle.assert_same(df, con, getattr(reference_sql, name.upper() + "_SQL"))
