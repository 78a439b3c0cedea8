"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from txnwatch.plans import jobs

from .oracle import assert_same, duck

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    expected = duck((SQL_DIR / f"{name}.sql").read_text(), sf001)
    assert_same(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    expected = duck((SQL_DIR / f"{name}.sql").read_text(), odd)
    assert_same(getattr(jobs, name)(spark, odd), expected)
