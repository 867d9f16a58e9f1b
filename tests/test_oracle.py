"""Each query with reference SQL gives the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from petmart import jobs
from petmart.plans.sql import available, load_sql
from tests.compare import duck, same_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf01, name):
    got = getattr(jobs, name)(spark, sf01)
    expected = duck(sf01).sql(load_sql(name))
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    ok, why = same_rows(got.collect(), expected.fetchall())
    assert ok, why


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    expected = duck(odd).sql(load_sql(name))
    ok, why = same_rows(got.collect(), expected.fetchall())
    assert ok, why
