"""Every query with reference SQL returns exactly the rows DuckDB computes from
that SQL over the same tables (the small scale and the table with odd rows)."""

from __future__ import annotations

import pytest

from skyledger.plans import batch, exports, reference_sql, reference_sql_names
from tests.compare import assert_same_rows


def _query(name):
    return getattr(exports, name, None) or getattr(batch, name)


NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, sf001, name):
    assert_same_rows(_query(name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    assert_same_rows(_query(name)(spark, odd), odd, reference_sql(name))
