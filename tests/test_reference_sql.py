"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from dualclock.plans import jobs
from dualclock.plans.reference_sql import ALL_SQL
from tests.compare import assert_same, duck

NAMES = sorted(ALL_SQL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, name):
    job = getattr(jobs, f"{name}_job")
    con = duck(folder)
    assert_same(job(spark, folder), con, ALL_SQL[name])
