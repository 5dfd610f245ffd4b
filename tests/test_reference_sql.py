"""Every job with reference SQL returns the same rows as DuckDB over the same
tables, both on the small scale factor and on the copy with odd rows (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from panelstats.plans import jobs
from panelstats.plans.reference_sql import ORACLES

from table_checks import assert_same_rows, data_dir, duck_over

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    base = data_dir(request.param)
    return base, duck_over(base)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, folder, name):
    base, con = folder
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, con, ORACLES[name])
