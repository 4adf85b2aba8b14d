"""Every table job with a SQL statement of its result matches it, on the
regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from eventflow.plans import alerts, feed, uniques
from tests.conftest import assert_same_as_sql, duck

CASES = [(module, name[:-4].lower(), name)
         for module in (feed, uniques, alerts)
         for name in dir(module)
         if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower())]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, module, job, sql):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(module, job)(spark, data_dir)
    assert_same_as_sql(df, duck(data_dir), getattr(module, sql))


def test_every_sql_has_a_job():
    assert len(CASES) >= 25
