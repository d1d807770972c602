"""Each job with a statement of its expected rows, on the smallest and the odd tables."""

from __future__ import annotations

import os

import pytest

from eventide import jobs
from eventide.plans import sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir), folder)
    assert_same_rows(getattr(jobs, name)(spark, path), sql.load(name), path)
