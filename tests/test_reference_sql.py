"""Every job that has a SQL statement returns exactly what the statement
returns, on the clean sample and on the sample with nulls, repeats and
repeated keys."""

from __future__ import annotations

import os

import pytest

from paylens.plans import reference_sql

from .conftest import data_root
from .oracle import assert_same
from .registry import job


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(name)(spark, d), d, reference_sql.statement(name))
