"""Every job with reference SQL returns what its SQL returns, on small and odd tables."""

import pytest

from epiframe import entrypoints
from epiframe.plans.sql import available

from oracle import assert_same

# SQL files that state a job's result and name a job in ``entrypoints``.
JOBS = [name for name in available() if callable(getattr(entrypoints, name, None))]


def test_every_sql_file_names_a_job():
    assert set(JOBS) == set(available())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, scale, name):
    from conftest import data_dir
    tables = data_dir(scale)
    assert_same(getattr(entrypoints, name)(spark, tables), tables, name, allow_empty=True)
