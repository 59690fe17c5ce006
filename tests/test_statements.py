"""Every job that has a DuckDB statement returns the statement's rows."""

import os

import pytest

from gridspark.plans import jobs, modeling
from gridspark.plans.duckdb import statements
from tests.compare import compare_rows, duck_connection

FOLDERS = ("sf0.001", "odd")
NAMES = [n for n in sorted(statements()) if hasattr(jobs, n) or hasattr(modeling, n)]


def job(name):
    for module in (jobs, modeling):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, folder, duck, name):
    df = job(name)(spark, folder)
    rows = df.collect()
    rel = duck.execute(statements()[name])
    problems = compare_rows(rows, df.columns, rel.fetchall(), [c[0] for c in rel.description])
    assert not problems, problems
