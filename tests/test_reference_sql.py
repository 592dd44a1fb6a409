"""Every job equals its DuckDB reference statement, as a bag of rows."""

from __future__ import annotations

import os

import pytest

import compare
from conftest import data_root
from mobilake import jobs
from mobilake.plans import sql

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(sql) if n.endswith("_SQL"))


def _folders() -> list[str]:
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="module", params=_folders())
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, compare.duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    result = getattr(jobs, name)(spark, path)
    problem = compare.diff(result, con, getattr(sql, name.upper() + "_SQL"))
    assert problem == "", problem
