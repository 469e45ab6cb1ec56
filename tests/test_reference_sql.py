"""Each job against its DuckDB statement, on the regular and the odd tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import cpgspark.plans
import cpgspark.streaming
from cpgspark.reference import reference_sql, reference_sql_names
from tests.compare import assert_same
from tests.conftest import duck_for


def _runners():
    found = {}
    for pkg in (cpgspark.plans, cpgspark.streaming):
        for mod in pkgutil.iter_modules(pkg.__path__):
            m = importlib.import_module(f"{pkg.__name__}.{mod.name}")
            for attr in dir(m):
                if attr.startswith("run_"):
                    found[attr[4:]] = getattr(m, attr)
    return found


RUNNERS = _runners()
NAMES = [n for n in reference_sql_names() if n in RUNNERS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_reference_sql(spark, sf_dir, odd_dir, name, which):
    base = sf_dir if which == "sf" else odd_dir
    con = duck_for(base)
    assert_same(RUNNERS[name](spark, base), con, reference_sql(name))
