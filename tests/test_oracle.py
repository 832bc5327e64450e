"""Every job with expected-result SQL equals DuckDB over the same tables, on the
sf0.01 tables and on the small copy with NULLs, repeats and odd keys."""

from __future__ import annotations

import importlib

import pytest

import oracle

MODULES = [
    "weblake.plans.weblog",
    "weblake.plans.text",
    "weblake.plans.relational",
    "weblake.plans.warehouse",
    "weblake.plans.cells",
    "weblake.plans.recommend",
    "weblake.plans.behaviour",
    "weblake.plans.reports",
]


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


JOBS = _jobs()


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf": oracle.duck(sf001), "odd": oracle.duck(odd_dir)}


@pytest.mark.parametrize("where", ["sf", "odd"])
@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_expected_sql(spark, sf001, odd_dir, cons, module, job, where):
    mod = importlib.import_module(module)
    data = sf001 if where == "sf" else odd_dir
    df = getattr(mod, job)(spark, data)
    oracle.assert_same(df, cons[where], getattr(mod, job.upper() + "_SQL"))


def test_jobs_cover_many_queries():
    assert len(JOBS) >= 70
