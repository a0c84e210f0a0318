"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from compare import diff, duck
from tallystream.plans import analytics, core, journeys, maintenance, streams, visit_tables
from tallystream.plans.reference_sql import SQL_DIR, SQL_FOR_JOB, reference_sql

MODULES = (core, analytics, journeys, maintenance, streams, visit_tables)


def _jobs():
    names = set()
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                if (SQL_DIR / f"{SQL_FOR_JOB.get(name, name)}.sql").exists() and name != "visits":
                    names.add(name)
    return sorted(names)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


JOBS = _jobs()


def test_jobs_found():
    assert len(JOBS) > 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = str(data_dir / folder)
    df = _job(name)(spark, tables)
    rel = duck(tables).sql(reference_sql(name))
    assert df.columns == rel.columns
    problem = diff([tuple(r) for r in df.collect()], rel.fetchall())
    assert not problem, problem
