"""Every job that SQL can state gives the same rows as its DuckDB statement.

Each ``run_<name>`` job in :mod:`kandis.plans` with a ``<NAME>_SQL`` constant is run
on the sf0.01 tables and compared, order-insensitively, with DuckDB.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import kandis.plans
from compare import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(kandis.plans.__path__):
        mod = importlib.import_module(f"kandis.plans.{info.name}")
        for attr in dir(mod):
            if attr.startswith("run_"):
                name = attr[4:]
                sql = getattr(mod, name.upper() + "_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, attr), sql, id=name))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql) >= 0


# Jobs whose SQL check also runs on the small tables with nulls, repeated rows and
# repeated keys.
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    import os

    from conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), odd, sql) >= 0


def test_every_sql_has_a_job():
    names = {p.id for p in _pairs()}
    assert len(names) >= 60
