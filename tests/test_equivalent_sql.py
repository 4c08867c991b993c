"""Each job that has equivalent SQL beside it must return exactly what the SQL returns.

Pairs are found by name: ``NAME_SQL`` in a plans module states the result of
``name_job`` in the same module.
"""

import importlib
import os

import pytest

from tests.helpers import duck, rows

MODULES = ["revmine.plans.statistics", "revmine.plans.ratings", "revmine.plans.enrich", "revmine.plans.mining",
           "revmine.plans.layout", "revmine.plans.quality", "revmine.plans.approx", "revmine.plans.graph",
           "revmine.streaming.feed", "revmine.plans.history", "revmine.plans.nearby",
           "revmine.plans.upkeep", "revmine.plans.visits", "revmine.plans.search"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower() + "_job", None)
                if job is not None and isinstance(getattr(mod, attr), str):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_equivalent_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = job(spark, data_dir)
    cols, want = duck(data_dir, sql)
    assert list(df.columns) == list(cols)
    assert rows(df) == want
