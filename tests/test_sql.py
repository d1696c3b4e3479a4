"""Every job with a SQL statement returns what that SQL returns, over the
sf0.01 tables and over the small copy with odd rows."""

import pytest
from compare import data_dir, duck, same_rows

from tallyframe.plans import corpus, feed, graph, matrix
from tallyframe.plans.sql import available, reference_sql

MODULES = (corpus, graph, feed, matrix)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


NAMES = [n for n in available() if job(n) is not None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    got = [tuple(r) for r in job(name)(spark, folder).collect()]
    want = duck(folder).execute(reference_sql(name)).fetchall()
    diff = same_rows(got, want)
    assert diff is None, diff
