"""Every job with DuckDB SQL is compared row for row with it, on the sample and the odd tables."""

import pytest

from crashgrid.plans import cells, claims, feeds, live, models, oracles, police

from .compare import assert_same_rows

MODULES = [police, claims, live, feeds, cells, models]
ORDERED = {"risk_label_list", "latest_condition_windows"}


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    src = request.getfixturevalue(folder)
    assert_same_rows(job(name)(spark, src), oracles.ORACLES[name], src, ordered=name in ORDERED)
