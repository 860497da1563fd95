"""Every query with check SQL returns exactly the rows the SQL states, on two data sets."""

from __future__ import annotations

import pytest

from tabml.plans import failure, jobs, units
from tabml.sqlchecks import check_sql
from tests.compare import assert_same_rows, duck

CHECKS = check_sql()
DATA_SETS = ["sf0.01", "odd"]


def query_function(name: str):
    for module in (jobs, failure, units):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_sql(spark, data_root, name, data_set):
    data_dir = f"{data_root}/{data_set}"
    df = query_function(name)(spark, data_dir)
    columns = df.columns
    got = [r.asDict() for r in df.collect()]
    con = duck(data_dir)
    cur = con.execute(CHECKS[name])
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    assert set(names) == set(columns), f"columns differ: {names} vs {columns}"
    assert_same_rows(got, expected, columns)
