"""Every profile job against its reference SQL, on clean and on dirty data."""

import pytest

from cardrisk.plans import profile
from cardrisk.plans import sql as reference_sql
from compare import assert_same_rows, duck

NAMES = reference_sql.available()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, request, dataset, name):
    tables_dir = request.getfixturevalue(dataset)
    df = getattr(profile, name)(spark, tables_dir)
    con = duck(tables_dir)
    rel = con.sql(reference_sql.load(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall(), rel=1e-8, abs_tol=1e-9)
