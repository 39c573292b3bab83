"""Jobs compared with the DuckDB statements of what they return."""

import pytest

from hygrotherm.plans import jobs
from hygrotherm.plans.reference_sql import REFERENCE_SQL
from tests.compare import duck, rows_equal
from tests.conftest import data_dir

NAMES = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, scale, name):
    base = data_dir(scale)
    df = getattr(jobs, name)(spark, base)
    got = [tuple(r) for r in df.collect()]
    con = duck(base)
    rel = con.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    expected = rel.fetchall()
    diff = rows_equal(got, expected)
    assert not diff[:5], f"{len(diff)} differences"
