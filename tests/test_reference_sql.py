"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest
from compare import data_dir, diff, duck, rows_of_duck, rows_of_spark

from feedyard.plans import jobs
from feedyard.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    got_cols, got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want_cols, want = rows_of_duck(duck(folder), SQL[name])
    assert got_cols == want_cols
    assert len(got) == len(want), diff(got, want)
    assert got == want, diff(got, want)
