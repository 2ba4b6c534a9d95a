"""Each job against its reference SQL, run in DuckDB over the same raw tables."""

import pytest

from shelfwise import jobs
from shelfwise.oracle import oracle_queries

from tests.compare import assert_same, duck_rows, duck_tables, spark_rows

SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, tables_dir)
    cols = got.columns
    con = duck_tables(tables_dir)
    assert_same(spark_rows(got, cols), duck_rows(con, SQL[name], cols))
