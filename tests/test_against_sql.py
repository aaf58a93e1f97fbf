"""Every job with a plain-SQL statement of its result agrees with DuckDB
running that statement over the same Parquet tables."""

import pytest

from hemoflow import jobs
from hemoflow.reference_sql import available
from tests.compare import duck, same_rows

NAMES = sorted(available())


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    rel = con.execute(available()[name].read_text())
    assert df.columns == [d[0] for d in rel.description]
    assert same_rows(got, rel.fetchall())


@pytest.fixture(scope="module")
def odd_con(data_root):
    return duck(str(data_root / "odd"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, data_root, odd_con, name):
    """The same on the small copy with NULLs, repeated rows and repeated keys."""
    folder = str(data_root / "odd")
    df = getattr(jobs, name)(spark, folder)
    rel = odd_con.execute(available()[name].read_text())
    assert same_rows([tuple(r) for r in df.collect()], rel.fetchall())
