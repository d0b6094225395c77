"""Every query with reference SQL returns exactly what DuckDB returns for that SQL."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import table_dirs

SQL_DIR = Path(__file__).resolve().parents[1] / "fxledger" / "jobs" / "sql"
JOB_MODULES = ["market", "books", "valuation", "history", "quality"]


def job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"fxledger.jobs.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("tables_dir", table_dirs(), ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, tables_dir):
    df = job(name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, (SQL_DIR / f"{name}.sql").read_text())
    got_cols, got = spark_rows(df)
    assert got_cols == cols
    assert_same_rows(got, expected, name)
