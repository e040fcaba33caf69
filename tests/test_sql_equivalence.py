"""Every job that has a reference SQL statement returns exactly the rows of
that statement, evaluated by DuckDB over the same Parquet tables.

Each job is checked on the smallest generated folder and on the folder of
odd rows (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from frames import assert_same_rows, duck
from spendcast.plans import (analysis_jobs, delivery_jobs, ensemble_jobs, feature_jobs, sales_jobs,
                             series_jobs)
from spendcast.streaming import daily_sales

SQL_DIR = Path(__file__).resolve().parent.parent / "spendcast" / "plans" / "sql"
JOB_MODULES = (daily_sales, delivery_jobs, sales_jobs, feature_jobs, analysis_jobs, ensemble_jobs,
               series_jobs)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(job(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/purchases.parquet"):
        pytest.skip(f"{data_dir} holds no order lines")
    got = job(name)(spark, data_dir).toPandas()
    want = duck(data_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(got, want)
