"""Test that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

from comeback.cli import discover_jobs
from tests.compare import assert_same_rows, run_sql
from tests.runs import parametrize_job_runs

SORTED_JOBS = {
    "top_products",
    "longest_first_visits",
    "top_sources",
    "customers_by_revenue",
}


def sql_of(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@parametrize_job_runs(
    *filter(sql_of, discover_jobs().values()), on="shop odd_shop empty_shop"
)
def test_job_matches_reference_sql(run):
    assert_same_rows(
        run.table,
        run_sql(sql_of(run.job), run.data_dir),
        keep_order=run.job.__name__ in SORTED_JOBS,
    )
