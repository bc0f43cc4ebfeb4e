"""End-to-end job runs for tests. Jobs are mostly idle on tiny inputs, so each test module's jobs run concurrently."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Run:
    job: Callable
    data_dir: str
    output_dir: Path
    table: pa.Table

    @classmethod
    def of(
        cls, spark: SparkSession, job: Callable, data_dir: str, output_dir: Path
    ) -> Run:
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        result_df = (
            job(spark, data_dir, output_dir)
            if accepts_output_dir
            else job(spark, data_dir)
        )
        return cls(job, data_dir, output_dir, result_df.toArrow())

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()


def parametrize_job_runs(*jobs: Callable, on: str = "shop"):
    """Parametrize a test's ``run`` fixture with every combination of job and data fixture named in ``on``."""
    cases = [
        pytest.param((job, fixture_name), id=f"{job.__name__}-{fixture_name}")
        for fixture_name in on.split()
        for job in jobs
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)
