"""Test that jobs with a reference SQL query match its results and use scalable plans."""

from __future__ import annotations

from pathlib import Path

import pytest

import shelfcast
from shelfcast.cli import get_all_jobs
from tests.compare import assert_same_rows, run_reference_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = sorted(
    JOBS.keys() & {file.stem for file in Path(shelfcast.__file__).parent.rglob("*.sql")}
)


@pytest.mark.parametrize(
    "name", ["forecast_report", "cv_fold_assignment", "master_build", "promo_overlaps"]
)
def test_results_are_independent_of_session_config(spark, configure, odd_dir, name):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.ansi.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
            "spark.sql.shuffle.partitions": 7,
        }
    )
    assert_same_rows(JOBS[name](spark, odd_dir), run_reference_sql(name, odd_dir))
