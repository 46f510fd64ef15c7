"""Every job that has an SQL definition must return the same rows as running that SQL in DuckDB."""

import pytest

from adlens.plans.catalog import JOBS
from adlens.plans.definitions import sql_definition
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]


@pytest.fixture(scope="module")
def results(run_ahead, datasets):
    def run_job(spark, name, dataset):
        # Results must not depend on session config, so the sample dataset uses a different ANSI mode and time zone.
        use_alternate_config = dataset == "sample"
        spark.conf.set("spark.sql.ansi.enabled", not use_alternate_config)
        spark.conf.set(
            "spark.sql.session.timeZone",
            "America/Santiago" if use_alternate_config else "UTC",
        )
        return JOBS[name](spark, datasets[dataset]).toArrow()

    return run_ahead(test_job_matches_its_statement, run_job)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(request, results, datasets, name, dataset):
    expected = run_sql(sql_definition(JOBS[name]), datasets[dataset])
    assert (
        expected.num_rows or dataset == "empty"
    ), "the data does not exercise this job"
    assert_same_rows(results.pop(request.node).result(), expected)
