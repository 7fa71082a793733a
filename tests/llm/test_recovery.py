"""Test that the corpus plans return the same results after simulated executor loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from clickflow.llm import plans, plans_sql
from tests.support import assert_same_rows, collect_sorted_rows, query_sorted_rows

JOBS_PER_LOSS = 3


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output every few jobs."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_jobs = []

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            for job_id in status_tracker.getActiveJobsIds():
                job_info = status_tracker.getJobInfo(job_id)
                is_due = (
                    not affected_jobs
                    or job_id >= affected_jobs[-1].jobId + JOBS_PER_LOSS
                )
                if is_due and job_info and len(job_info.stageIds) > 1:
                    map_output_tracker.removeOutputsOnExecutor("driver")
                    affected_jobs.append(job_info)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_jobs


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.repeated_passage_removal, plans_sql.WORDS_OUTSIDE_REPEATS),
        (plans.near_duplicate_groups, plans_sql.SHINGLE_COMPONENTS),
        (plans.warc_round_trip, plans_sql.ARCHIVED_RECORDS),
    ],
    ids=["repeats", "components", "records"],
)
def test_plans_match_reference_sql_after_shuffle_loss(spark, sample_dir, plan, sql):
    with losing_shuffle_output(spark):
        result = collect_sorted_rows(plan(spark, sample_dir))
    assert_same_rows(result, query_sorted_rows(sql, sample_dir))


@pytest.mark.parametrize(
    "plan", [plans.packed_pieces, plans.token_file_round_trip, plans.embedding_groups]
)
def test_plan_results_are_unchanged_after_shuffle_loss(spark, sample_dir, plan):
    with losing_shuffle_output(spark):
        result = collect_sorted_rows(plan(spark, sample_dir))
    assert result == collect_sorted_rows(plan(spark, sample_dir))
