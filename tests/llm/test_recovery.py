"""Test that jobs return the same rows when shuffle output is lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from aislewise.llm import queries
from aislewise.session import temporary_settings
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows

# The injected failures race with the scheduler of the SparkSession shared by all tests.
pytestmark = pytest.mark.exhaustive

_JOBS_BETWEEN_FAILURES = 2


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map output every few jobs and assert that at least one stage was retried."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    stop_event = threading.Event()
    seen_stage_ids = set()

    def inject_failures():
        next_failure_job_id = 0
        while not stop_event.wait(0.005):
            job_id = min(status_tracker.getActiveJobsIds(), default=-1)
            seen_stage_ids.update(status_tracker.getActiveStageIds())
            if job_id >= next_failure_job_id:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                next_failure_job_id = job_id + _JOBS_BETWEEN_FAILURES

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        with temporary_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            yield
    finally:
        stop_event.set()
        thread.join()
    stages = filter(None, map(status_tracker.getStageInfo, seen_stage_ids))
    assert any(stage.currentAttemptId for stage in stages)


def test_exact_dedup_recovers_from_lost_shuffle_output(spark, tables_dir, corpus_rows):
    with losing_shuffle_output(spark):
        actual = collect_rows(
            queries.exact_copies(spark, tables_dir).drop("text_sha256")
        )
    assert_same_rows(actual, brute_force.exact_copies(corpus_rows))


def test_near_dedup_recovers_from_lost_shuffle_output(spark, tables_dir, corpus_rows):
    with losing_shuffle_output(spark):
        actual = collect_rows(queries.near_copies(spark, tables_dir))
    assert_same_rows(actual, brute_force.near_copies(corpus_rows, 4))
