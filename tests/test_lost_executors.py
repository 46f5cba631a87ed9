"""Tests that job results are unchanged when shuffle output is lost, as after an executor failure."""

import threading
import uuid
from contextlib import contextmanager

from ludorank import plans
from tests import brute_force as plain
from tests.compare import assert_same_rows, read_stored_rows


@contextmanager
def simulate_shuffle_loss(spark, after_jobs):
    """Unregister all map output each time the block's started-job count reaches an `after_jobs` value."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()
    pending_thresholds = list(after_jobs)

    def inject_faults():
        while pending_thresholds and not stop_event.wait(0.01):
            if (
                len(sc.statusTracker().getJobIdsForGroup(job_group))
                >= pending_thresholds[0]
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                pending_thresholds.pop(0)

    injector_thread = threading.Thread(target=inject_faults)
    sc.setJobGroup(job_group, "losing shuffles")
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not pending_thresholds


def test_ids_stay_contiguous_and_ordered_after_shuffle_loss(spark, sample_dir):
    with simulate_shuffle_loss(spark, after_jobs=[5, 7, 12]):
        ratings_df = plans.load_item_ratings(spark, sample_dir)
    assert_same_rows(
        ratings_df, plain.load_ratings(read_stored_rows(sample_dir, "raw_responses"))
    )
