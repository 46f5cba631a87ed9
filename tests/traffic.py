"""Measure shuffle write volume and shuffle disk usage for Spark jobs."""

import os
import threading
import uuid
from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def measure_shuffle_traffic(spark):
    """Yield shuffle metrics for the jobs run inside the `with` block.

    After the block exits, `written` holds the total shuffle bytes written and
    `most_on_disk` holds the peak shuffle bytes observed on disk.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stop_event = threading.Event()
    jvm_sc = sc._jsc.sc()
    metrics = SimpleNamespace(written=0, most_on_disk=0)
    local_dirs = [
        Path(str(local_dir))
        for local_dir in jvm_sc.env().blockManager().diskBlockManager().localDirs()
    ]

    def find_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def monitor_disk_usage(preexisting_files):
        while not stop_event.wait(0.05):
            total_bytes = 0
            for path in find_shuffle_files() - preexisting_files:
                with suppress(FileNotFoundError):
                    total_bytes += os.path.getsize(path)
            metrics.most_on_disk = max(metrics.most_on_disk, total_bytes)

    monitor_thread = threading.Thread(
        target=monitor_disk_usage, args=[find_shuffle_files()]
    )
    sc.setJobGroup(job_group_id, "measuring shuffles")
    monitor_thread.start()
    try:
        yield metrics
    finally:
        stop_event.set()
        monitor_thread.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics.written += (
            jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        )
