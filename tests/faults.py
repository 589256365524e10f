"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_executor_data(spark: SparkSession) -> Iterator[None]:
    """Drop all shuffle output and cached blocks whenever a new Spark job starts inside the context."""
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()

    def inject_faults() -> None:
        seen_job_ids: set[int] = set()
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                spark_env.mapOutputTracker().removeOutputsOnExecutor("driver")
                for rdd_id in jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
