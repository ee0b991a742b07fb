import threading
import time

import pytest

from shiplag import get_spark
from shiplag.session import map_concurrently, run_concurrently


def test_get_spark_preserves_existing_session_config(spark, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    assert get_spark() is spark
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"


def test_actions_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)

    def get_job_group(_):
        start_barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert map_concurrently(spark, get_job_group, "ab") == {
            "a": "nightly",
            "b": "nightly",
        }
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = threading.Event()

    def run_slow_action():
        time.sleep(0.2)
        completed.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert completed.is_set()
