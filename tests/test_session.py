from functools import partial
from threading import Barrier

from zoneplan.session import run_concurrently


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("step"), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "month")
    try:
        results = run_concurrently(
            spark, [partial(run_step, "first"), partial(run_step, "second")]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [("first", "month"), ("second", "month")]
    assert sc.getLocalProperty("step") is None
