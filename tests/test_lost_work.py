"""Order decisions and IDs are unchanged when shuffle output is lost mid-job, as on executor failure."""

import threading

from tests.one_at_a_time import ReferenceService
from tests.support import assert_rows
from tiffin.jobs.ordering import place_orders


def test_place_orders_is_deterministic_under_repeated_shuffle_output_loss(
    spark, sample_dir
):
    spark_env = spark.sparkContext._jsc.sc().env()
    finished = threading.Event()

    def drop_shuffle_output():
        for _ in range(10):
            if finished.wait(1.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        decisions = place_orders(spark, sample_dir)
    finally:
        finished.set()
        fault_injector.join()

    outcomes = ReferenceService(sample_dir).run("order")
    assert_rows(
        decisions,
        [
            tuple(outcome[column] for column in decisions.columns)
            for outcome in outcomes
        ],
    )
