"""Test that computed results survive executor loss."""

from chromatally.plans.coverage import run_coverage_job
from tests.support.tables import BLUE, RED, png_of


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def test_simulated_executor_loss_triggers_recomputation(spark):
    calls = spark.sparkContext.accumulator(0)

    def count_call(batches):
        calls.add(1)
        return batches

    shuffled_df = (
        spark.range(4, numPartitions=1)
        .mapInArrow(count_call, "id bigint")
        .repartition(2)
    )
    shuffled_df.collect()
    shuffled_df.collect()
    assert calls.value == 1
    simulate_executor_loss(spark)
    shuffled_df.collect()
    assert calls.value == 2


def test_input_files_are_not_reread_after_executor_loss(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.png").write_bytes(png_of([[RED, RED, BLUE]]))
    run = run_coverage_job(spark, str(tmp_path))
    before = [sorted(table.collect()) for table in run.tables]
    assert [row.total_pixel_count for row in before[0]] == [3, 6]

    for file in tmp_path.iterdir():
        file.write_bytes(b"")
    simulate_executor_loss(spark)
    assert [sorted(table.collect()) for table in run.tables] == before
