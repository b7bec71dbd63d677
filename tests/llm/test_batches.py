from starmart.llm.batches import BATCH_BYTES, BATCH_BYTES_SETTING, use_small_batches
from tests.support.frames import settings


def test_use_small_batches_sets_default_without_overriding_session_config(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    use_small_batches(spark.range(1))
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)
    with settings(spark, {BATCH_BYTES_SETTING: "32m"}):
        use_small_batches(spark.range(1))
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
