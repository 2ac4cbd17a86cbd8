"""Scale settings derived from the input size."""

from salescope.session import scale_settings


def test_partitions_follow_the_input_and_never_drop_below_two_waves():
    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024 ** 4, cores=8000, target_partition_mb=256)
    assert int(big["spark.sql.shuffle.partitions"]) == 50_000
    assert int(big["spark.sql.files.maxPartitionBytes"]) * 50_000 >= 100 * 1024 ** 4
    middle = scale_settings(1024 ** 4, cores=800, target_partition_mb=256)
    assert int(middle["spark.sql.shuffle.partitions"]) == 4096
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_streaming_state_is_kept_on_disk():
    settings = scale_settings(1, cores=1)
    assert settings["spark.sql.streaming.stateStore.providerClass"].endswith(
        "RocksDBStateStoreProvider")
