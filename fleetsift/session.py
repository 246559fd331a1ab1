"""Spark session configuration tuned for these jobs. Job results do not depend on it."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state grows with the data, so store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor has one state store per partition, so share one memory budget and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_SETTINGS,
}


def build_session(
    app_name: str = "fleetsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `settings` override the defaults above."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query started in the block keeps them for its lifetime."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
