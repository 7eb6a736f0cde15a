"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# The default, INT96, has no Parquet statistics, so time filters could not skip row groups.
TIMESTAMP_TYPE, MICROSECONDS = MICROSECOND_TIMESTAMPS = (
    "spark.sql.parquet.outputTimestampType",
    "TIMESTAMP_MICROS",
)

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    TIMESTAMP_TYPE: MICROSECONDS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled series are small but CPU-intensive, so preserve parallelism even on modest inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A job or batch generates more than the 100 classes cached by default, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, every stream has its own class loader and can't reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # State for the whole fleet's open hourly windows would not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_override_lock = Lock()
_override_users = Counter()
_overridden_values = {}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("wattloom").config(
        map=DEFAULT_SPARK_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. With concurrent threads, the last one to exit restores it."""
    key = spark, setting
    with _override_lock:
        if not _override_users[key]:
            _overridden_values[key] = spark.conf.get(setting)
            spark.conf.set(setting, value)
        _override_users[key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _override_users[key] -= 1
            if not _override_users[key]:
                del _override_users[key]
                spark.conf.set(setting, _overridden_values.pop(key))
