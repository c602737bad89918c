"""SparkSession setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Many small input files are packed into splits of this size.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Used to serialize factor blocks and checkpoints.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "512m",
    # Iterative training and streaming generate more distinct plans than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOOPBACK_CONFIG = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
}


def get_spark(
    app_name: str = "affinity",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the library's defaults."""
    conf = SparkConf().setAppName(app_name).setAll(list(DEFAULT_CONFIG.items()))
    if master:
        conf.setMaster(master)
        if master.startswith("local"):
            conf.setAll(list(LOOPBACK_CONFIG.items()))
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
