"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

from rotorwatch.sources.sinks import DELTA_EXTENSION

TUNING_SETTINGS = {
    # Let Spark split a skewed join even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are built per turbine; the default falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Telemetry compresses to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Write 8-byte timestamps, which have statistics for predicate pushdown, unlike legacy INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each micro-batch reuses over 100 generated classes; evicted ones must warm up again.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Prevent DataFrame checkpoints from accumulating across micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Only affects how timestamps are printed.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Settings required to enable the Delta Lake connector.
DELTA_SETTINGS = {
    "spark.sql.extensions": DELTA_EXTENSION,
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def create_spark_session(table_format: str = "parquet") -> SparkSession:
    """Start a session that can write ``table_format``. The master comes from ``spark-submit``."""
    builder = SparkSession.Builder().appName("rotorwatch").config(map=TUNING_SETTINGS)
    if table_format == "delta":
        try:
            import delta
        except ImportError:
            raise RuntimeError("Delta output needs the delta-spark package") from None
        builder = delta.configure_spark_with_delta_pip(
            builder.config(map=DELTA_SETTINGS)
        )
    return builder.getOrCreate()
