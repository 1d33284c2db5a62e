"""Wind-turbine telemetry on Spark: cleaning, aggregation, anomaly scoring and related jobs."""

__version__ = "0.1.0"
