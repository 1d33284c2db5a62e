"""Named queries. Each takes a SparkSession and a fleet's data directory, and returns a DataFrame.

The queries run the library's operators and jobs on the fleet's tables with default settings. Those
that write tables use a scratch directory under ``spark.checkpoint.dir``. Queries expressible in
plain SQL have a reference implementation in ``sql/<query>.sql``, and tests check that both match.
"""
