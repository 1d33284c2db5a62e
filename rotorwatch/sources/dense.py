"""Read highly compressed Parquet data, such as readings that take a few bytes per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CODEC = "zstd"
# About 1 million readings. Spark's default split holds 20 million, which spill when sorted.
SPLIT_BYTES = 8 << 20
_FILES_PER_SPLIT = 64
_ROW_WISE_OPERATORS = ("Project", "Filter", "RepartitionByExpression")


def read_dense(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options
) -> DataFrame:
    """Read Parquet in splits small enough to sort or aggregate in memory once decoded.

    Split size is determined by the session that creates the scan. Large inputs are therefore read
    through a clone of the caller's session, leaving the caller's configuration unchanged.
    """

    def read_parquet(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).options(**options).parquet(*paths)

    df = read_parquet(spark)
    if (
        int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        <= SPLIT_BYTES
    ):
        return df
    settings = spark.conf.getAll | {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // _FILES_PER_SPLIT),
    }
    scan_session = spark.newSession()
    for key, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    # A union takes the session of its left input, which keeps the result in the caller's session.
    return df.limit(0).union(read_parquet(scan_session))


def is_dense_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a direct Parquet scan with splits sized as in :func:`read_dense`.

    Such a scan is deterministic, and a materialised copy would be no cheaper to read.
    """
    plan = node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in _ROW_WISE_OPERATORS:
        node = node.child()
    if (
        node.nodeName() != "LogicalRelation"
        or str(relation := node.relation()) != "parquet"
    ):
        return False
    max_partition_bytes = (
        relation.sparkSession().sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        plan.deterministic()
        and min(max_partition_bytes, relation.sizeInBytes()) <= SPLIT_BYTES
    )
