"""Hash digests for detecting equal values without shuffling the values themselves."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, xxhash64


def digest(*cols: Column | str) -> Column:
    """Return two independent 64-bit hashes. A single hash would collide across billions of rows."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))
