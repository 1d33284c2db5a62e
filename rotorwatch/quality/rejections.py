"""Report the input rows that are rejected during cleaning.

Each rejected row gets the first reason that applies: ``bad_time``, ``blank_id``, ``duplicate``
(another copy was kept), ``bad_power``, or ``no_wind`` (its turbine has no speed measurements or no
direction measurements).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, when

from rotorwatch.functions.instants import utc_date
from rotorwatch.functions.measures import (
    finite_or_null,
    is_valid_direction,
    is_valid_power,
    is_valid_speed,
)
from rotorwatch.functions.names import unique_column_name
from rotorwatch.operators.cleaning import (
    find_turbines_without_wind,
    filter_usable_readings,
    wind_count_aggregates,
)
from rotorwatch.operators.ranges import plan_range_partitions
from rotorwatch.operators.readings import (
    KEY,
    RAW_COLUMNS,
    duplicate_row_number,
    has_id,
    has_valid_key,
    has_time,
    standardise,
    with_keys,
)
from rotorwatch.operators.skew import join_lookup, row_salt
from rotorwatch.workspace import checkpoint, materialise_dense


def _key_rejection_reason() -> Column:
    return when(~has_time(), "bad_time").when(~has_id(), "blank_id")


def _flag_turbines_without_wind(df: DataFrame, wind_counts: DataFrame) -> DataFrame:
    """Add ``reason``: ``no_wind`` for turbines lacking wind data in ``wind_counts``, else null."""
    no_wind_turbines = find_turbines_without_wind(wind_counts).withColumn(
        "reason", lit("no_wind")
    )
    return join_lookup(df, no_wind_turbines, "turbine_id", "left")


def _rank_duplicates(keyed_df: DataFrame, rank_col: str) -> DataFrame:
    """Rank duplicates and materialise the result. Only the preferred row has ``rank_col`` 1.

    Hot keys are salted and ranked first, so only the top row per salt reaches the final ranking.
    """
    date_col = unique_column_name("day", keyed_df)
    salt_col = unique_column_name("share", keyed_df)
    dated_df = keyed_df.withColumn(date_col, utc_date("event_ts"))
    partition_plan = plan_range_partitions(dated_df, [date_col, *KEY])

    def with_rank(df: DataFrame) -> DataFrame:
        return partition_plan.deal(df).withColumn(
            rank_col, duplicate_row_number(df, date_col)
        )

    if not partition_plan.crowded:
        return materialise_dense(with_rank(dated_df).drop(date_col))
    salt = pmod(row_salt(dated_df), lit(partition_plan.tasks))
    skewed_df = dated_df.filter(partition_plan.is_crowded()).withColumn(salt_col, salt)
    skewed_df = materialise_dense(
        skewed_df.withColumn(rank_col, duplicate_row_number(skewed_df, salt_col)).drop(
            salt_col
        )
    )
    top_ranked_df = skewed_df.filter(col(rank_col) == 1).drop(rank_col)
    duplicates = skewed_df.filter(col(rank_col) > 1)
    candidates = dated_df.filter(~partition_plan.is_crowded()).union(top_ranked_df)
    return materialise_dense(with_rank(candidates).union(duplicates).drop(date_col))


def find_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original column values and a ``reason``.

    ``raw_df`` is scanned more than once. Rows with valid keys are shuffled and materialised once.
    """
    parsed_df = with_keys(raw_df.withColumn("raw_id", col("turbine_id")))
    rank_col = unique_column_name("place", parsed_df)
    ranked_df = _rank_duplicates(parsed_df.filter(has_valid_key()), rank_col)
    deduped_df = ranked_df.filter(col(rank_col) == 1).drop(rank_col)
    key_rejections = parsed_df.filter(~has_valid_key()).union(
        ranked_df.filter(col(rank_col) > 1).drop(rank_col)
    )

    wind_counts = (
        filter_usable_readings(deduped_df)
        .groupBy("turbine_id")
        .agg(*wind_count_aggregates())
    )
    reason = when(~is_valid_power(), "bad_power").otherwise(col("reason"))
    value_rejections = (
        _flag_turbines_without_wind(deduped_df, wind_counts)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    return (
        key_rejections.withColumn(
            "reason", _key_rejection_reason().otherwise("duplicate")
        )
        .unionByName(value_rejections)
        .withColumn("turbine_id", col("raw_id"))
        .select(*raw_df.columns, "reason")
    )


def build_rejection_report(rejected_df: DataFrame) -> DataFrame:
    """List rejected rows with their parsed keys. Non-finite power is nulled to keep sums valid."""
    return with_keys(rejected_df).select(
        "reason",
        *KEY,
        "wind_speed",
        "wind_direction",
        finite_or_null("power_output_mw").alias("power_output_mw"),
        when(~has_time(), col("timestamp")).alias("raw_time"),
        "source_file",
    )


def build_file_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the rows read, rejected (by reason), kept and imputed for each ``source_file``.

    The duplicate count is a file's rows with valid keys minus those left after deduplication, so
    individual duplicates need not be identified. ``raw_df`` is scanned twice.
    """
    input_counts = (
        with_keys(raw_df)
        .groupBy("source_file")
        .agg(
            count("*").alias("rows_read"),
            count_if(_key_rejection_reason() == "bad_time").alias("bad_time_rows"),
            count_if(_key_rejection_reason() == "blank_id").alias("blank_id_rows"),
            count_if(has_valid_key()).alias("duplicate_rows"),
        )
    )
    turbine_counts = checkpoint(
        standardise(raw_df.select(*RAW_COLUMNS, "source_file"))
        .groupBy("source_file", "turbine_id")
        .agg(
            count("*").alias("kept_copies"),
            count_if(is_valid_power()).alias("usable"),
            count_if(is_valid_power() & is_valid_speed()).alias("speed_count"),
            count_if(is_valid_power() & is_valid_direction()).alias("direction_count"),
        )
    )
    usable_count = col("usable")
    has_wind = col("reason").isNull()
    cleaning_counts = (
        _flag_turbines_without_wind(turbine_counts, turbine_counts)
        .groupBy("source_file")
        .agg(
            F.sum("kept_copies").alias("kept_copies"),
            F.sum(col("kept_copies") - usable_count).alias("bad_power_rows"),
            F.sum(when(~has_wind, usable_count)).alias("no_wind_rows"),
            F.sum(when(has_wind, usable_count)).alias("kept_rows"),
            F.sum(when(has_wind, usable_count - col("speed_count"))).alias(
                "speed_filled"
            ),
            F.sum(when(has_wind, usable_count - col("direction_count"))).alias(
                "direction_filled"
            ),
        )
    )
    return (
        input_counts.join(cleaning_counts, "source_file", "left")
        .fillna(0)
        .withColumn("duplicate_rows", col("duplicate_rows") - col("kept_copies"))
        .drop("kept_copies")
    )
