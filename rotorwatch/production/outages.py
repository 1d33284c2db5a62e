"""Idle episodes at operating wind speeds, grouped into incidents across neighbouring turbines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    struct,
    when,
)

from rotorwatch.functions.instants import (
    DAY,
    HOUR,
    WEEK,
    ceil_to_period,
    floor_to_period,
    to_micros,
    micros_between,
    period_starts,
)
from rotorwatch.functions.measures import is_finite
from rotorwatch.operators.components import find_connected_components
from rotorwatch.operators.proximity import NEIGHBOUR_RADIUS_M, POSITION, nearby_pairs
from rotorwatch.operators.register import with_data_sheet
from rotorwatch.operators.skew import join_lookup, skew_join
from rotorwatch.operators.timeline import find_runs
from rotorwatch.workspace import checkpoint, materialise


def _with_operating_range_flag(
    cleaned_readings: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Flag whether the measured speed is in the model's operating range, where both are known."""
    operating_ranges = models.filter(
        is_finite("cut_in_speed") & is_finite("cut_out_speed")
    ).select("model_code", "cut_in_speed", "cut_out_speed")
    speed = col("wind_speed")
    return with_data_sheet(
        cleaned_readings.dropna(subset="wind_speed"), turbines, operating_ranges
    ).withColumn(
        "could_run", (speed > col("cut_in_speed")) & (speed < col("cut_out_speed"))
    )


def compute_availability(
    cleaned_readings: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    period: timedelta = WEEK,
) -> DataFrame:
    """Compute availability per turbine and period, over hours with wind in the operating range.

    Each such UTC hour has equal weight and contributes the fraction of its in-range readings that
    have positive power.
    """
    return (
        _with_operating_range_flag(cleaned_readings, turbines, models)
        .filter("could_run")
        .groupBy("turbine_id", floor_to_period("event_ts", HOUR).alias("hour_start"))
        .agg((count_if(col("power_output_mw") > 0) / count("*")).alias("running"))
        .groupBy(
            "turbine_id", floor_to_period("hour_start", period).alias("period_start")
        )
        .agg(
            count("*").alias("windy_hours"),
            F.sum("running").alias("running_hours"),
            avg("running").alias("availability"),
        )
    )


def find_idle_episodes(
    cleaned_readings: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    max_gap: timedelta = 3 * HOUR,
    min_duration: timedelta = 2 * HOUR,
) -> DataFrame:
    """Find runs of zero-power readings while the wind is in the model's operating range."""
    runs = find_runs(
        _with_operating_range_flag(cleaned_readings, turbines, models),
        ["turbine_id"],
        state=when(col("could_run") & (col("power_output_mw") == 0), True),
        worth_reporting=micros_between("run_start", "run_end")
        >= to_micros(min_duration),
        max_step=max_gap,
        summed=["wind_speed"],
    )
    return runs.select(
        "turbine_id",
        col("run_start").alias("episode_start"),
        col("run_end").alias("episode_end"),
        "reading_count",
        (col("wind_speed") / col("reading_count")).alias("avg_speed"),
    )


def group_into_incidents(
    episodes: DataFrame, turbines: DataFrame, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Assign episodes to incidents: connected components of nearby episodes that overlap in time.

    An incident is identified by its earliest episode, with ties broken by the smallest turbine id.
    """
    nodes = materialise(
        episodes.join(turbines, "turbine_id", "left").select(
            struct("episode_start", "turbine_id").alias("node"),
            "episode_end",
            *POSITION
        )
    )
    components = find_connected_components(
        _links(nodes.dropna(subset=POSITION), radius_m)
    )
    members = nodes.join(components, "node", "left").select(
        "node.*", "episode_end", coalesce("root", "node").alias("lead")
    )
    incidents = members.groupBy("lead").agg(
        F.max("episode_end").alias("incident_end"),
        count_distinct("turbine_id").alias("turbine_count"),
    )
    return join_lookup(members, incidents, "lead").select(
        "turbine_id",
        "episode_start",
        col("lead.turbine_id").alias("lead_turbine_id"),
        col("lead.episode_start").alias("incident_start"),
        "incident_end",
        "turbine_count",
    )


def _links(nodes: DataFrame, radius_m: int) -> DataFrame:
    """Build enough graph edges to connect all nearby episodes that overlap in time.

    Episodes that share a position and span the same anchor timestamp are first linked to the
    earliest one, which represents the group. This keeps the edge count linear rather than quadratic
    when many turbines are registered at one position. If two groups overlap, one starts during the
    other, so the day of that start serves as a join key.
    """
    group_key = [*POSITION, "instant"]
    anchor_ts = least(ceil_to_period("node.episode_start", HOUR), "episode_end")
    nodes = nodes.withColumn("instant", anchor_ts)
    groups = checkpoint(
        nodes.groupBy(*group_key).agg(
            F.min("node").alias("first"), F.max("episode_end").alias("end")
        )
    )
    intra_group_edges = skew_join(nodes, groups, group_key).select("node", "first")

    start = col("first.episode_start")
    groups_by_start_day = groups.withColumn("day", floor_to_period(start, DAY))
    groups_by_active_day = groups.withColumn(
        "day", explode(period_starts(start, "end", DAY))
    )
    inter_group_edges = (
        nearby_pairs(
            groups_by_start_day, groups_by_active_day, radius_m, also_equal=["day"]
        )
        .filter("a.first.episode_start BETWEEN b.first.episode_start AND b.end")
        .select("a.first", "b.first")
    )
    return intra_group_edges.union(inter_group_edges).toDF("a", "b")
