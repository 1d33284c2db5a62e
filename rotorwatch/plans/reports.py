"""Energy production queries: yield, power curves, wind resource, downtime and losses."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.plans.inputs import FleetInputs
from rotorwatch.production import (
    annual,
    curves,
    derating,
    energy,
    neighbours,
    outages,
    ramps,
    reliability,
    wakes,
    wind,
)


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per turbine and day, weighted by time instead of by reading."""
    return energy.compute_daily_energy(FleetInputs(spark, data_dir).unfilled())


def capacity_factor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and capacity factor by site, by model, by both, and fleet-wide."""
    fleet = FleetInputs(spark, data_dir)
    return energy.compute_capacity_factors(
        daily_energy(spark, data_dir), fleet.turbines(), fleet.models()
    )


def site_local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise power per turbine and site-local calendar day, accounting for daylight saving."""
    fleet = FleetInputs(spark, data_dir)
    return energy.summarise_by_local_day(
        fleet.usable(), fleet.turbines(), fleet.sites()
    )


def measured_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's power curve from the fleet's measurements."""
    fleet = FleetInputs(spark, data_dir)
    return curves.compute_measured_curves(fleet.usable(), fleet.turbines())


def datasheet_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's daily output with its model's warranted power curve."""
    fleet = FleetInputs(spark, data_dir)
    return curves.compute_warranty_shortfall(
        fleet.unfilled(), fleet.turbines(), fleet.models()
    )


def circular_direction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily circular mean of wind direction, so 350 and 10 degrees average to north."""
    return wind.daily_directions(FleetInputs(spark, data_dir).usable())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's distribution of wind direction and speed, with the associated power."""
    fleet = FleetInputs(spark, data_dir)
    # usable() is sufficient: cleaning never drops a turbine that has a reading with both wind values.
    return wind.site_roses(fleet.usable(), fleet.turbines())


def site_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each site's wind speeds, for use in yield estimates."""
    fleet = FleetInputs(spark, data_dir)
    return wind.fit_weibull(fleet.unfilled(), fleet.turbines())


def site_power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a site's output ramped up or down by over 30% of its capacity."""
    fleet = FleetInputs(spark, data_dir)
    return ramps.find_steep_ramps(fleet.unfilled(), fleet.turbines(), fleet.models())


def idle_in_wind_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least two hours in which a turbine was idle at operating wind speeds."""
    fleet = FleetInputs(spark, data_dir)
    return outages.find_idle_episodes(
        fleet.unfilled(), fleet.turbines(), fleet.models()
    )


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping outages of neighbouring turbines, so a cascading trip raises one alert."""
    episodes_df = idle_in_wind_episodes(spark, data_dir)
    return outages.group_into_incidents(
        episodes_df, FleetInputs(spark, data_dir).turbines()
    )


def weekly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's weekly uptime as a fraction of hours with operating wind speeds."""
    fleet = FleetInputs(spark, data_dir)
    return outages.compute_availability(
        fleet.unfilled(), fleet.turbines(), fleet.models()
    )


def lost_energy_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each turbine's lost energy to faults, planned work, curtailment or no ticket."""
    fleet = FleetInputs(spark, data_dir)
    cleaned_df = fleet.unfilled()
    return reliability.compute_lost_energy(
        cleaned_df, fleet.turbines(), fleet.models(), fleet.tickets()
    )


def reliability_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates and repair times per turbine model."""
    fleet = FleetInputs(spark, data_dir)
    return reliability.compute_fault_rates(
        fleet.summary(), fleet.turbines(), fleet.tickets()
    )


def neighbour_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate power between turbines within a kilometre of each other, for peer selection."""
    fleet = FleetInputs(spark, data_dir)
    return neighbours.compute_power_correlation(fleet.unfilled(), fleet.turbines())


def wake_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's power loss in wind sectors with an upwind neighbour."""
    fleet = FleetInputs(spark, data_dir)
    return wakes.losses_by_sector(fleet.unfilled(), fleet.turbines(), fleet.models())


def derating_plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a turbine was capped at a constant level below its available power."""
    fleet = FleetInputs(spark, data_dir)
    return derating.find_plateaus(fleet.unfilled(), fleet.turbines(), fleet.models())


def annual_energy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's annual energy from site wind, using measured and warranted curves."""
    fleet = FleetInputs(spark, data_dir)
    cleaned_df = fleet.unfilled()
    turbines_df = fleet.turbines()
    weibull_df = wind.fit_weibull(cleaned_df, turbines_df)
    return annual.estimate_annual_energy(
        cleaned_df, turbines_df, fleet.models(), weibull_df
    )
