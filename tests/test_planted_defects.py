"""Tests for reports on small fleets with one injected defect each, against hand-computed values.

All turbines are rated at 2 MW, with a warranted output of 0.2 MW per m/s up to 10 m/s.
"""

import math

from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pytest import approx

from rotorwatch.anomalies import degradation, tickets
from rotorwatch.functions.instants import HOUR
from rotorwatch.operators.readings import parse_keyed_rows
from rotorwatch.operators.scoring import score_fleet
from rotorwatch.operators.service import split_tickets_by_period
from rotorwatch.operators.summaries import with_period
from rotorwatch.production import annual, curves, derating, outages, reliability
from rotorwatch.quality import coverage, feed, instruments, rejections
from tests.builders import (
    FEED_SCHEMA,
    READINGS_SCHEMA,
    TICKETS_SCHEMA,
    make_daily_means,
    make_model_specs,
    make_feed_row,
    make_df,
    at_hour,
    make_turbines,
    collect_tuples,
    parse_utc,
)


def make_series(turbine_id, powers, start=0, speed=10.0, direction=90.0, step=1):
    return [
        (turbine_id, at_hour(start + step * i), speed, direction, power)
        for i, power in enumerate(powers)
    ]


def make_readings(spark, *series):
    return make_df(spark, READINGS_SCHEMA, [row for rows in series for row in rows])


def test_unit_error_check_converts_only_kilowatt_readings(spark):
    readings = make_readings(
        spark,
        make_series("MIDDAY", [2.0] * 10 + [2000.0] * 14),
        make_series("HALF", [2.0] * 3 + [2000.0] * 3),
        make_series("SPIKES", [2000.0] * 2),
        make_series("WINDLESS", [2000.0] * 3, speed=None),
    )
    turbines = make_turbines(spark, "MIDDAY", "HALF", "SPIKES", "WINDLESS")
    unit_errors = instruments.find_power_unit_errors(
        readings, turbines, make_model_specs(spark)
    ).drop("event_date")
    assert collect_tuples(unit_errors) == [("MIDDAY", 24, 14, 1167.5, 2.0)]


def test_lost_energy_excludes_kilowatt_readings_and_spikes(spark):
    readings = make_readings(
        spark,
        make_series("A", [2.0] * 8),
        make_series("KW", [2000.0] * 3),
        make_series("WEAK", [1.0, 50.0, 0.5]),
    )
    turbines = make_turbines(spark, "A", "KW", "WEAK")
    tickets_df = make_df(spark, TICKETS_SCHEMA, [])
    losses = reliability.compute_lost_energy(
        readings, turbines, make_model_specs(spark), tickets_df
    )
    assert collect_tuples(
        losses, "turbine_id", "hour_count", "impossible_hours", "lost_mwh"
    ) == [
        ("A", 8, 0, 0.0),
        ("KW", 0, 3, 0.0),
        ("WEAK", 2, 1, 2.5),
    ]


def test_open_ticket_skips_empty_periods_before_far_future_reading(spark):
    readings = make_readings(
        spark, make_series("A", [1.0]), [("A", parse_utc("9999-12-30"), 5.0, 5.0, 1.0)]
    )
    tickets_df = make_df(spark, TICKETS_SCHEMA, [(1, "A", "fault", at_hour(-5), None)])
    ticket_periods = split_tickets_by_period(
        tickets_df, with_period(readings, window_hours=1), HOUR
    )
    assert collect_tuples(ticket_periods, "period_start") == [
        (at_hour(0),),
        (parse_utc("9999-12-30"),),
    ]


def test_detection_delays_mark_turbines_flagged_before_ticket_opened(spark):
    first_turbine_low = [0] + [3] * 7
    second_turbine_low = [3, 0] + [3] * 6
    scores = score_fleet(
        make_daily_means(
            spark, first_turbine_low, first_turbine_low, second_turbine_low
        )
    )
    ticket_rows = [(i, f"T0{i}", "fault", at_hour(30), None) for i in range(3)]
    delays = tickets.compute_detection_delays(
        scores, make_df(spark, TICKETS_SCHEMA, ticket_rows)
    )
    assert collect_tuples(delays, "ticket_id", "delay_hours", "already_flagged") == [
        (0, 18.0, True),
        (1, 42.0, False),
        (2, None, False),
    ]


def test_plateau_tolerance_is_relative_to_first_reading(any_spark):
    series_by_turbine = {
        "HELD": make_series("HELD", [2.0, 1.0, 1.05, 0.95, 1.06, 1.06, 1.06], start=22),
        "BROKEN": make_series("BROKEN", [1.0, 1.0, 2.0, 1.0, 1.0]),
        "SLIGHT": make_series("SLIGHT", [1.7] * 4),
        "STOPPED": make_series("STOPPED", [0.0] * 4),
        "BRIEF": make_series("BRIEF", [1.0] * 4, step=0.5),
        "SPARSE": make_series("SPARSE", [1.0] * 3, step=3)
        + make_series("SPARSE", [1.0], start=9.01),
    }
    readings = make_readings(any_spark, *series_by_turbine.values())
    turbines = make_turbines(any_spark, *series_by_turbine)
    assert collect_tuples(
        derating.find_plateaus(readings, turbines, make_model_specs(any_spark))
    ) == [
        ("HELD", at_hour(23), at_hour(25), 3, approx(1.0), 2.0, 10.0),
        ("HELD", at_hour(26), at_hour(28), 3, approx(1.06), 2.0, 10.0),
        ("SPARSE", at_hour(0), at_hour(6), 3, 1.0, 2.0, 10.0),
    ]


def test_annual_energy_weights_speed_bins_by_probability(spark):
    readings = make_readings(
        spark,
        make_series("A", [0.0, 1.6, 77.0], speed=5.0),
        make_series("A", [2.0], start=9),
    )
    weibull_fits = spark.sql(
        "SELECT 1L AS site_id, 2D AS weibull_shape, 10D AS weibull_scale"
    )
    low_bin_prob, high_bin_prob = (
        math.exp(-(v**2)) - math.exp(-((v + 0.05) ** 2)) for v in (0.5, 1.0)
    )
    measured_mwh = 8760 * (0.8 * low_bin_prob + 2 * high_bin_prob)
    warranted_mwh = 8760 * (low_bin_prob + 2 * high_bin_prob)
    turbines = make_turbines(spark, "A")
    model_specs = make_model_specs(spark)
    [estimate] = collect_tuples(
        annual.estimate_annual_energy(readings, turbines, model_specs, weibull_fits)
    )
    assert estimate == approx(
        (
            "A",
            1,
            2,
            low_bin_prob + high_bin_prob,
            measured_mwh,
            warranted_mwh,
            measured_mwh / 2,
        )
    )

    empty_curve_specs = model_specs.withColumn(
        "power_curve", F.slice("power_curve", 1, 0)
    )
    assert (
        annual.estimate_annual_energy(
            readings, turbines, empty_curve_specs, weibull_fits
        )
        .first()
        .warranted_mwh
        is None
    )


def test_degradation_trend_is_robust_to_outlier_day(spark):
    ratios = {
        "FADING": [1 - 0.02 * step for step in range(19)] + [900.0],
        "LEVEL": [1 - 1e-11 * step for step in range(10)],
        "NEW": [1 - 0.1 * step for step in range(9)],
    }
    rows = [
        (turbine_id, at_hour(48 * n), ratio)
        for turbine_id in ratios
        for n, ratio in enumerate(ratios[turbine_id])
    ]
    daily_ratios = make_df(
        spark,
        "turbine_id string, period_start timestamp, performance_ratio double",
        rows,
    )
    assert collect_tuples(degradation.compute_performance_trends(daily_ratios)) == [
        ("FADING", 20, approx(-0.01), approx((19 - 171) / math.sqrt(950)), True),
        ("LEVEL", 10, 0.0, 0.0, False),
        ("NEW", 9, None, None, False),
    ]


def test_detects_vane_offset_and_anemometer_bias(spark):
    readings = make_readings(
        spark,
        make_series("A", [1.0] * 2, speed=7.0, direction=350.0),
        make_series("B", [1.0] * 2, speed=9.0, direction=10.0),
        make_series("ODD", [1.0] * 3, speed=10.0, direction=340.0),
    )
    turbines = make_turbines(spark, "A", "B", "ODD")
    assert collect_tuples(instruments.compute_vane_offsets(readings, turbines))[
        2
    ] == approx(("ODD", 1, 2, -20.0, 1.0))
    assert collect_tuples(instruments.compute_speed_biases(readings, turbines))[2] == (
        "ODD",
        2,
        1.25,
        2.0,
        0.0,
    )


def test_timestamps_are_implausible_only_outside_bounds(spark):
    arrival_hours = {
        "AHEAD": -0.01,
        "AT_ONCE": 0,
        "LATE": 90 * 24,
        "RESET": 90 * 24 + 0.01,
    }
    rows = [
        make_feed_row(turbine_id, 0, received=hour)
        for turbine_id, hour in arrival_hours.items()
    ]
    rows += [make_feed_row("RETIRED", 23), make_feed_row("RETIRED", 24)]
    turbines = make_turbines(spark, "RETIRED").withColumn(
        "retired_on", lit(at_hour(0).date())
    )
    implausible_times = instruments.find_implausible_times(
        parse_keyed_rows(make_df(spark, FEED_SCHEMA, rows)), turbines
    )
    assert collect_tuples(implausible_times, "turbine_id", "problem", "first_ts") == [
        ("AHEAD", "after_arrival", at_hour(0)),
        ("RESET", "long_before_arrival", at_hour(0)),
        ("RETIRED", "out_of_service", at_hour(24)),
    ]


def test_availability_counts_only_wind_strictly_inside_the_operating_range(spark):
    readings = make_readings(
        spark,
        make_series("A", [1.0, 0.0, 1.0], step=0.5),
        make_series("A", [0.0], start=5, speed=3.0),
        make_series("A", [0.0], start=6, speed=25.0),
    )
    availability = outages.compute_availability(
        readings, make_turbines(spark, "A"), make_model_specs(spark)
    )
    assert collect_tuples(
        availability, "windy_hours", "running_hours", "availability"
    ) == [(2, 1.5, 0.75)]


def test_open_and_negative_duration_tickets_count_as_faults_without_repair_time(spark):
    ticket_cases = [
        ("fault", at_hour(6)),
        ("fault", None),
        ("fault", at_hour(-1)),
        ("planned", at_hour(50)),
    ]
    ticket_rows = [
        (n, " T00", kind, at_hour(0), closed_at)
        for n, (kind, closed_at) in enumerate(ticket_cases)
    ]
    summary = make_daily_means(spark, *[[1, 1]] * 3)
    turbines = make_turbines(spark, "T00", "T01")
    fault_rates = reliability.compute_fault_rates(
        summary, turbines, make_df(spark, TICKETS_SCHEMA, ticket_rows)
    )
    assert collect_tuples(fault_rates) == [("M", 2, 6, 3, 2.0, 6.0)]


def test_rated_power_check_allows_ten_percent_tolerance(spark):
    readings = make_readings(
        spark, make_series("A", [2.2, 2.21]), make_series("UNKNOWN", [99.0])
    )
    over_rated = feed.find_over_rated_readings(
        readings, make_turbines(spark, "A"), make_model_specs(spark)
    )
    assert collect_tuples(over_rated, "turbine_id", "power_output_mw") == [("A", 2.21)]


def test_warranty_shortfall_interpolates_curve_and_uses_zero_out_of_range(spark):
    readings = make_readings(
        spark,
        *(
            make_series("A", [1.0], *hour_and_speed)
            for hour_and_speed in enumerate([5.0, 25.0, 26.0])
        ),
    )
    shortfall = curves.compute_warranty_shortfall(
        readings, make_turbines(spark, "A"), make_model_specs(spark)
    )
    assert collect_tuples(
        shortfall, "reading_count", "avg_warranted_mw", "delivered_ratio"
    ) == [(3, 1.0, 1.0)]


def test_gap_must_exceed_one_and_a_half_intervals(spark):
    readings = make_readings(
        spark, *(make_series("A", [1.0], start=hour) for hour in (0, 1.5, 3.01, 7.01))
    )
    gaps = coverage.find_gaps(readings, make_turbines(spark, "A"))
    assert collect_tuples(gaps, "gap_start", "missed_readings") == [
        (at_hour(1.5), 1),
        (at_hour(3.01), 3),
    ]


def test_frozen_sensor_requires_six_consecutive_equal_values(spark):
    readings = make_readings(
        spark,
        make_series("A", [1.0] * 5, start=21),
        make_series("A", [1.0], 26, speed=4.0),
    )
    frozen_runs = coverage.find_frozen_runs(readings)
    assert collect_tuples(frozen_runs) == [
        ("A", "wind_direction", at_hour(21), at_hour(26), 6, 90.0)
    ]


def test_file_funnel_accounts_for_every_row(spark):
    rows = [
        ("junk", *make_feed_row(" ", 0)[1:]),
        make_feed_row(" ", 0),
        *[make_feed_row("A", 0)] * 3,
    ]
    rows += [make_feed_row("A", 1, power=-1.0), make_feed_row("A", 2, speed=None)]
    rows += [make_feed_row("WINDLESS", 0, speed=None)]
    assert collect_tuples(
        rejections.build_file_funnel(make_df(spark, FEED_SCHEMA, rows))
    ) == [("a.csv", 8, 1, 1, 2, 1, 1, 2, 1, 0)]
