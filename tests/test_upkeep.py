"""Maintenance jobs run in any order must match a full recomputation or fail before writing."""

from datetime import date

import pytest
from rotorwatch.jobs import gate
from rotorwatch.operators.readings import standardise
from rotorwatch.operators.scoring import score_fleet
from tests.builders import (
    FEED_SCHEMA,
    make_model_specs,
    make_feed_row,
    make_df,
    make_turbines,
    collect_tuples,
)

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
LOADED_ROWS = [
    make_feed_row(turbine_id, hour, power=1.0 + hour)
    for turbine_id in "ABC"
    for hour in (1, 2, 25)
]


def test_quality_gate_publishes_dates_at_threshold_and_holds_violations(spark, store):
    def make_daily_rows(day_offset, row_count, duplicates=0, spike_power=None):
        rows = [
            make_feed_row(turbine_id, 24 * day_offset + hour)
            for turbine_id in "ABCDE"
            for hour in range(24)
        ]
        rows = rows[:row_count]
        return (
            rows
            + rows[:duplicates]
            + [make_feed_row("A", 24 * day_offset + 0.5, spike_power)]
            * bool(spike_power)
        )

    rows = (
        make_daily_rows(0, 96)
        + make_daily_rows(1, 95)
        + make_daily_rows(2, 108, duplicates=12)
        + make_daily_rows(3, 108, duplicates=13)
    )
    rows += make_daily_rows(4, 114, spike_power=6.0) + make_daily_rows(
        5, 114, spike_power=6.1
    )
    for _ in range(2):
        gate.publish_passing_dates(
            store,
            make_df(spark, FEED_SCHEMA, rows),
            make_turbines(spark, *"ABCDE"),
            make_model_specs(spark),
        )
    report = gate.build_quality_gate_report(store).orderBy("event_date").collect()
    assert [
        (row.verdict, row.published_readings, row.held_readings) for row in report
    ] == [
        ("published", 96, 0),
        ("missing_data", 0, 95),
        ("published", 108, 0),
        ("duplicate_keys", 0, 108),
        ("published", 115, 0),
        ("impossible_power", 0, 115),
    ]
