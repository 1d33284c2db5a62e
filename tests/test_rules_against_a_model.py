"""Compare the core rules with a plain Python reference implementation on generated dirty data."""

import math
import statistics
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rotorwatch.operators.cleaning import clean
from rotorwatch.operators.readings import KEY, MEASURES, standardise
from rotorwatch.operators.summaries import clean_and_summarise
from tests.builders import INF, NAN, RAW_SCHEMA, make_df, at_hour, collect_tuples

ODD = [None, NAN, INF, -1.0, 0.0]
ROW_STRATEGY = st.tuples(
    st.sampled_from([None, 0, 1, 23, 24, 25]),
    st.sampled_from([None, " ", "A", " A", "B"]),
    st.sampled_from([*ODD, 4.0, 9.0, 75.0, 76.0]),
    st.sampled_from([*ODD, 10.0, 350.0, 360.0]),
    st.sampled_from([*ODD, 0.5, 1.0, 2.0, 3.0, 4.0]),
)


def _spark_sort_key(value):
    return (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)


def _deduplication_sort_key(copy):
    speed, direction, power = copy
    finite_power = power if power is not None and math.isfinite(power) else None
    return (
        _spark_sort_key(finite_power),
        _spark_sort_key(speed),
        _spark_sort_key(direction),
    )


def compute_expected_cleaned_rows(rows):
    measures_by_key = defaultdict(list)
    for hour, turbine_id, *measures in rows:
        if hour is not None and (turbine_id or "").strip(" "):
            measures_by_key[turbine_id.strip(" "), at_hour(hour)].append(measures)

    readings_by_turbine = defaultdict(list)
    for (turbine_id, event_ts), candidates in sorted(measures_by_key.items()):
        speed, direction, power = max(candidates, key=_deduplication_sort_key)
        if power is not None and 0 <= power < INF:
            speed = speed if speed is not None and 0 <= speed <= 75 else None
            direction = (
                direction if direction is not None and 0 <= direction < 360 else None
            )
            readings_by_turbine[turbine_id].append(
                (event_ts, (speed, direction), power)
            )

    for turbine_id, readings in readings_by_turbine.items():
        wind_columns = zip(*(wind for _, wind, _ in readings))
        non_null_values = [
            [value for value in column if value is not None] for column in wind_columns
        ]
        if all(non_null_values):
            medians = [statistics.median_low(column) for column in non_null_values]
            for event_ts, wind, power in readings:
                imputed = (
                    median if value is None else value
                    for value, median in zip(wind, medians)
                )
                yield turbine_id, event_ts, *imputed, power


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(rows=st.lists(ROW_STRATEGY, min_size=15, max_size=40), repeats=st.integers(1, 2))
def test_cleaning_and_summaries_match_reference_regardless_of_duplicates(
    spark, rows, repeats
):
    raw_rows = [
        (None if hour is None else at_hour(hour).isoformat(), *rest)
        for hour, *rest in rows
    ]
    readings = standardise(make_df(spark, RAW_SCHEMA, raw_rows * repeats))
    expected = list(compute_expected_cleaned_rows(rows))
    assert collect_tuples(clean(readings), *KEY, *MEASURES) == expected

    daily_powers = defaultdict(list)
    for turbine_id, event_ts, *_, power in expected:
        daily_powers[turbine_id, event_ts.date()].append(power)
    summary = collect_tuples(
        clean_and_summarise(readings),
        "turbine_id",
        "period_date",
        "reading_count",
        "avg_power_mw",
    )
    assert summary == [
        (*key, len(powers), pytest.approx(statistics.mean(powers)))
        for key, powers in daily_powers.items()
    ]
