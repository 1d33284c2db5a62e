"""A small synthetic test fleet covering every data quality issue that the library handles."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
HOUR = timedelta(hours=1)
TEXT = pa.string()
NUMBER = pa.float64()
INSTANT = pa.timestamp("us", "UTC")
MEASURES = {"wind_speed": NUMBER, "wind_direction": NUMBER, "power_output": NUMBER}
POWER_CURVE_TYPE = pa.list_(pa.struct({"wind_speed": NUMBER, "power_mw": NUMBER}))
SCHEMAS = {
    "turbine_readings": {
        "timestamp": TEXT,
        "turbine_id": TEXT,
        **MEASURES,
        "source_file": TEXT,
        "received_at": INSTANT,
    },
    "export_lines": {"file_name": TEXT, "line_no": pa.int64(), "line_text": TEXT},
    "reading_corrections": {
        "correction_id": pa.int64(),
        "turbine_id": TEXT,
        "event_ts": INSTANT,
        "change_type": TEXT,
        **MEASURES,
        "issued_at": INSTANT,
    },
    "turbines": {
        "turbine_id": TEXT,
        "site_id": pa.int64(),
        "model_code": TEXT,
        "east_m": pa.int32(),
        "north_m": pa.int32(),
        "report_seconds": pa.int32(),
        "commissioned_on": pa.date32(),
        "retired_on": pa.date32(),
    },
    "wind_sites": {"site_id": pa.int64(), "site_name": TEXT, "time_zone": TEXT},
    "turbine_models": {
        "model_code": TEXT,
        "rated_mw": NUMBER,
        "cut_in_speed": NUMBER,
        "cut_out_speed": NUMBER,
        "power_curve": POWER_CURVE_TYPE,
    },
    "service_log": {
        "ticket_id": pa.int64(),
        "turbine_id": TEXT,
        "ticket_type": TEXT,
        "opened_at": INSTANT,
        "closed_at": INSTANT,
        "remarks": TEXT,
    },
}

# These dates fall on both sides of each default date used by the named queries.
DAYS = [date(2025, 10, day) for day in (12, 13, 25, 26, 27, 28, 29)] + [
    date(2025, 11, day) for day in (1, 2, 3)
]
TURBINES = [
    ("T01", 1, "big", 0, 0, 3600, None, None),
    ("T02", 1, "big", 600, 800, 3600, None, None),
    ("T03", 1, "big", 1200, 1600, 0, date(2025, 10, 26), None),
    ("T04", 1, "big", 0, 0, None, None, date(2025, 10, 28)),
    ("T05", 1, "small", -1001, 0, -5, None, None),
    ("T06", 1, "small", None, 10, 3600, None, None),
    ("T07", 2, "small", 2**31 - 1, -(2**31), 1800, None, None),
    ("T08", 2, "unrated", -(2**31), 2**31 - 1, 3600, None, None),
    ("T09", 3, "unknown", 0, 0, 3600, None, None),
    ("T10", None, None, 0, 0, 3600, None, None),
    ("T11", 4, "big", 0, 0, 3600, None, None),
    ("FAST", 1, "big", 300, 0, 600, None, None),
    ("NO-SPEED", 1, "big", 100, 100, 3600, None, None),
    ("LATE-SPEED", 99, "small", 0, 0, 3600, None, None),
    ("SILENT", 5, "big", 0, 0, 3600, None, None),
]
UNREGISTERED = ["t01", "T-02", "\t", "Ｔ03", "\U0001f300"]
SITES = [
    (1, "Ödmark", "Europe/Berlin"),
    (2, "Ödmark", "America/New_York"),
    (3, None, "+02:00"),
    (4, "Flats", "europe/berlin"),
    (5, "Ridge", None),
]
MODELS = [
    (
        "big",
        4.0,
        3.0,
        25.0,
        [(12.0, 4.0), (3.0, 0.0), (8.0, 1.0), (8.0, 1.5), (NAN, 9.0), None],
    ),
    (
        "small",
        2.0,
        3.5,
        20.0,
        [(3.5, 0.1), (7.25, 0.6), (7.5, None), (11.0, 2.0), (90.0, 2.0)],
    ),
    ("unrated", NAN, None, INF, [(5.0, 1.0)]),
    ("unused", 0.0, 3.0, 25.0, None),
]
HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def _make_timestamp(day: date, hours: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + hours * HOUR


def _format_timestamp_randomly(timestamp: datetime, rng: random.Random) -> str:
    india_tz = timezone(5.5 * HOUR)
    naive = timestamp.replace(tzinfo=None).isoformat(" ")
    zulu = timestamp.isoformat().replace("+00:00", "Z")
    return rng.choice(
        [zulu, f" {zulu} ", naive, timestamp.astimezone(india_tz).isoformat()]
    )


def _generate_measures(
    turbine_id: str, event_ts: datetime, rng: random.Random
) -> list[float | None]:
    hours = event_ts.timestamp() / 3600
    speed = round(9 + 5.5 * math.sin(hours / 3) + rng.uniform(-1, 1), 2)
    direction = round((40 * math.sin(hours / 7) + rng.uniform(-9, 9)) % 360, 1)
    power = round(
        min(speed / 12, 1) ** 3 * (4 if turbine_id < "T05" else 2) + rng.random() / 5, 3
    )
    trip_start = {"T01": 20, "T02": 23, "T03": 26, "T04": 21, "T05": 20, "T10": 20}.get(
        turbine_id
    )
    if (
        trip_start
        and 0 <= (event_ts - _make_timestamp(DAYS[3], trip_start)) / HOUR <= 4
    ):
        power = 0.0
    if turbine_id == "T06" and event_ts.date() == DAYS[4]:
        power *= 1000
    if turbine_id == "T11" and event_ts.date() > DAYS[2]:
        power /= 50
    if (
        turbine_id in ("T07", "FAST")
        and 0 <= (event_ts - _make_timestamp(DAYS[5], 19)) / HOUR <= 9
    ):
        speed, direction = 7.5, 0.0

    edge_values = (
        [None, NAN, -0.1, 0.0, 75.0, 75.1],
        [None, NAN, -1.0, 15.0, 345.0, 360.0],
    )
    values = [speed, direction, power]
    for i, choices in enumerate(
        (*edge_values, [None, NAN, INF, -INF, -0.5, 0.0, 60.0])
    ):
        if rng.random() < 0.04:
            values[i] = rng.choice(choices)
    if turbine_id == "NO-SPEED" or (
        turbine_id == "LATE-SPEED" and event_ts.date() < DAYS[-2]
    ):
        values[0] = rng.choice([None, 99.0])
    return values


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for turbine_id in [row[0] for row in TURBINES[:-1]] + UNREGISTERED:
        interval_hours = (
            1 / 6 if turbine_id == "FAST" else 7 if turbine_id in UNREGISTERED else 1
        )
        subsecond_offset = timedelta(milliseconds=250 if turbine_id == "T05" else 0)
        for day in DAYS:
            for i in range(math.ceil(24 / interval_hours)):
                event_ts = _make_timestamp(day, i * interval_hours) + subsecond_offset
                for copy_index in range(rng.choices([0, 1, 2, 3], [6, 86, 6, 2])[0]):
                    received_at = _make_timestamp(
                        day, rng.choices([26, 72, 130], [20, 1, 1])[0]
                    )
                    row = (
                        _format_timestamp_randomly(event_ts, rng),
                        rng.choice([turbine_id, turbine_id, f" {turbine_id}  "]),
                        *_generate_measures(turbine_id, event_ts, rng),
                        f"{day}-{copy_index}.csv",
                        received_at,
                    )
                    rows += [row] * rng.choices([1, 2], [20, 1])[0]

    received_at = _make_timestamp(DAYS[-1], 30)
    invalid_times = [
        None,
        "",
        "n/a",
        "05:00:00",
        "2025-02-30T10:00:00Z",
        "12/10/2025 10:00",
    ]
    edge_case_times = [
        "2025-10-27",
        "2000-01-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
        "2025-11-09",
    ]
    edge_case_times += ["2025-10-27T10:30", "2025-10-27 10:30:00 Europe/Berlin"]
    rows += [
        (text, "T01", 5.0, 5.0, 1.0, "odd.csv", received_at)
        for text in invalid_times + edge_case_times
    ]
    rows += [
        ("2025-10-27", blank_id, 5.0, 5.0, 1.0, "odd.csv", received_at)
        for blank_id in (None, "", "  ")
    ]
    rows += [(None, None, None, None, None, "nothing.csv", received_at)] * 3
    # Duplicates where only the file name breaks the tie, and one heavily duplicated reading.
    rows += [("2025-10-14", "T02", 5.0, 5.0, NAN, "b.csv", received_at)]
    rows += [("2025-10-14", "T02", 5.0, 5.0, None, "a.csv", received_at)]
    rows += [
        ("2025-10-14", "T03", 5.0, 5.0, n / 100, f"{n % 7}.csv", received_at)
        for n in range(300)
    ]
    # A turbine whose only measured speed is superseded by a higher-ranked, late-arriving duplicate.
    rows += [
        ("2025-10-12", "FICKLE", 5.0, 5.0, 1.0, "a.csv", _make_timestamp(DAYS[0], 26))
    ]
    rows += [
        ("2025-10-13", "FICKLE", None, 5.0, 1.0, "a.csv", _make_timestamp(DAYS[1], 26))
    ]
    rows += [("2025-10-12", "FICKLE", None, 5.0, 2.0, "b.csv", received_at)]
    rng.shuffle(rows)
    return rows


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def generate_data_lines(turbine_id: str) -> list[str]:
        lines = []
        for hour in range(40):
            # Spans the start of daylight saving time in New York.
            event_ts = _make_timestamp(date(2025, 3, 8), hour)
            measures = _generate_measures(turbine_id, event_ts, rng)
            values = ("" if value is None else str(value) for value in measures)
            text = ",".join(
                [_format_timestamp_randomly(event_ts, rng), turbine_id, *values]
            )
            lines.append(text.replace("nan", "NaN").replace("inf", "Inf"))
        return lines

    # Deliberately corrupted lines.
    corrupted_lines = [
        "",
        " \t ",
        HEADER,
        "# logger restarted",
        "2025-03-08T01:30:00Z;T01;5;5;1",
        "2025-03-08T02:30:00Z,T01,5",
        "2025-03-08T03:30:00Z,T01,5,5,1,surplus,",
        '"2025-03-08T04:30:00Z","T01","5,5", 5 ,1.5e0',
        "2025-03-08T05:30:00Z,T01,12f,0x1p3,1.0 MW",
        "2025-03-08T06:30:00Z,T01,,.5,+2.",
        "2025-03-09 02:30:00,T01,5,5,1",
        ",,,,",
    ]
    files = {
        f"{row[0]}.csv": [HEADER, *generate_data_lines(row[0])] for row in TURBINES[:11]
    }
    files |= {
        "corrupted 100% + more é.csv": ["", "  ", HEADER, *corrupted_lines],
        "marked.csv": [f"\ufeff{HEADER.upper()}", *generate_data_lines("T12")],
        "swapped.csv": [
            '"turbine_id", timestamp ,power_output,wind_direction,wind_speed',
            "A,b,1,2,3",
        ],
        "wide.csv": [f"{HEADER},status,wind_speed", "2025-03-08,T13,1,2,3,ok,4"],
        "wider.csv": [f"a,b,c,{HEADER}", "x,y,z,2025-03-08,T13,1,2,3", "x,y"],
        "narrow.csv": ["timestamp,turbine_id,power_output", "2025-03-08,T14,1"],
        "headless.csv": generate_data_lines("T15"),
        "header only.csv": [HEADER],
        "blank.csv": ["", " "],
        "A copy.csv": files["T01.csv"],
        "z copy.csv": files["T01.csv"],
        "reversed.csv": [HEADER, *reversed(files["T01.csv"][1:])],
    }
    rows = [
        (file_name, line_no * (3 if file_name == "z copy.csv" else 1), line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return rows


def _generate_corrections(rng: random.Random) -> list[tuple]:
    rows = []
    for correction_id in rng.sample(range(1000), 80):
        row = (
            correction_id,
            rng.choice(["T01", " T01 ", "t01", "T02", "NEW", "", None]),
            rng.choice(
                [
                    None,
                    *(
                        _make_timestamp(day, 5)
                        for day in (*DAYS[:3], date(2025, 12, 1))
                    ),
                ]
            ),
            rng.choice(["upsert", "upsert", "delete", "Delete", "review", None]),
            *(rng.choice([None, NAN, -1.0, 2.5]) for _ in MEASURES),
            _make_timestamp(DAYS[-1], rng.randrange(3)),
        )
        rows += [row] * rng.choice([1, 1, 2])
    # Delete the only reading on its date.
    delete_row = (
        1000,
        "T01",
        _make_timestamp(date(2000, 1, 1)),
        "delete",
        None,
        None,
        None,
        rows[0][-1],
    )
    return [*rows, delete_row]


def _generate_tickets(rng: random.Random) -> list[tuple]:
    rows = []
    for ticket_id in range(60):
        opened_at = _make_timestamp(rng.choice(DAYS), rng.choice([0, 0, 3.5, 11, 22]))
        duration_hours = rng.choice([None, -2, 0, 0.25, 2, 13, 24, 50])
        rows.append(
            (
                ticket_id,
                rng.choice(
                    ["T01", "T06", " T06", "t06", "T11", "FAST", "NOBODY", None]
                ),
                rng.choice(["fault", "fault", "Fault", "planned", "curtailment", None]),
                opened_at,
                None if duration_hours is None else opened_at + duration_hours * HOUR,
                rng.choice([None, "", "two\nlines"]),
            )
        )
    return rows


def _write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_fleet(folder: Path) -> str:
    """Write the edge-case fleet's tables as Parquet and return the folder path."""
    rng = random.Random(7)
    tables = {
        "turbine_readings": _generate_readings(rng),
        "export_lines": _generate_export_lines(rng),
        "reading_corrections": _generate_corrections(rng),
        "service_log": _generate_tickets(rng),
        "turbines": TURBINES,
        "wind_sites": SITES,
        "turbine_models": MODELS,
    }
    return _write_tables(folder, tables)


def write_empty_fleet(folder: Path) -> str:
    """Write empty tables with the same schemas and return the folder path."""
    return _write_tables(folder, {})
