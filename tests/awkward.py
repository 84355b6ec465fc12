"""Synthetic tables with every schema edge case, skewed so one route has a third of the trips."""

import random
from datetime import date, datetime, timedelta

from cabstand.schema import DROPOFF, MEASURES, PICKUP, TRIP_COLUMNS
from tests.builders import INF, NAN, at, make_edition_lines, make_trip, zone

ZONES = [
    zone(1, "Harbour"),
    zone(2, "Battery Park"),
    zone(3, "Battery Park", "South"),
    zone(4, "Battery Park "),
    zone(5, "battery park", "south"),
    zone(6, None, "South"),
    zone(7, None, None, None),
    zone(8, "", ""),
    zone(9, 'Quay, "Old"\r\nEnd \\', "South", "Airfield"),
    zone(10, "Café", None, "Airfield"),
    zone(11, "Café", "South", "airfield"),
    zone(12, "\U0001f695 Stand"),
    zone(13, "Ａ Stand"),
    zone(0, "NaN"),
    zone(-3, "007"),
    zone(2**63 - 1, "Edge"),
    zone(50, "Unvisited"),
]
_LOCATION_IDS = [row["locationid"] for row in ZONES[:-1]] + [99, -(2**63)]

# Period, month and window boundaries, plus DST transitions in Athens and New York.
_BOUNDARY_TIMES = [
    at(text)
    for text in (
        "2021-12-31 22:00",
        "2022-01-01",
        "2022-01-15 22:00",
        "2022-01-16",
        "2022-03-13 02:30",
        "2022-03-27 01:00",
        "2022-03-31 22:00",
        "2022-04-01",
        "2022-06-01",
        "2022-06-30 21:00",
        "2022-07-01",
        "2022-07-14 22:00",
    )
]
_OUT_OF_RANGE_TIMES = [
    at("1500-02-28 10:00"),
    at("1969-12-31 23:59:59.5"),
    at("2999-01-01"),
]
_DURATIONS_SECONDS = [
    0,
    -30,
    0.5,
    59.999999,
    60,
    300,
    301,
    10_800,
    10_800.5,
    21_600,
    21_601,
    10**9,
]

# Synthetic lookup files, intentionally malformed.
_ZONE_EDITIONS = {
    "2022-02-15": [
        None,
        "  ",
        "LocationID,Borough,Zone,service_zone",
        '1,North,"Harbour, ""New""",Core',
        "002,North, Battery ,Core,surplus",
        "3,South",
        '"4","","",""',
        "",
        "\t",
        '5,North,"unclosed,Core',
        '6,North,mid"quote,Core',
        '7,North,"closed"tail,Core',
        '8,North,Fine,Core,bad"fifth',
        "99,East,First,Outer",
        "99,East,Second,Outer",
    ],
    "2022-04-01": [
        '"broken header',
        "1,North,Harbour,Core",
        "-1,1,1.5,",
        '+7,2,.5e3,""""',
        ",,,",
    ],
    "2022-05-20": [
        "h",
        "3000000000,99999999999999999999,1.,1e",
        "1234567890123456789,1,1,1",
    ],
    "2022-06-01": ["only a header"],
    "2022-06-02": [None],
}


def tables(seed: int, n_trips: int = 3000) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "trips": _generate_trips(rng, n_trips),
        "zones": ZONES,
        "zone_lines": rng.sample(
            lines := make_edition_lines(_ZONE_EDITIONS), len(lines)
        ),
        "trip_lines": _generate_trip_lines(rng),
        "trip_reissues": _generate_reissues(rng),
        "trip_feed": _generate_feed(rng),
    }


def _generate_dropoff(rng: random.Random) -> datetime:
    draw = rng.random()
    if draw < 0.01:
        return rng.choice(_OUT_OF_RANGE_TIMES)
    if draw < 0.1:
        return rng.choice(_BOUNDARY_TIMES) + timedelta(
            microseconds=rng.choice([-1, 0, 1])
        )
    if draw < 0.55:
        offset = timedelta(
            seconds=300 * rng.randint(-40, 40), microseconds=rng.choice([0, 0, 1])
        )
        return rng.choice(_BOUNDARY_TIMES) + offset
    return at("2022-01-01") + timedelta(seconds=rng.uniform(0, 181 * 86_400))


def _generate_trip(rng: random.Random) -> dict:
    is_hot_route = rng.random() < 1 / 3
    row = make_trip(
        _generate_dropoff(rng),
        (
            rng.choice(_DURATIONS_SECONDS)
            if rng.random() < 0.3
            else 300 * rng.randint(1, 12)
        ),
        vendorid=rng.choice([1, 1, 2, 10]),
        pulocationid=1 if is_hot_route else rng.choice(_LOCATION_IDS),
        dolocationid=2 if is_hot_route else rng.choice(_LOCATION_IDS),
        passenger_count=float(rng.randint(0, 9)),
        trip_distance=(
            rng.choice([0.0, 100.0, 5e4]) if rng.random() < 0.05 else rng.uniform(0, 9)
        ),
        store_and_fwd_flag=rng.choice(["N", "N", "Y", "y", "", "NaN", " "]),
        payment_type=rng.choice([1, 1, 2, 3]),
        fare_amount=(
            rng.choice([0.0, -0.0, 900.0])
            if rng.random() < 0.05
            else rng.uniform(3, 40)
        ),
        tip_amount=rng.choice([0.0, -0.0, 1.0, 2.5, 9.0]),
        tolls_amount=rng.choice([0.0, 0.0, -0.0, 6.5, 12.0]),
        total_amount=rng.choice([12.75, 12.75, 20.0, 0.0, rng.uniform(5, 80)]),
        file_month=date(2022, rng.choice([1, 3, 6]), 1),
    )
    if rng.random() < 0.04:
        row[rng.choice(MEASURES)] = rng.choice([-1.0, -INF])
    # Restrict NaN and positive infinity to a few months so they don't turn every sum into NaN.
    if row[DROPOFF].month in (5, 7) and rng.random() < 0.05:
        row[rng.choice([*MEASURES, "extra"])] = rng.choice([NAN, INF])
    if rng.random() < 0.15:
        row.update(dict.fromkeys(rng.sample(TRIP_COLUMNS, rng.choice([1, 1, 2, 19]))))
    return row


def _generate_duplicate_or_reversal(rng: random.Random, row: dict) -> dict:
    """Return a duplicate of ``row``, a payment reversal, or a duplicate with clock drift."""
    draw = rng.random()
    if draw < 0.3 or None in (row[PICKUP], row[DROPOFF], row["total_amount"]):
        return {**row, "file_month": date(2022, rng.choice([1, 3, 6]), 1)}
    if draw < 0.5:
        return {**row, "total_amount": -row["total_amount"]}
    drifts = [0, 4, -7, 10, -10, 10.000001, 13]
    return {
        **row,
        **{
            c: row[c] + timedelta(seconds=rng.choice(drifts)) for c in (PICKUP, DROPOFF)
        },
    }


def _generate_trips(rng: random.Random, n_trips: int) -> list[dict]:
    rows = [_generate_trip(rng)]
    while len(rows) < n_trips:
        rows.append(
            _generate_duplicate_or_reversal(rng, rows[-1])
            if rng.random() < 0.35
            else _generate_trip(rng)
        )
    rng.shuffle(rows)
    return rows


def _generate_reissues(rng: random.Random) -> list[dict]:
    issues = [(1, 1, 4), (1, 1, 2), (3, None, -1), (3, None, 0), (6, 77, 1), (9, 2, 1)]
    return [
        {
            **row,
            "file_month": date(2022, month, 1),
            "vendorid": vendor,
            "issue_no": issue_no,
        }
        for month, vendor, issue_no in issues
        for row in _generate_trips(rng, 20)
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    delays = [-1, 0, 60, 7200, 7200.000001, 86_400, 86_460, 86_460.000001, 400_000]
    messages = [
        {
            **row,
            "message_id": message_id,
            "ride_id": rng.choice([7, rng.randint(0, 300), rng.randint(0, 300)]),
            "sent_at": (row[DROPOFF] or _BOUNDARY_TIMES[0])
            + timedelta(seconds=rng.choice(delays)),
            "withdrawn": rng.random() < 0.15,
        }
        for message_id, row in enumerate(_generate_trips(rng, 900), start=-100)
    ]
    return rng.sample(
        all_messages := messages + rng.choices(messages, k=200), len(all_messages)
    )


def _generate_trip_lines(rng: random.Random) -> list[dict]:
    valid_line = "1,2022-03-13 02:30:00,2022-03-13 02:45:00,1.0,2.5,1,N,1,2,1,10,0,0.5,2,0,0.3,12.8,,0"
    # Synthetic field values, most of them intentionally malformed.
    fields = [
        *(
            "",
            " 1",
            "+1",
            "-0",
            "1.",
            ".5",
            "1e3",
            "nAn",
            "-nan",
            "inf",
            "1.5",
            '"1"',
            "١",
        ),
        *(
            "9" * 18,
            "9" * 19,
            "0." + "3" * 40,
            "1\n",
            "2022-02-30 10:00:00",
            "2024-02-29 23:59:59",
        ),
        *(
            "2022-03-08 24:00:00",
            "2022-03-08T10:00:00",
            "2022-3-8 10:00:00",
            "0001-01-01 00:00:00",
        ),
    ]
    lines = [
        None,
        "",
        " ",
        "VendorID,rest",
        "vendorid",
        valid_line,
        valid_line,
        valid_line + ",",
        "," * 18,
    ]
    lines += [valid_line[:40], valid_line * 400]
    for position in (0, 1, 2, 4, 6, 18):
        parts = valid_line.split(",")
        lines += [
            ",".join([*parts[:position], text, *parts[position + 1 :]])
            for text in fields
        ]
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(["a.csv", "b c.csv"]),
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]
