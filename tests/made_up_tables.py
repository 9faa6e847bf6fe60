"""Small test tables of edge-case rows. All values, including the corrupted text, are synthetic.

Values are sampled from short lists so that ties, duplicate keys and boundary cases are frequent.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.schemas import CHARGE_COLUMNS, GREEN, YELLOW, ZONES
from flagfall.sources.dataset import TABLE_SCHEMAS

NAN = float("nan")
LARGE_ID = 2**40 + 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_ZONES = [
    (1, "Orvane", "Tarrow Quay", "Core"),
    (2, "Orvane", "Tarrow Quay", "Core"),
    (3, "Halvast", "Tarrow Quay", None),
    (4, "Orvane", "tarrow quay ", "Outer"),
    (5, None, "Nameless", "Outer"),
    (6, "", "Nameless", "Outer"),
    (7, "Halvast", None, "Outer"),
    (8, "Ödmark", 'Key, "Old" \U0001f695', "Outer"),
    (9, "Ödmark", "Key, \uff21", "Outer"),
    (10, "Halvast", "Never Visited", "Outer"),
    (-4, "Halvast", "Below Zero", "Outer"),
    (LARGE_ID, "Ödmark", "Far Out", "Outer"),
]
_ZONE_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, -4, LARGE_ID, 999, None]

# Period boundaries, both DST transitions, and timestamps that are off by decades.
_PICKUPS = [
    "1969-12-31 23:50:07",
    "2025-03-09 02:30:00",
    "2025-08-31 23:59:59",
    "2025-09-01 00:00:00",
    "2025-09-01 06:00:00",
    "2025-09-01 12:00:01",
    "2025-10-31 23:45:00",
    "2025-11-01 00:00:00",
    "2025-11-02 01:30:00",
    "2025-11-18 00:00:00",
    "2025-11-18 23:59:59",
    "2025-11-30 23:59:59",
    "2025-12-01 00:00:00",
    "2025-12-01 23:59:59",
    "2025-12-31 23:59:59",
    "2026-01-01 00:00:00",
    "2071-06-09 12:00:00",
]
_DURATIONS = [-60, 0, 1, 59, 60, 600, 900, 3_600, 10_800, 10_801, 86_400, 86_401]
_ARRIVAL_DELAYS = [
    -86_400,
    -901,
    -900,
    0,
    605,
    605,
    7_200,
    8_999,
    9_000,
    10_799,
    10_800,
    86_400,
]
_DISTANCES = [
    -1.0,
    -0.0,
    0.0,
    0.29,
    1.0,
    1.01,
    2.0,
    3.0,
    3.0,
    10.0,
    99.99,
    100.0,
    3e5,
    NAN,
    None,
]
_AMOUNTS = [0.0, -0.0, 0.1, 0.2, 0.29, 1.15, 5.75, -5.75, 8.2, 500.0, 1e7, NAN, None]
_MONTHS = ["2025-10", "2025-11", "2025-11", "2025-12"]

_VALID_CSV_VALUES = {
    "bigint": [
        "1",
        "2",
        "+3",
        "-4",
        "1.0",
        "007",
        '"5"',
        str(2**63 - 1),
        "",
        "NA",
        '"1.#IND"',
    ],
    "double": [
        "3",
        ".50",
        "5.",
        "-1.2e1",
        "1E+2",
        '"0.29"',
        "-0",
        "",
        "NaN",
        "-nan",
        '"null"',
    ],
    "timestamp_ntz": [
        "2021-03-14 02:30:00",
        "2020-02-29 23:59:59",
        '"2021-01-01 00:00:00"',
        "N/A",
    ],
    "string": [
        "N",
        " n",
        "Na",
        "none",
        '"a, b"',
        '"say ""hi"""',
        "c:\\",
        "\u2028é",
        '""',
        "None",
    ],
}
_INVALID_CSV_VALUES = [
    "1.5.",
    " 3",
    "1d",
    "Infinity",
    "0x10",
    'a"b',
    '"open',
    '"shut"x',
    "1,2,3",
]

_REQUESTS = [
    {},
    {"load_month": 3},
    {"load_year": 2021, "load_month": 13},
    {"url": "landing/trips.PARQUET", "is_zones": True, "target_table": "../a table"},
    {"url": "landing/headless.csv", "is_zones": True, "target_table": "zones"},
    {"url": "landing/taxi_zone_lookup.csv", "target_table": "zones"},
    {"url": "landing/blank_zones.csv", "is_zones": True, "target_table": ""},
    {"url": "landing", "target_table": "zones"},
]


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for all tables. A third of each service's trips are duplicates of one trip."""
    rng = random.Random(7)
    green_trips = _make_trips(rng, "lpep", 500)
    files, lines = _make_deliveries(rng)
    zone_columns = ["locationid", "borough", "zone", "service_zone"]
    return {
        "yellow_trips": _make_trips(rng, "tpep", 900),
        "green_trips": green_trips,
        "green_resends": _make_resends(rng, green_trips),
        "yellow_feed": _make_feed(rng),
        "taxi_zones": [dict(zip(zone_columns, zone, strict=True)) for zone in _ZONES],
        "source_files": files,
        "csv_lines": lines,
        "load_requests": [
            {"request_id": -n, "is_zones": False, **options}
            for n, options in enumerate(_REQUESTS)
        ],
    }


def _make_trip(rng: random.Random, prefix: str) -> dict:
    pickup = datetime.fromisoformat(rng.choice(_PICKUPS))
    dropoff = pickup + timedelta(seconds=rng.choice(_DURATIONS))
    return {
        "file_id": 100,
        "file_month": rng.choice(_MONTHS),
        "vendorid": rng.choice([1, 1, 2, None]),
        f"{prefix}_pickup_datetime": pickup if rng.random() > 0.05 else None,
        f"{prefix}_dropoff_datetime": dropoff if rng.random() > 0.05 else None,
        "passenger_count": rng.choice([0, 1, 2**33, None]),
        "ratecodeid": rng.choice([1, 2, 99, None]),
        "store_and_fwd_flag": rng.choice(["N", "n", "N ", "", None]),
        "pulocationid": rng.choice(_ZONE_IDS),
        "dolocationid": rng.choice(_ZONE_IDS),
        "payment_type": rng.choice([1, 1, 2, None]),
        "trip_type": rng.choice([1, None]),
        "trip_distance": rng.choice(_DISTANCES),
        **{name: rng.choice(_AMOUNTS) for name in (*CHARGE_COLUMNS, "total_amount")},
    }


def _make_trips(rng: random.Random, prefix: str, count: int) -> list[dict]:
    trips = [_make_trip(rng, prefix) for _ in range(count)]
    trips += [{**trip, "file_month": rng.choice(_MONTHS)} for trip in trips[:60]]
    trips += [
        {**trip, "total_amount": -(trip["total_amount"] or 0)} for trip in trips[40:120]
    ]
    trips += [{"file_id": 100, "file_month": month} for month in _MONTHS]
    trips += [{"file_id": 100, "file_month": "2025-12", "extra": NAN}]
    trips += [trips[0]] * (len(trips) // 2)
    rng.shuffle(trips)
    return trips


def _make_resends(rng: random.Random, green_trips: list[dict]) -> list[dict]:
    originals = [*green_trips[:60], {}, *(_make_trip(rng, "lpep") for _ in range(20))]
    resends = [
        {
            **rng.choice(originals),
            "resend_id": resend_id,
            "issued_at": datetime(2026, 1, rng.randint(1, 3)),
            "total_amount": rng.choice(_AMOUNTS),
        }
        for resend_id in range(250)
    ]
    return resends + resends[:30]


def _make_feed(rng: random.Random) -> list[dict]:
    """Generate messages around a DST transition. Pickups outside that range model clock skew."""
    start = datetime(2025, 10, 31, 23)
    end = datetime(2025, 11, 2, 2)
    messages = []
    for message_id, trip in enumerate(_make_trips(rng, "tpep", 400)):
        sent_at = min(max(trip.get("tpep_pickup_datetime") or start, start), end)
        received_at = sent_at + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS))
        messages.append({**trip, "message_id": message_id, "received_at": received_at})
    return messages


def _make_deliveries(rng: random.Random) -> tuple[list[dict], list[dict]]:
    green_schema = {**GREEN.types, "ehail_fee": "double", "dispatch_note": "string"}
    drifted_schema = {"airport_fee": "double", "odd.na`me": "bigint"}
    drifted_schema.update(reversed(YELLOW.types.items()))
    del drifted_schema["extra"]
    # Path, month, schema, line count, and fraction of corrupted fields.
    file_specs = [
        ("landing/yellow_tripdata_2021-01.csv.gz", "2021-01", YELLOW.types, 80, 0),
        ("landing/yellow_tripdata_2021-02.csv.gz", "2021-02", drifted_schema, 60, 0),
        ("landing/yellow_tripdata_2021-03.csv.gz", "2021-03", YELLOW.types, 90, 0.04),
        ("landing/yellow_tripdata_2021-05.csv.gz", "2021-05", drifted_schema, 0, 0),
        ("landing/Green_Tripdata_2021-02.csv", "2021-02", green_schema, 60, 0),
        ("resent/green_2021-02.csv", "2021-02", green_schema, 0, 0),
        ("resent/yellow_2021-01.csv", "2021-01", drifted_schema, 40, 0.02),
        ("resent/undated.csv", None, YELLOW.types, 3, 0),
        ("evergreen/yellow_2020-12.csv", "2020-12", YELLOW.types, 20, 0.02),
        ("landing/headless.csv", "2021-03", {}, 4, 0),
        ("landing/blank_zones.csv", None, {}, 0, 0),
        ("landing/taxi_zone_lookup.csv", None, ZONES.types, 30, 0),
        ("landing/trips.PARQUET", "2025-11", {}, 2, 0),
    ]
    files, lines = [], []
    for file_id, (path, month, schema, line_count, corruption_rate) in enumerate(
        file_specs
    ):
        files.append(
            {
                "file_id": file_id,
                "path": path,
                "file_month": month,
                "is_zones": "zone" in path,
                "header_line": ",".join(
                    rng.choice([name, f'"{name}"']) for name in schema
                )
                or None,
                "arrived_at": datetime(2021, 6, 1 + file_id // 6),
            }
        )
        for _ in range(line_count):
            line = _make_csv_line(
                rng, list(schema.values()) or ["string"], corruption_rate
            )
            lines.append(
                {"line_id": 3 * len(lines) - 50, "file_id": file_id, "line": line}
            )
    lines.append(
        {"line_id": 10**12, "file_id": 77, "line": "a line of an unlisted file"}
    )
    rng.shuffle(lines)
    return files, lines


def _make_csv_line(
    rng: random.Random, column_types: list[str], corruption_rate: float
) -> str:
    fields = [
        rng.choice(
            _INVALID_CSV_VALUES
            if rng.random() < corruption_rate
            else _VALID_CSV_VALUES[data_type]
        )
        for data_type in column_types
    ]
    return ",".join(fields[: rng.choice([0, 1, 3, *[len(fields)] * 12])])
