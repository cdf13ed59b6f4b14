"""Factories for raw rows and test data directories. All rows, IDs and reports are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.facts import BOOKINGS, SEARCHES

START = datetime(2026, 2, 25)
MINUTE, HOUR, DAY = 60, 3600, 86400

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")


def _fields(names: str, data_type: pa.DataType) -> list[tuple[str, pa.DataType]]:
    return [(name, data_type) for name in names.split()]


_BOOKING_SCHEMA = pa.schema(
    _fields("id request_id", _TEXT)
    + [
        ("provider_id", _LONG),
        *_fields("origin destination departure_date return_date", _TEXT),
    ]
    + [("is_one_way", _LONG), ("currency", _TEXT), ("total", pa.float64())]
    + _fields("created_at updated_at status_code", _LONG)
)
_SEARCH_SCHEMA = pa.schema(
    _fields(
        "environment origin destination departure_date return_date direction_type locale market",
        _TEXT,
    )
    + _fields("selected_currency request_id session_id user_id", _TEXT)
    + [
        ("created_at", _LONG),
        ("passenger_types", pa.struct(_fields("adult child infant", _LONG))),
    ]
    + [
        (
            "price_detay",
            pa.struct(
                [
                    ("cheapest_price", pa.float64()),
                    ("flight_count", _LONG),
                    ("currency", _TEXT),
                ]
            ),
        )
    ]
)
_PROVIDER_SCHEMA = pa.schema(
    [("id", _LONG), *_fields("name slug", _TEXT), ("is_active", _LONG)]
)
_AIRPORT_SCHEMA = pa.schema(_fields("airport_code city country_code timezone", _TEXT))
SCHEMAS = {
    "flight_bookings": _BOOKING_SCHEMA,
    "flight_bookings_next": _BOOKING_SCHEMA,
    "flight_searches": _SEARCH_SCHEMA,
    "flight_searches_next": _SEARCH_SCHEMA,
    "providers": _PROVIDER_SCHEMA,
    "providers_next": _PROVIDER_SCHEMA,
    "airports": _AIRPORT_SCHEMA,
    "airports_next": _AIRPORT_SCHEMA,
    "run_reports": pa.schema(
        [
            ("run_key", _TEXT),
            ("strict", pa.bool_()),
            *_fields("artifact body", _TEXT),
            ("written_at", _INSTANT),
        ]
    ),
    "source_listing": pa.schema(
        [
            *_fields("run_key file_name", _TEXT),
            ("size_bytes", _LONG),
            ("modified_at", _INSTANT),
        ]
    ),
}

PROVIDERS = [{"id": 1, "name": "Kite Air", "slug": "kite-air", "is_active": 1}]
AIRPORTS = [
    {
        "airport_code": "AAA",
        "city": "Alder",
        "country_code": "XA",
        "timezone": "Europe/Berlin",
    },
    {
        "airport_code": " bbb",
        "city": "Birch",
        "country_code": "xb ",
        "timezone": "America/Denver",
    },
]


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def nanos(seconds: float) -> int:
    """Return the timestamp ``seconds`` after ``START`` in epoch nanoseconds."""
    return (at(seconds) - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000


def booking(id: str | None = "B1", seconds: float = 0, **overrides) -> dict:
    """Build a valid one-way booking row with optional column overrides."""
    return {
        "id": id,
        "request_id": "R1",
        "provider_id": 1,
        "origin": "AAA",
        "destination": "BBB",
        "departure_date": "2026-05-05",
        "return_date": None,
        "is_one_way": 1,
        "currency": "EUR",
        "total": 120.0,
        "created_at": nanos(seconds),
        "updated_at": nanos(seconds),
        "status_code": 1,
    } | overrides


def search(
    request_id: str | None = "R1",
    seconds: float = 0,
    price=100.0,
    price_currency="EUR",
    **overrides,
) -> dict:
    """Build a valid one-way search row with optional column overrides."""
    return {
        "environment": "web",
        "origin": "AAA",
        "destination": "BBB",
        "departure_date": "2026-05-05",
        "return_date": None,
        "direction_type": "oneway",
        "locale": "en-XA",
        "market": "XA",
        "selected_currency": "EUR",
        "request_id": request_id,
        "session_id": "S1",
        "user_id": "U1",
        "created_at": nanos(seconds),
        "passenger_types": {"adult": 1, "child": 0, "infant": 0},
        "price_detay": {
            "cheapest_price": price,
            "flight_count": 3,
            "currency": price_currency,
        },
    } | overrides


def make_valid_reports() -> dict[str, dict]:
    """Build the six reports of a successful run."""
    results = {
        "profile": {},
        "extract-upload": {"run_id": "run-1"},
        "load-raw": {"table_count": 2},
        "transform": {"output_table_count": 4},
        "dq": {},
    }
    facts = ("booking", "search")
    tables = [
        {"table": f"site.staging.{fact}_{suffix}", "row_count": 5}
        for fact in facts
        for suffix in ("clean", "reject")
    ]
    return {
        "profile_summary": {},
        "extract_upload_manifest": {
            "run_id": "run-1",
            "landed_files": [{"dataset": fact, "row_count": 10} for fact in facts],
        },
        "load_raw_report": {
            "run_id": "run-1",
            "load_jobs": [{"dataset": fact, "loaded_rows": 10} for fact in facts],
        },
        "transform_report": {"output_tables": tables},
        "dq_report": {
            "overall_status": "pass",
            "checks": [
                {"name": name, "status": "pass", "metric_value": 3} for name in "ab"
            ],
        },
        "run_all_report": {
            "overall_status": "pass",
            "failed_step": None,
            "executed_order": list(results),
            "results": [
                {"step": step, "result": result} for step, result in results.items()
            ],
        },
    }


def make_log_rows(
    run_key: str, reports: dict, strict: bool = True, seconds: float = 0
) -> list[dict]:
    """Build run log rows. Dict reports are serialised to JSON; strings and ``None`` are stored unchanged."""
    return [
        {
            "run_key": run_key,
            "strict": strict,
            "artifact": artifact,
            "body": json.dumps(body) if isinstance(body, dict) else body,
            "written_at": at(seconds).replace(tzinfo=timezone.utc),
        }
        for artifact, body in reports.items()
    ]


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the source table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def typed_bookings(spark: SparkSession, *rows: dict) -> DataFrame:
    return BOOKINGS.typed(create_source_df(spark, "flight_bookings", list(rows)))


def typed_searches(spark: SparkSession, *rows: dict) -> DataFrame:
    return SEARCHES.typed(create_source_df(spark, "flight_searches", list(rows)))


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``data_dir``. Providers and airports have default rows; others default to empty."""
    tables = {"providers": PROVIDERS, "airports": AIRPORTS} | tables
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls in every column, duplicates, ties, hot keys, and timestamps at and near boundaries."""
    rng = random.Random(seed)

    def sample_value(common_values: list, edge_cases: list):
        return rng.choice(common_values if rng.random() < 0.9 else [None, *edge_cases])

    def random_timestamp() -> int | None:
        seconds = (
            rng.choice([0, 0, 1, 1, 2, 4, 7, 8, 28, 29, 32, 40, 55]) * DAY
            + rng.choice([0, 0, 10, 30, 60, 360]) * MINUTE
        )
        return sample_value(
            [nanos(seconds) + rng.choice([0, 0, 0, 999, 1000, -1000])], [0, -1500]
        )

    def random_trip() -> dict:
        return {
            "origin": sample_value(
                ["AAA", "AAA", " aaa\t", "CCC", "DDD"], ["", "\xa0", "BBB", "ZZZ"]
            ),
            "destination": sample_value(
                ["BBB", "BBB", "bbb\n", "CCC", "EEE"], ["", "AAA", "\xe9ze"]
            ),
            "departure_date": sample_value(
                ["2026-03-05", "2026-3-5", " 2026-05-20 "],
                ["", "2026-02-30", "2026-03", "0000-01-01"],
            ),
            "return_date": sample_value(
                [None, None, " ", "2026-06-01"], ["soon", "2026/06/01"]
            ),
        }

    def random_amount() -> float | None:
        return sample_value(
            [100.0, 100.0, 120.5, 80.0, 25.0, 400.0, 401.0, 9000.0],
            [0.0, -1.0, math.nan, math.inf, -math.inf],
        )

    def random_currency() -> str | None:
        return sample_value(["EUR", "EUR", " eur", "USD"], ["EURO", "", "EUR\n"])

    def random_request_id() -> str | None:
        return sample_value(
            ["hot", f"R{rng.randrange(900)}", f"R{rng.randrange(900)}"], [""]
        )

    def is_one_way(row: dict) -> bool:
        return not (row["return_date"] or "").strip()

    def random_search() -> dict:
        row = random_trip()
        return row | {
            "environment": sample_value(["web", "ios", "api"], ["WEB", ""]),
            "direction_type": sample_value(
                [" OneWay" if is_one_way(row) else "roundtrip"], ["multicity", ""]
            ),
            "locale": sample_value(["en-XA"], [""]),
            "market": sample_value(["XA", "xa", "XB"], [" "]),
            "selected_currency": random_currency(),
            "request_id": random_request_id(),
            "session_id": sample_value(
                ["hot", f"{rng.randrange(400)}", f"{rng.randrange(400)}"], [""]
            ),
            "user_id": sample_value(
                ["hot", f"U{rng.randrange(8)}", f"U{rng.randrange(200)}"], [""]
            ),
            "created_at": random_timestamp(),
            "passenger_types": sample_value(
                [
                    {
                        passenger_type: sample_value([0, 1, 1, 2], [-1, 99])
                        for passenger_type in ("adult", "child", "infant")
                    }
                ],
                [],
            ),
            "price_detay": sample_value(
                [
                    {
                        "cheapest_price": random_amount(),
                        "flight_count": sample_value([0, 3, 9], [-1]),
                        "currency": random_currency(),
                    }
                ],
                [],
            ),
        }

    def random_booking() -> dict:
        row = random_trip()
        return row | {
            "id": sample_value(
                ["hot", f"B{rng.randrange(500)}", f"B{rng.randrange(500)}"], [""]
            ),
            "request_id": random_request_id(),
            "provider_id": sample_value([1, 1, 3, 4], [99]),
            "is_one_way": sample_value([int(is_one_way(row))], [0, 1, 2]),
            "currency": random_currency(),
            "total": random_amount(),
            "created_at": random_timestamp(),
            "updated_at": random_timestamp(),
            "status_code": sample_value([1, 2, 3], [0]),
        }

    def generate_with_duplicates(row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def corrupt(value):
        if rng.random() < 0.04:
            return rng.choice(
                [
                    None,
                    "",
                    "2",
                    2,
                    2.0,
                    True,
                    "fail",
                    "pending",
                    "dq",
                    [],
                    {},
                    [1, None],
                    "[1]",
                ]
            )
        if isinstance(value, dict):
            return {
                key: corrupt(child)
                for key, child in value.items()
                if rng.random() > 0.03
            }
        if isinstance(value, list):
            return [corrupt(child) for child in value + value[: rng.random() < 0.1]]
        return (
            rng.choice(["fail", "pending"])
            if value == "pass" and rng.random() < 0.3
            else value
        )

    def random_run_log(run_index: int) -> list[dict]:
        rows, strict = [], rng.random() < 0.7
        for artifact, report in [*make_valid_reports().items(), ("other_report", {})]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 2])):
                text = json.dumps(corrupt(report), indent=rng.choice([None, 1]))
                body = sample_value(
                    [text],
                    ["", text[:-1], text + " x", text + "]", f"[{text}]", "{}", "null"],
                )
                seconds = run_index * 9 * HOUR + rng.choice([0, 0, 1.5, DAY])
                rows += make_log_rows(
                    "hot" if run_index % 3 == 0 else f"run-{run_index}",
                    {artifact: body},
                    strict,
                    seconds,
                )
        return rows

    # Keep the latest search for the hot request ID valid so that its many bookings match in the join.
    hot_search = search("hot", 60 * DAY, user_id="hot")
    source_files = [
        "airports.parquet",
        "provider.parquet",
        "booking_10k.parquet",
        "search_500k.parquet",
    ]
    extra_files = [
        ".keep",
        "notes.",
        "a.b.c",
        "README",
        "..",
        "..x",
        "a.b.",
        "Airports.parquet",
        "line\nbreak.txt",
    ]
    return {
        "flight_searches": [*generate_with_duplicates(random_search, 1500), hot_search],
        "flight_searches_next": generate_with_duplicates(random_search, 300),
        "flight_bookings": [
            *generate_with_duplicates(random_booking, 900),
            booking("twice", provider_id=2),
            booking(None, 60 * DAY),
        ],
        "flight_bookings_next": [
            *generate_with_duplicates(random_booking, 200),
            booking(None, 61 * DAY),
        ],
        "providers": [
            *PROVIDERS,
            *(
                {"id": id, "name": name, "is_active": is_active}
                for id, name, is_active in [(2, "a", 0), (2, "b", 1), (3, "c", 0)]
            ),
            {"id": 4},
            {"name": "no id"},
        ],
        "airports": [
            *AIRPORTS,
            {"airport_code": "CCC", "timezone": "Mars/Olympus"},
            {
                "airport_code": "DDD",
                "country_code": " ",
                "timezone": "Australia/Adelaide",
            },
            {"airport_code": "", "timezone": "CET"},
            {"city": "no code", "timezone": "UTC"},
        ],
        "providers_next": [
            *PROVIDERS,
            {"id": 2, "name": "a"},
            {"id": 3},
            {"id": 3},
            {"id": 99},
            {"name": "none"},
        ],
        "airports_next": [
            {**AIRPORTS[0], "airport_code": "aaa "},
            {"airport_code": "BBB", "city": "Beech"},
            {"airport_code": "EEE", "city": "Elm"},
            {"airport_code": " eee", "city": "Elder"},
            {"airport_code": " ", "timezone": "CET"},
            {"city": "still no code"},
        ],
        "run_reports": [
            row for run_index in range(150) for row in random_run_log(run_index)
        ],
        "source_listing": [
            {
                "run_key": f"run-{run_index}",
                "file_name": name,
                "size_bytes": run_index,
                "modified_at": at(0),
            }
            for run_index in range(8)
            for name in source_files + extra_files
            if rng.random() < 0.85
        ],
    }
