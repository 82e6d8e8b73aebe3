"""Helpers that build and read test datasets without Spark. All rows are synthetic."""

from __future__ import annotations

import json
import math
import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duelrank.sources.schemas import TABLES

SCHEMAS = {
    **TABLES,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}

_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

NOON = datetime(2024, 1, 31, 12)
DST_GAP_TIMESTAMP = datetime(
    2024, 3, 10, 2, 30, 0, 123456
)  # Nonexistent local time in New York.

USERS = [-(2**63), -7, 0, *range(8, 280, 8), 2**53 + 1, 2**63 - 1]
MOVIES = [-3, *range(100, 400, 10), 2**62 + 1]
GUEST, NEAR_GUEST = USERS[3:5]


def parametrize_datasets(*names: str) -> pytest.MarkDecorator:
    """Run a test once per named dataset, passing its directory through the ``data`` fixture."""
    return pytest.mark.parametrize("data", names, indirect=True)


def write(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each given table, with a later mtime than its existing files."""
    for name, rows in tables.items():
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema({column: _TYPES[dtype] for column, dtype in columns})
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        file_path = table_dir / f"{file_index:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), file_path)
        os.utime(file_path, (NOON.timestamp() + file_index,) * 2)
    return str(data_dir)


def read(data_dir: str, name: str) -> list[tuple]:
    """Read the rows of a table as tuples."""
    return read_parquet_rows(f"{data_dir}/{name}.parquet")


def read_parquet_rows(path: str, *columns: str) -> list[tuple]:
    """Read the Parquet files at ``path`` as tuples, optionally selecting only ``columns``."""
    table = pq.read_table(path, columns=list(columns) or None)
    return [tuple(row.values()) for row in table.to_pylist()]


def make_ratings(pairs: Iterable[tuple[int, int]]) -> list[tuple]:
    """Build one rating row with default values for each user-movie pair."""
    return [(user, movie, 5.0, "explicit", NOON) for user, movie in pairs]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with nulls, duplicates, ties, extreme values, hot keys and unmatched IDs."""
    rng = random.Random(7)
    ratings = _make_edge_case_ratings(rng)
    orders = [
        (key, rng.choice([None, *range(60)]), _random_timestamp(rng))
        for key in range(300)
    ]
    quantities = [None, math.nan, 1.0, 2.0, 3.0]
    return {
        "ratings": ratings,
        "new_ratings": _make_edge_case_new_ratings(rng, ratings),
        "rating_lines": [
            (n, f"dump {n % 3}", line) for n, line in enumerate(EDGE_CASE_LINES * 2)
        ],
        **_make_edge_case_model(rng),
        "train_triples": [
            *(
                (3 * n, rng.choice([-1, 0, 2, 40]), *_make_edge_case_triple(rng))
                for n in range(1500)
            ),
            (-1, 7, 5, MOVIES[0], MOVIES[1]),
        ],
        "test_triples": [(n, *_make_edge_case_triple(rng)) for n in range(200)],
        "draws": [
            *((n * 7 % 6001, rng.random(), rng.random()) for n in range(3000)),
            (-1, 0.0, 0.0),
            (-2, 1 - 2**-53, 1 - 2**-53),
        ],
        "saved_factors": _make_edge_case_documents(rng),
        "orders": orders,
        "lineitem": [
            (
                rng.randrange(320),
                rng.choice([None, 1, 1, 1, *range(14)]),
                rng.choice(quantities),
            )
            for _ in range(850)
        ],
    }


# Synthetic dump lines, most of them intentionally malformed.
EDGE_CASE_LINES = [
    "1,2,3.5,explicit,2024-02-29 23:59:59.999999",
    "007,0,-1,  Mixed Case é ,2024-03-10 02:30:00\r",
    "999999999999999999,1,,,",
    '1,2,3,"quoted",0001-01-01 00:00:00.1',
    "1,2,3,a,1582-10-10 00:00:00",
    "user_id,movie_id,rating,type,rating_timestamp",
    "1000000000000000000,1,,,",
    "1,2,3,a,2023-02-29 00:00:00",
    "1,2,3,a,2024-01-01 24:00:00",
    "1,2,3,a,2024-01-01 00:00:60",
    "1,2,3,a,2024-01-01T00:00:00",
    "1,2,3,a,2024-01-01 00:00:00.1234567",
    "1,2,3,a,2024-01-01",
    "1,2,3,a,\r\r",
    "1,2,3,a,\n",
    "1,2,3,a,,",
    "1,2,1e3,a,",
    "1,2,NaN,a,",
    "1,2,3.,a,",
    "1,2,.5,a,",
    " 1,2,3,a,",
    "-1,2,3,a,",
    "١,2,3,a,",
    ",2,3,a,",
    "1;2;3;a;",
    "1,2,3",
    "",
    None,
]

# Synthetic factor documents, intentionally malformed.
INVALID_JSON_BODIES = [
    None,
    "",
    "null",
    "[]",
    '{"0": {"8": 1.5',
    '{"0": {"8": 1.5}} trailing',
    '{"0": {"8": "1.5"}}',
    '{"0": {"8": true}}',
    '{"0": {"8": NaN}}',
    '{"0": {"8": 1e999}}',
    '{"0": {"8": [1]}}',
    '{"0": {"08": 1}}',
    '{"0": {"-7": 1}}',
    '{"0": null}',
    '{"0": {"8": 1}, "25": {"8": 1}}',
    "{'0': {'8': 1}}",
]


def _random_timestamp(rng: random.Random) -> datetime | None:
    later = NOON + timedelta(days=rng.randrange(90), microseconds=rng.randrange(3))
    return rng.choice(
        [None, NOON, NOON, DST_GAP_TIMESTAMP, datetime(1970, 1, 1), later, later]
    )


def _random_rating_event(
    rng: random.Random, user: int | None, movie: int | None
) -> tuple:
    rating = rng.choice([None, math.nan, math.inf, -math.inf, -1.0, 0.0, 5.0, 5.0, 9.5])
    return (
        user,
        movie,
        rating,
        rng.choice([None, "", "explicit", " Explicit "]),
        _random_timestamp(rng),
    )


def _make_edge_case_ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        *(
            (rng.choice([None, *USERS]), rng.choice([None, *MOVIES]))
            for _ in range(500)
        ),
        *((GUEST, movie) for movie in [*MOVIES, 900]),
        *((NEAR_GUEST, movie) for movie in MOVIES[3:]),
        *[(USERS[5], MOVIES[5])] * 300,
        *[
            (USERS[6], 900),
            (USERS[6], 901),
            (USERS[6], 901),
            (5, 902),
            (6, 903),
            (None, 903),
        ],
    ]
    rows = [_random_rating_event(rng, *pair) for pair in pairs]
    rows += rng.sample(rows, 40)
    return rng.sample(rows, len(rows))


def _make_edge_case_new_ratings(
    rng: random.Random, history: list[tuple]
) -> list[tuple]:
    active_users = [None, 1, 2, *USERS[5:30]]
    pairs = [
        *((rng.choice(active_users), rng.choice([None, *MOVIES])) for _ in range(150)),
        *((3, movie) for movie in MOVIES),
        *((NEAR_GUEST, movie) for movie in MOVIES[:3]),
        *[(4, None), (1, 902), (1, 50), (2, 50), (2, 51), (GUEST, MOVIES[0])],
    ]
    rows = [_random_rating_event(rng, *pair) for pair in pairs] + rng.sample(
        history, 30
    )
    return [(*row, NOON) for row in rng.sample(rows * 2, 2 * len(rows))]


def _make_edge_case_model(rng: random.Random) -> dict[str, list[tuple]]:
    def make_vectors(count: int) -> list[list[float]]:
        vectors = [[rng.uniform(-0.5, 1) for _ in range(25)] for _ in range(count)]
        edge_cases = [
            [0.0] * 25,
            [0.0] * 25,
            vectors[0],
            vectors[0],
            [1024 * x for x in vectors[1]],
        ]
        return vectors[: -len(edge_cases)] + edge_cases

    users = [*USERS[:10], *USERS[12:], 999]
    biases = rng.choices([-0.5, 0.0, 0.25, 1.0], k=len(MOVIES))
    return {
        "user_factors": list(zip(users, make_vectors(len(users)), strict=True)),
        "movie_factors": list(
            zip(MOVIES, make_vectors(len(MOVIES)), biases, strict=True)
        ),
    }


def _make_edge_case_triple(rng: random.Random) -> tuple[int, int, int]:
    if rng.random() < 1 / 3:
        return USERS[5], MOVIES[5], MOVIES[6]
    return (
        rng.choice(USERS[1:]),
        rng.choice([900, *MOVIES[1:]]),
        rng.choice([0, *MOVIES[1:]]),
    )


def _make_edge_case_documents(rng: random.Random) -> list[tuple]:
    def make_json_body(users: list[int], null_rate: float) -> str:
        def random_value() -> float | None:
            return None if rng.random() < null_rate else rng.uniform(-1, 1)

        factors = {
            f: {user: random_value() for user in users}
            for f in rng.sample(range(25), 25)
        }
        return json.dumps(factors, indent=rng.choice([None, 1]))

    zero_vector_body = json.dumps({factor: {"16": 0, "999": 1} for factor in range(25)})
    valid_bodies = [
        make_json_body(rng.sample([5, *USERS[2:-1]], 20), null_rate)
        for null_rate in (0, 0, 0.02, 0.5)
    ]
    bodies = [
        *valid_bodies,
        zero_vector_body,
        "{}",
        ' {"3": {}, "4": {"\\u0038": -2E-3}}\n',
        *INVALID_JSON_BODIES,
    ]
    rows = [(n, NOON + timedelta(days=n % 2), text) for n, text in enumerate(bodies)]
    return rows + rows[::3]
