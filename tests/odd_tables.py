"""Generate small input tables in which nearly every row covers an edge case.

All data is synthetic, including the deliberately corrupted CSV lines and request bodies.
One hot key accounts for about a third of the rows, and timestamps and row ids often tie.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staycast.schema import (
    BOOKING_SCHEMA,
    INT,
    KEY,
    NIGHTS,
    PRICE,
    REQUEST_NAMES,
    STATUS,
)
from staycast.settings import Settings
from staycast.sources.dataset import TABLE_SCHEMAS

HEADER = ",".join(REQUEST_NAMES.get(name, name) for name in BOOKING_SCHEMA.names)

_KEYS = [f"K{number}" for number in range(40)] + ["", " K1", "k1", "K1 "]
_CATEGORIES = [
    "A",
    "a",
    " A",
    "",
    None,
    "é",
    "e\u0301",
    "Ｌ",
    "🌲",
    'x,"y"',
    "b\\",
    "NULL",
]
_CATEGORIES.append("long " * 400)
_STATUSES = ["Canceled", "Not_Canceled"] * 4 + ["canceled", "Canceled ", "", None]
_COUNTS = [0, 1, 2, 3] * 5 + [None, -1, 31, 2**31 - 1]
_PRICES = [80.5, 106.68, 99.0, 0.0, -5.25, None, math.nan, math.inf]
_EDGE_CASE_NUMBERS = ["1.0", " 1", "+07", "2147483648", "1e3", "9" * 20]
_START_TIME = datetime(2026, 1, 13, tzinfo=UTC)


def write(folder: Path, empty: bool = False, seed: int = 7) -> str:
    """Write the tables as Parquet. If `empty` is set, only the model tables are populated."""
    rng = random.Random(seed)
    versions, trees = _generate_models(rng)
    tables = {"model_versions": versions, "model_trees": trees}
    if not empty:
        duplicates = [random_booking(rng) for _ in range(15)]
        tables |= {
            "export_lines": _generate_export_lines(rng),
            "new_bookings": _generate_bookings(rng, duplicates, 60)
            + [duplicates[0] | {"lead_time": 999}] * 30,
            "train_set": _generate_loaded_bookings(rng, duplicates, 300),
            "test_set": _generate_loaded_bookings(rng, duplicates, 100),
            "booking_features": [
                {KEY: key, **_features(rng)} for key in ["HOT", *_KEYS[10:]]
            ],
            "feature_changes": _generate_changes(rng),
            "scoring_requests": _requests(rng, _random_scoring_record),
            "lookup_requests": _requests(rng, _random_lookup_record),
        }
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(
            rng.sample(rows, len(rows)), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def random_booking(rng: random.Random) -> dict:
    row = {
        f.name: rng.choice(_COUNTS if f.dataType == INT else _CATEGORIES)
        for f in BOOKING_SCHEMA
    }
    return row | {
        KEY: _random_key(rng),
        PRICE: rng.choice(_PRICES),
        STATUS: rng.choice(_STATUSES),
    }


def format_csv_line(values, quote_all: bool = False) -> str:
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or {'"', ","} & set(field)
            else field
        )
        for field in fields
    )


def _random_key(rng: random.Random) -> str | None:
    return "HOT" if rng.random() < 0.35 else rng.choice([*_KEYS, None, None])


def _random_timestamp(rng: random.Random) -> datetime:
    return _START_TIME + timedelta(
        hours=8 * rng.randrange(12), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_bookings(
    rng: random.Random, duplicates: list[dict], count: int
) -> list[dict]:
    return [
        rng.choice(duplicates) if rng.random() < 0.3 else random_booking(rng)
        for _ in range(count)
    ]


def _generate_loaded_bookings(
    rng: random.Random, duplicates: list[dict], count: int
) -> list[dict]:
    return [
        {
            **row,
            "row_id": row_id,
            "load_id": row_id // 40,
            "update_timestamp_utc": _random_timestamp(rng),
        }
        for row, row_id in zip(
            _generate_bookings(rng, duplicates, count), rng.sample(range(400), count)
        )
    ]


def _features(rng: random.Random) -> dict:
    price = rng.choice([106.68, 99.0, None, math.nan])
    return {"no_of_previous_cancellations": rng.choice([0, 1, None]), PRICE: price}


def _generate_changes(rng: random.Random) -> list[dict]:
    change_types = [
        "insert",
        "update_preimage",
        "update_postimage",
        "update_postimage",
        "delete",
        "other",
    ]
    changes = [
        {
            "change_id": change_id,
            KEY: _random_key(rng) or "",
            "change_type": rng.choice(change_types),
            "committed_at": _random_timestamp(rng),
            "delivered_at": _random_timestamp(rng),
            **_features(rng),
        }
        for change_id in range(500)
    ]
    return changes + rng.choices(changes, k=80)


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        values = list(random_booking(rng).values())
        if rng.random() < 0.25:
            values[rng.randrange(19)] = rng.choice(_EDGE_CASE_NUMBERS)
        text = format_csv_line(values, quote_all=rng.random() < 0.2)
        return rng.choice(
            [text] * 20 + ["", " ", HEADER, text + ",", text[:9], text + '"', ' "a"']
        )

    files = {
        "large.csv": [
            HEADER,
            *[make_line() for _ in range(120)],
            *[format_csv_line([1] * 19)] * 40,
        ],
        "a b+é/%41=.csv": [HEADER, *[make_line() for _ in range(12)]],
        "": [HEADER.upper(), HEADER, make_line(), make_line()],
        "only_header.csv": [HEADER],
        "no_first_line.csv": [None, make_line(), make_line(), HEADER],
        "empty_header.csv": ["", make_line(), make_line()],
        "row_as_header.csv": [
            format_csv_line([2] * 19),
            make_line(),
            format_csv_line([2] * 19),
        ],
        "other_header.csv": ['a,"b ""c""",', "1,2.5,", '"2147483648",3,', "1,2"],
        "open_quote.csv": ['"a,b', make_line()],
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line": text,
            "delivered_at": delivered_at,
        }
        for (name, lines), delivered_at in zip(
            files.items(), [_random_timestamp(rng) for _ in files]
        )
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def _random_scoring_record(rng: random.Random) -> dict:
    row = random_booking(rng) | {PRICE: rng.choice([80.5, 106.68, 99, 1e22, None])}
    record = {
        REQUEST_NAMES.get(name, name): value
        for name, value in row.items()
        if name != STATUS
    }
    for name in rng.sample(list(record), rng.choice([0, 0, 0, 1, 3])):
        record[name] = rng.choice(["7", 1.0, True, 4, 2**31, [1], {"a": 1}])
    for name in rng.sample(list(record), rng.choice([0, 0, 0, 0, 2])):
        record[name.upper()] = record.pop(name)
    return record


def _random_lookup_record(rng: random.Random) -> dict:
    return rng.choice(
        [{"Booking_ID": _random_key(rng)}] * 9 + [{}, {"Booking_ID": 1}, {KEY: "K1"}]
    )


def _requests(rng: random.Random, record_factory) -> list[dict]:
    def make_body() -> str | None:
        records = [record_factory(rng) for _ in range(rng.choice([0, 1, 1, 1, 2, 5]))]
        envelope = {"trace": [1], "dataframe_records": records}
        text = json.dumps(envelope, ensure_ascii=rng.random() < 0.5)
        malformed = [
            None,
            "",
            text[:-1],
            text + " x",
            f"[{text}]",
            text.replace('"', "'"),
        ]
        malformed += [
            json.dumps({"dataframe_records": r})
            for r in ([*records, None], [records], {})
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else text

    requests = [
        {
            "request_id": request_id,
            "sent_at": _random_timestamp(rng),
            "logged_at": _random_timestamp(rng),
            "elapsed_ms": rng.choice([None, 0, 5, 40, 2**31 - 1]),
            "body": make_body(),
        }
        for request_id in range(150)
    ]
    return requests + rng.choices(requests, k=20) + [requests[0]] * 80


def _generate_models(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate models with shuffled feature slots and optional dedicated missing-value branches."""
    settings = Settings.load()
    versions = []
    trees = []
    for key, depth in (
        ("basic/3", 3),
        ("basic/9", 7),
        ("basic/10", 0),
        ("features/1", 4),
    ):
        numeric_cols = settings.num_features + [NIGHTS] * key.startswith("features")
        slots = [
            (name, "scaled", None, rng.choice([0.0, 1.0, 90.0]), 2.0)
            for name in numeric_cols
        ]
        for name in settings.cat_features:
            slots += [
                (name, "one_hot", value, 0.0, 1.0)
                for value in rng.sample(_CATEGORIES, 6)
            ]
        rng.shuffle(slots)
        versions.append(
            {"model_key": key, "load_id": 5, "base_margin": -0.1, "slots": slots}
        )
        for tree_no in range(6):
            nodes = []
            _grow_random_tree(rng, nodes, len(slots), depth)
            trees.append({"model_key": key, "tree_no": tree_no, "nodes": nodes})
    return versions, trees


def _grow_random_tree(rng: random.Random, nodes: list, n_slots: int, depth: int) -> int:
    node_id = len(nodes)
    nodes.append((-1, 0.0, 0, 0, 0, rng.uniform(-1, 1)))
    if depth > 0:
        children = [_grow_random_tree(rng, nodes, n_slots, depth - 1) for _ in range(2)]
        missing_branch = rng.choice([*children, None]) or _grow_random_tree(
            rng, nodes, n_slots, 0
        )
        threshold = rng.choice([0.5, 0.5, 0.0, 1.0, 1.5])
        nodes[node_id] = (
            rng.randrange(n_slots),
            threshold,
            *children,
            missing_branch,
            0.0,
        )
    return node_id
