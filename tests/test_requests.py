import json
import math

from staycast.operators import requests
from staycast.schema import (
    DOUBLE,
    INT,
    REQUEST_FIELDS,
    REQUEST_NAMES,
    STRING,
    struct_of,
)
from tests.comparison import assert_same_rows

FIELDS = struct_of(s=STRING, n=INT, x=DOUBLE)

# Synthetic JSON records mapped to their expected status and decoded values.
RECORDS = {
    '{"s": "a", "n": 1, "x": 2}': ("ok", "a", 1, 2.0),
    '{"s": null, "other": [1]}': ("ok", None, None, None),
    '{"S": "a", "N": "wrong"}': ("ok", None, None, None),
    '{"\\u0073": " \\ud83c\\udf32\\n", "n": -0}': ("ok", " 🌲\n", 0, None),
    '{"n": "first", "n": -2147483648}': ("ok", None, -(2**31), None),
    '{"x": 0.1234567890123456789}': ("ok", None, None, 0.12345678901234568),
    '{"x": 1e999}': ("ok", None, None, math.inf),
    '{"n": 1, "n": "last"}': ("mistyped", None, None, None),
    '{"n": 1.0, "s": "kept"}': ("mistyped", "kept", None, None),
    '{"n": 1e2}': ("mistyped", None, None, None),
    '{"n": 2147483648}': ("mistyped", None, None, None),
    '{"n": 99999999999999999999}': ("mistyped", None, None, None),
    '{"n": true}': ("mistyped", None, None, None),
    '{"s": 4}': ("mistyped", None, None, None),
    '{"s": {"a": 1, "a": 2}}': ("mistyped", None, None, None),
    '{"x": "NaN"}': ("mistyped", None, None, None),
}

# Synthetic request bodies that are intentionally malformed.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    '{"dataframe_records": [{}]',
    '{"dataframe_records": [{}]} x',
    '{"dataframe_records": [{}]}, 0] x',
    '{"dataframe_records": [{}]}{}',
    '{"dataframe_records": [{},]}',
    "{'dataframe_records': [{}]}",
    '{"dataframe_records": [{"x": NaN}]}',
    '{"dataframe_records": [{"n": 01}]}',
    '{"dataframe_records": [{"s": "raw\ttab"}]}',
    '{"dataframe_records": [{}, null]}',
    '{"dataframe_records": [{}, "{}"]}',
    '{"dataframe_records": [[{}]]}',
    '{"dataframe_records": [[]]}',
    '{"dataframe_records": "[]"}',
    '{"dataframe_records": {}}',
    '{"dataframe_records": [{}], "dataframe_records": 3}',
    '{"Dataframe_records": [{}]}',
    '[{"dataframe_records": [{}]}]',
]


def _decode_requests(spark, bodies):
    log_df = spark.createDataFrame(
        [(body, body) for body in bodies], "sent string, body string"
    )
    return requests.decode(log_df, FIELDS)


def test_values_are_never_coerced(spark):
    body = f' {{"dataframe_records": 3, "dataframe_records": [{", ".join(RECORDS)}]}}\n'
    expected = [(record_no, *row) for record_no, row in enumerate(RECORDS.values())]
    assert_same_rows(_decode_requests(spark, [body]).drop("sent"), expected)


def test_empty_and_malformed_bodies_yield_one_row_each(spark):
    empty_body = '{"dataframe_records": []}'
    assert_same_rows(
        _decode_requests(spark, [empty_body, *MALFORMED_BODIES]).select(
            "sent", "record_no", "status"
        ),
        [
            (empty_body, -1, "empty"),
            *[(body, -1, "unreadable") for body in MALFORMED_BODIES],
        ],
    )


def _build_request(row: dict) -> dict:
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    record = {
        REQUEST_NAMES.get(name, name): nullify_non_finite(row[name])
        for name in REQUEST_FIELDS.names
    }
    return {"dataframe_records": [record]}
