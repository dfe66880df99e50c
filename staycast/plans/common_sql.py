"""Shared DuckDB SQL fragments, implemented independently of the Spark code."""

from staycast.schema import BOOKING_SCHEMA, REQUEST_FIELDS, REQUEST_NAMES
from staycast.settings import Settings

CATEGORICAL = Settings.load().cat_features
NUMERIC = Settings.load().num_features
BOOKING_COLUMNS = ", ".join(BOOKING_SCHEMA.names)
SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE"}

LABEL = "CASE booking_status WHEN 'Canceled' THEN 1 WHEN 'Not_Canceled' THEN 0 END"
NIGHTS = "TRY_CAST(no_of_week_nights::BIGINT + no_of_weekend_nights AS INTEGER)"

LOADED_BOOKINGS = """(
    SELECT 'train' AS split, * FROM train_set UNION ALL SELECT 'test', * FROM test_set)"""

CURRENT_BOOKINGS = f"""(
    SELECT * FROM {LOADED_BOOKINGS} WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY row_id DESC, split) = 1)"""

EFFECTIVE_CHANGES = """(
    SELECT DISTINCT * EXCLUDE (delivered_at) FROM feature_changes
    WHERE change_type IN ('insert', 'update_postimage', 'delete'))"""

ALL_REQUEST_LOGS = """(
    SELECT 'scoring' AS endpoint, * FROM scoring_requests
    UNION ALL SELECT 'lookup', * FROM lookup_requests)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

RATE_METRICS = """
    avg((label = prediction)::INTEGER) AS accuracy,
    coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision"
"""


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def utc_day(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"


def union_all(queries) -> str:
    return "(" + "\nUNION ALL ".join(queries) + ")"


def features_after_changes(changes: str) -> str:
    """Build a query that applies the given effective changes to the feature table."""
    return f"""
        SELECT * FROM booking_features ANTI JOIN {changes} USING (booking_id)
        UNION ALL
        SELECT booking_id, no_of_previous_cancellations, avg_price_per_room FROM {changes}
        QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
            PARTITION BY booking_id ORDER BY committed_at DESC, change_id DESC)"""


def scoring(relation: str, *model_keys: str) -> str:
    """Build a WITH clause that scores rows by recursive tree traversal, using all models by default.

    The CTEs include `examples` (numbered input rows), `yields` (leaf values per example and tree)
    and `scored` (predictions).
    """
    model_filter = " OR ".join(f"model_key = '{key}'" for key in model_keys) or "true"
    categorical_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in CATEGORICAL)
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN {finite_or_null(name)}" for name in NUMERIC
    )
    return f"""
    WITH RECURSIVE
    examples AS MATERIALIZED (SELECT row_number() OVER () AS example, * FROM {relation}),
    models AS (SELECT model_key, base_margin, slots FROM model_versions WHERE {model_filter}),
    model_slots AS (
        SELECT model_key, generate_subscripts(slots, 1) - 1 AS slot, unnest(slots) AS s
        FROM models),
    tree_nodes AS MATERIALIZED (
        SELECT model_key, tree_no, generate_subscripts(nodes, 1) - 1 AS node,
               unnest(nodes, recursive := true)
        FROM model_trees WHERE {model_filter}),
    slot_values AS MATERIALIZED (
        SELECT example, model_key, slot,
               CASE s.kind
                   WHEN 'one_hot' THEN
                       (CASE s.feature {categorical_cases} END IS NOT DISTINCT FROM s.category)::DOUBLE
                   ELSE (CASE s.feature {numeric_cases} ELSE {NIGHTS} END - s.mean) / s.scale
               END AS x
        FROM examples, model_slots),
    walk(example, model_key, tree_no, node) AS (
        SELECT example, model_key, tree_no, 0 FROM examples, tree_nodes WHERE node = 0
        UNION ALL
        SELECT example, model_key, tree_no,
               CASE WHEN x IS NULL THEN if_missing WHEN x < threshold THEN if_less ELSE if_not END
        FROM walk JOIN tree_nodes USING (model_key, tree_no, node)
             LEFT JOIN slot_values USING (example, model_key, slot)
        WHERE slot <> -1),
    yields AS (
        SELECT example, model_key, tree_no, leaf
        FROM walk JOIN tree_nodes USING (model_key, tree_no, node) WHERE slot = -1),
    scored AS (
        SELECT examples.*, model_key, 1 / (1 + exp(-base_margin - total)) AS probability,
               (base_margin + total > 0)::INTEGER AS prediction
        FROM (SELECT example, model_key, sum(leaf) AS total FROM yields GROUP BY ALL)
             JOIN examples USING (example) JOIN models USING (model_key))"""


def parse_requests(request_log: str) -> str:
    """Build a subquery of distinct requests with `records`, a JSON object list (null if malformed).

    DuckDB's parser accepts trailing commas, NaN and infinity, so these are rejected up front.
    It also keeps the first of any duplicate JSON keys, so such bodies are tested without SQL.
    """
    return rf"""(
        SELECT *, CASE WHEN len(list_filter(items, lambda r: json_type(r) <> 'OBJECT')) = 0
                       THEN items END AS records
        FROM (SELECT *, CASE WHEN json_type(document, '$.dataframe_records') = 'ARRAY'
                             THEN json_extract(document, '$.dataframe_records[*]') END AS items
              FROM (SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                                  regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'),
                                  '(?i),\s*[\]}}]|nan|inf') THEN body END AS document
                    FROM (SELECT DISTINCT * FROM {request_log}))))"""


def unnest_records(request_log: str) -> str:
    return f"""(
        SELECT * EXCLUDE (body, document, items, records),
               (generate_subscripts(records, 1) - 1)::INTEGER AS record_no,
               unnest(records) AS record
        FROM {parse_requests(request_log)})"""


def json_field_type(column: str) -> str:
    return f"json_type(record, '$.{REQUEST_NAMES.get(column, column)}')"


def json_field_value(column: str) -> str:
    dtype = REQUEST_FIELDS[column].dataType.simpleString()
    json_types = {
        "string": "'VARCHAR'",
        "int": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    raw_value = f"json_extract_string(record, '$.{REQUEST_NAMES.get(column, column)}')"
    return (
        f"CASE WHEN {json_field_type(column)} IN ({json_types[dtype]}) "
        f"THEN TRY_CAST({raw_value} AS {SQL_TYPES[dtype]}) END"
    )


def is_mistyped(column: str) -> str:
    return f"coalesce({json_field_type(column)} <> 'NULL' AND {json_field_value(column)} IS NULL, false)"


def conforms(columns: list[str]) -> str:
    return "\nAND ".join(
        f"{json_field_type(c)} IS NOT NULL AND NOT {is_mistyped(c)}" for c in columns
    )


def with_stored_features(relation: str) -> str:
    """Build a subquery that replaces input features with feature table values and adds `found`."""
    return f"""(
        SELECT b.* EXCLUDE (no_of_previous_cancellations, avg_price_per_room),
               f.* EXCLUDE (booking_id), f.booking_id IS NOT NULL AS found
        FROM {relation} b LEFT JOIN booking_features f ON f.booking_id = b.booking_id)"""


REQUESTED_KEY = json_field_value("booking_id")
TYPED_FIELDS = ",\n".join(
    f"{json_field_value(name)} AS {name}" for name in REQUEST_FIELDS.names
)
CONFORMS = conforms(REQUEST_FIELDS.names)

CONFORMING_RECORDS = f"""(
    SELECT request_id, record_no, sent_at, {TYPED_FIELDS}
    FROM {unnest_records("scoring_requests")} WHERE {CONFORMS})"""

LOOKUP_KEYS = f"""(
    SELECT request_id, record_no, sent_at, {REQUESTED_KEY} AS booking_id
    FROM {unnest_records("lookup_requests")})"""
