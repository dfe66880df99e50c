"""DuckDB reference queries for `serving`."""

from staycast.plans.common_sql import (
    CONFORMS,
    LOOKUP_KEYS,
    TYPED_FIELDS,
    is_mistyped,
    json_field_type,
    parse_requests,
    unnest_records,
)
from staycast.plans.scoring_sql import BATCH_SCORE
from staycast.schema import REQUEST_FIELDS, REQUEST_NAMES

_JSON_FIELD_NAMES = {
    name: REQUEST_NAMES.get(name, name) for name in REQUEST_FIELDS.names
}
_MISSING_FIELDS = ", ".join(
    f"if({json_field_type(c)} IS NULL, '{json_name}', NULL)"
    for c, json_name in _JSON_FIELD_NAMES.items()
)
_MISTYPED_FIELDS = ", ".join(
    f"if({is_mistyped(c)}, '{json_name}', NULL)"
    for c, json_name in _JSON_FIELD_NAMES.items()
)
_EXTRA_FIELDS = f"list_filter(json_keys(record), lambda m: m NOT IN {tuple(_JSON_FIELD_NAMES.values())})"


def _concat_sorted_names(names: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({names})), ','), '')"


def _lookup_responses(table: str) -> str:
    return f"""
    SELECT request_id, record_no, k.booking_id, t.booking_id IS NOT NULL AS found,
           t.* EXCLUDE (booking_id)
    FROM {LOOKUP_KEYS} k LEFT JOIN {table} t ON t.booking_id = k.booking_id"""


DECODE_REQUESTS = f"""
    SELECT request_id, record_no,
           if({" OR ".join(map(is_mistyped, _JSON_FIELD_NAMES))}, 'mistyped', 'ok') AS status, {TYPED_FIELDS}
    FROM {unnest_records("scoring_requests")}
    UNION ALL BY NAME
    SELECT request_id, -1 AS record_no, if(records IS NULL, 'unreadable', 'empty') AS status
    FROM {parse_requests("scoring_requests")} WHERE coalesce(len(records), 0) = 0"""

CONFORM_TO_SIGNATURE = f"""
    SELECT request_id, record_no, {CONFORMS} AS conforms,
           {_concat_sorted_names(f"[{_MISSING_FIELDS}]")} AS absent_fields,
           {_concat_sorted_names(f"[{_MISTYPED_FIELDS}]")} AS mistyped_fields,
           {_concat_sorted_names(_EXTRA_FIELDS)} AS extra_fields
    FROM {unnest_records("scoring_requests")}"""

LOOKUP_BY_KEYS = _lookup_responses("booking_features")

PUBLISH_AND_SERVE_PREDICTIONS = _lookup_responses(f"({BATCH_SCORE})")
