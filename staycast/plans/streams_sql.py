"""DuckDB reference queries that compute the final tables of `streams` in a single batch."""

from staycast.plans.common_sql import (
    ALL_REQUEST_LOGS,
    CONFORMS,
    CONFUSION_COUNTS,
    CURRENT_BOOKINGS,
    EFFECTIVE_CHANGES,
    LABEL,
    NIGHTS,
    RATE_METRICS,
    TYPED_FIELDS,
    conforms,
    features_after_changes,
    parse_requests,
    unnest_records,
    scoring,
    with_stored_features,
)
from staycast.plans.preprocessing_sql import FITTED_SLOTS
from staycast.plans.serving_sql import LOOKUP_BY_KEYS
from staycast.schema import REQUEST_FIELDS, STORED_FEATURES


def _unreadable_requests(request_log: str) -> str:
    return f"""
    SELECT request_id, -1 AS record_no, 'unreadable' AS status
    FROM {parse_requests(request_log)} WHERE records IS NULL"""


INCREMENTAL_SYNC = features_after_changes(EFFECTIVE_CHANGES)

STREAM_PREDICTION_TABLE = f"""{scoring(CURRENT_BOOKINGS, "basic/3")}
    SELECT booking_id, row_id, load_id, no_of_weekend_nights, no_of_week_nights,
           no_of_previous_cancellations, avg_price_per_room, prediction AS predicted_booking_status
    FROM scored"""

STREAM_HOLDOUT_METRICS = f"""{scoring(f"(SELECT *, {LABEL} AS label FROM test_set)", "basic/9")}
    SELECT load_id, count(*) - count(label) AS n_unlabelled, {CONFUSION_COUNTS}, {RATE_METRICS}
    FROM scored GROUP BY load_id"""

STREAM_PREPROCESSOR_FIT = (
    f"SELECT * FROM ({FITTED_SLOTS}) WHERE feature <> 'no_of_nights'"
)

_VALIDATED_RECORDS = f"""(
    SELECT request_id, record_no, {CONFORMS} AS conforms, {TYPED_FIELDS}
    FROM {unnest_records("scoring_requests")})"""

STREAM_SCORING = f"""{scoring(_VALIDATED_RECORDS, "basic/9")}
    SELECT request_id, record_no, booking_id, if(conforms, 'scored', 'rejected') AS status,
           if(conforms, prediction, NULL) AS prediction
    FROM scored
    UNION ALL BY NAME {_unreadable_requests("scoring_requests")}"""

_REQUIRED_FIELDS = [
    name for name in REQUEST_FIELDS.names if name not in STORED_FEATURES
]

_RECORDS_WITHOUT_FEATURES = f"""(
    SELECT request_id, record_no, {conforms(_REQUIRED_FIELDS)} AS conforms, {TYPED_FIELDS}
    FROM {unnest_records("scoring_requests")})"""

SERVE_FEATURE_MODEL = f"""{scoring(with_stored_features(_RECORDS_WITHOUT_FEATURES), "features/1")}
    SELECT request_id, record_no, booking_id, 'scored' AS status, found,
           no_of_previous_cancellations, avg_price_per_room, {NIGHTS} AS no_of_nights,
           probability, prediction
    FROM scored WHERE conforms
    UNION ALL BY NAME
    SELECT request_id, record_no, booking_id, 'rejected' AS status FROM scored WHERE NOT conforms
    UNION ALL BY NAME {_unreadable_requests("scoring_requests")}"""

STREAM_LOOKUP = f"""
    SELECT request_id, record_no, booking_id, if(found, 'found', 'not_found') AS status,
           no_of_previous_cancellations, avg_price_per_room
    FROM ({LOOKUP_BY_KEYS})
    UNION ALL BY NAME {_unreadable_requests("lookup_requests")}"""

STREAM_REQUEST_TRAFFIC = f"""
    SELECT endpoint, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
           count(*) AS n_requests, count(*) - count(records) AS n_unreadable,
           coalesce(sum(len(records)), 0)::BIGINT AS n_records,
           avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
    FROM {parse_requests(ALL_REQUEST_LOGS)} GROUP BY endpoint, hour_start"""
