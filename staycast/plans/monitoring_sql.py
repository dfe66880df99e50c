"""DuckDB reference queries for `monitoring`."""

from staycast.plans.common_sql import (
    CATEGORICAL,
    CONFORMING_RECORDS,
    CURRENT_BOOKINGS,
    LABEL,
    LOOKUP_KEYS,
    NUMERIC,
    RATE_METRICS,
    finite_or_null,
    scoring,
    union_all,
    utc_day,
)

_REQUEST_RECORDS = f"""
    WITH sent AS MATERIALIZED (
        SELECT *, {utc_day("sent_at")} AS sent_day FROM {CONFORMING_RECORDS}),
    served_slots AS (
        SELECT unnest(slots, recursive := true) FROM model_versions WHERE model_key = 'basic/9')"""

_REQUEST_CATEGORIES = union_all(
    f"SELECT request_id, sent_at, '{name}' AS feature, {name} AS category FROM sent"
    for name in CATEGORICAL
)

_REQUEST_NUMERIC_VALUES = union_all(
    f"SELECT sent_day, '{name}' AS feature, {finite_or_null(name)} AS x FROM sent"
    for name in NUMERIC
)

UNSEEN_CATEGORIES = f"""{_REQUEST_RECORDS}
    SELECT feature, category, count(*) AS n_records, count(DISTINCT request_id) AS n_requests,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM {_REQUEST_CATEGORIES} v
    WHERE NOT EXISTS (SELECT 1 FROM served_slots s
                      WHERE s.kind = 'one_hot' AND s.feature = v.feature
                            AND s.category IS NOT DISTINCT FROM v.category)
    GROUP BY feature, category"""

REQUEST_FEATURE_DRIFT = f"""{_REQUEST_RECORDS}
    SELECT sent_day, feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
           avg(x) AS mean, stddev_pop(x) AS std_dev, (avg(x) - max(s.mean)) / max(s.scale) AS shift
    FROM {_REQUEST_NUMERIC_VALUES} LEFT JOIN served_slots s USING (feature)
    GROUP BY sent_day, feature"""

SERVED_PREDICTION_ACCURACY = f"""{scoring(CONFORMING_RECORDS, "basic/9")}
    SELECT {utc_day("sent_at")} AS sent_day, count(*) AS n_scored, count(label) AS n_matched,
           {RATE_METRICS}
    FROM scored LEFT JOIN (SELECT booking_id, {LABEL} AS label FROM {CURRENT_BOOKINGS})
         USING (booking_id)
    GROUP BY sent_day"""

HOT_LOOKUP_KEYS = f"""
    SELECT booking_id, count(*) AS estimated_records,
           (sum(count(*)) OVER ())::BIGINT AS total_records
    FROM {LOOKUP_KEYS} WHERE booking_id IS NOT NULL
    GROUP BY booking_id QUALIFY 500 * estimated_records >= total_records"""
