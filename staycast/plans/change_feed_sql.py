"""DuckDB reference queries for `change_feed`."""

from staycast.plans.common_sql import (
    EFFECTIVE_CHANGES,
    LOOKUP_KEYS,
    features_after_changes,
    utc_day,
)

_VALUE_COLUMNS = "no_of_previous_cancellations, avg_price_per_room"

# Treat snapshot rows as inserts with a null commit time, ordered before all changes.
_SNAPSHOT = "SELECT *, 'insert' AS change_type FROM booking_features"
_EVENTS = f"(SELECT * FROM {EFFECTIVE_CHANGES} UNION ALL BY NAME {_SNAPSHOT})"
_COMMIT_ORDER_WINDOW = (
    "PARTITION BY booking_id ORDER BY committed_at NULLS FIRST, change_id"
)

FEATURE_TABLE_AS_OF = features_after_changes(f"""(SELECT * FROM {EFFECTIVE_CHANGES}
         WHERE committed_at <= TIMESTAMPTZ '2026-01-15 00:00:00+00')""")

FEATURE_HISTORY = f"""
    SELECT booking_id, row_number() OVER ({_COMMIT_ORDER_WINDOW}) AS version_no, {_VALUE_COLUMNS},
           committed_at AS valid_from, valid_to
    FROM (SELECT *, lead(committed_at) OVER ({_COMMIT_ORDER_WINDOW}) AS valid_to FROM {_EVENTS})
    WHERE change_type <> 'delete'"""

DAILY_NET_CHANGES = f"""
    WITH day_ends AS (
        SELECT booking_id, {utc_day("committed_at")} AS commit_day,
               CASE WHEN change_type <> 'delete' THEN struct_pack({_VALUE_COLUMNS}) END AS state
        FROM {_EVENTS}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY booking_id, commit_day ORDER BY committed_at DESC, change_id DESC))
    SELECT commit_day, booking_id,
           CASE WHEN earlier IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           state.no_of_previous_cancellations, state.avg_price_per_room
    FROM (SELECT *, lag(state) OVER (PARTITION BY booking_id ORDER BY commit_day NULLS FIRST)
                        AS earlier
          FROM day_ends)
    WHERE commit_day IS NOT NULL AND state IS DISTINCT FROM earlier"""

CHANGE_FEED_AUDIT = f"""
    WITH events AS (
        SELECT *, struct_pack({_VALUE_COLUMNS}) AS quoted
        FROM (SELECT DISTINCT * FROM feature_changes UNION ALL BY NAME {_SNAPSHOT})),
    with_state AS (
        SELECT *, last_value(
                   CASE WHEN change_type IN ('insert', 'update_postimage', 'delete')
                        THEN struct_pack(present := change_type <> 'delete', held := quoted) END
                   IGNORE NULLS)
               OVER ({_COMMIT_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state
        FROM events)
    SELECT change_id, booking_id, change_type, committed_at,
           CASE WHEN change_type = 'insert' AND state.present THEN 'key_exists'
                WHEN change_type NOT IN ('update_preimage', 'delete') THEN NULL
                WHEN state.present IS NOT TRUE THEN 'key_absent'
                WHEN state.held IS DISTINCT FROM quoted THEN 'stale_values' END AS problem
    FROM with_state WHERE problem IS NOT NULL"""

LOOKUP_AT_REQUEST_TIME = f"""
    WITH moments AS (
        SELECT *, coalesce(committed_at, '-infinity') AS since FROM {_EVENTS}
        QUALIFY 1 = row_number() OVER (PARTITION BY booking_id, since ORDER BY change_id DESC))
    SELECT request_id, record_no, k.booking_id, coalesce(change_type <> 'delete', false) AS found,
           CASE WHEN found THEN no_of_previous_cancellations END AS no_of_previous_cancellations,
           CASE WHEN found THEN avg_price_per_room END AS avg_price_per_room, change_id
    FROM {LOOKUP_KEYS} k
         ASOF LEFT JOIN moments m ON m.booking_id = k.booking_id AND k.sent_at >= m.since"""
