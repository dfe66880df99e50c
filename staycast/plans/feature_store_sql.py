"""DuckDB reference queries for `feature_store`."""

from staycast.plans.common_sql import (
    BOOKING_COLUMNS,
    CURRENT_BOOKINGS,
    NIGHTS,
    union_all,
)

_FEATURES_DIFFER = """(n.no_of_previous_cancellations IS DISTINCT FROM o.no_of_previous_cancellations
               OR n.avg_price_per_room IS DISTINCT FROM o.avg_price_per_room)"""

FEATURE_TABLE_REBUILD = f"""
    SELECT booking_id, no_of_previous_cancellations, avg_price_per_room::FLOAT AS avg_price_per_room
    FROM {CURRENT_BOOKINGS}"""

FEATURE_TABLE_UPSERT = f"""
    WITH accepted AS (
        SELECT * FROM (SELECT DISTINCT booking_id, no_of_previous_cancellations,
                                       avg_price_per_room::FLOAT AS avg_price_per_room
                       FROM new_bookings WHERE booking_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY booking_id) = 1)
    SELECT n.*, CASE WHEN o.booking_id IS NULL THEN 'inserted' WHEN {_FEATURES_DIFFER} THEN 'updated'
                     ELSE 'kept' END AS outcome
    FROM accepted n LEFT JOIN booking_features o ON o.booking_id = n.booking_id
    UNION ALL
    SELECT *, 'kept' FROM booking_features ANTI JOIN accepted USING (booking_id)"""

FEATURE_CHANGE_SET = f"""
    SELECT coalesce(o.booking_id, n.booking_id) AS booking_id,
           CASE WHEN o.booking_id IS NULL THEN 'insert' WHEN n.booking_id IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           o.no_of_previous_cancellations AS old_cancellations, o.avg_price_per_room AS old_price,
           n.no_of_previous_cancellations AS new_cancellations, n.avg_price_per_room AS new_price
    FROM booking_features o FULL JOIN ({FEATURE_TABLE_REBUILD}) n ON o.booking_id = n.booking_id
    WHERE o.booking_id IS NULL OR n.booking_id IS NULL OR {_FEATURES_DIFFER}"""

STAY_LENGTH_FUNCTION = f"""
    SELECT booking_id, no_of_week_nights, no_of_weekend_nights, {NIGHTS} AS no_of_nights
    FROM new_bookings"""

TRAINING_SET_ASSEMBLY = f"""
    SELECT row_id, {BOOKING_COLUMNS}, {NIGHTS} AS no_of_nights
    FROM (SELECT * EXCLUDE (no_of_previous_cancellations, avg_price_per_room) FROM train_set)
         LEFT JOIN booking_features USING (booking_id)"""

FEATURE_STORE_SKEW = "SELECT * FROM " + union_all(
    f"""
    SELECT '{split}' AS split, '{feature}' AS feature, count(*) AS n_rows,
           count(*) FILTER (class = 1) AS n_unmatched, count(*) FILTER (class = 2) AS n_equal,
           count(*) FILTER (class = 3) AS n_narrowed, count(*) FILTER (class = 4) AS n_one_null,
           count(*) FILTER (class = 5) AS n_different
    FROM (SELECT CASE WHEN f.booking_id IS NULL THEN 1
                      WHEN b.{feature} IS NOT DISTINCT FROM f.{feature}::DOUBLE THEN 2
                      WHEN b.{feature}::{stored_type} = f.{feature} THEN 3
                      WHEN b.{feature} IS NULL OR f.{feature} IS NULL THEN 4 ELSE 5 END AS class
          FROM {split}_set b LEFT JOIN booking_features f ON f.booking_id = b.booking_id)"""
    for split in ("train", "test")
    for feature, stored_type in (
        ("no_of_previous_cancellations", "INTEGER"),
        ("avg_price_per_room", "FLOAT"),
    )
)
