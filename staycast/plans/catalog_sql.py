"""DuckDB reference queries for `catalog`."""

from staycast.plans.common_sql import (
    CURRENT_BOOKINGS,
    LOADED_BOOKINGS,
    NIGHTS,
    scoring,
    with_stored_features,
)
from staycast.plans.feature_store_sql import FEATURE_TABLE_REBUILD
from staycast.plans.scoring_sql import BATCH_SCORE

TABLE_APPEND = f"SELECT * FROM {LOADED_BOOKINGS}"

INSERT_SELECT = FEATURE_TABLE_REBUILD

FEATURE_TABLE_CREATE = BATCH_SCORE

SHARE_FEATURES_THROUGH_CATALOG = f"""
    SELECT split, row_id, b.booking_id, booking_status, f.* EXCLUDE (booking_id),
           {NIGHTS} AS no_of_nights
    FROM {LOADED_BOOKINGS} b LEFT JOIN ({FEATURE_TABLE_REBUILD}) f ON f.booking_id = b.booking_id"""

_PREDICTED_WITH_FEATURES = f"""{scoring(with_stored_features(CURRENT_BOOKINGS), "features/1")}
    SELECT booking_id, prediction FROM scored"""

REPUBLISH_WITH_FEATURE_MODEL = f"""
    SELECT old.* REPLACE (prediction AS predicted_booking_status),
           prediction <> old.predicted_booking_status AS changed
    FROM ({BATCH_SCORE}) old JOIN ({_PREDICTED_WITH_FEATURES}) USING (booking_id)"""
