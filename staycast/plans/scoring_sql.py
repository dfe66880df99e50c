"""DuckDB reference queries for `scoring`."""

from staycast.plans.common_sql import (
    CURRENT_BOOKINGS,
    EFFECTIVE_CHANGES,
    LABEL,
    NIGHTS,
    scoring,
    with_stored_features,
)

_STORED_FEATURE_COLUMNS = "no_of_previous_cancellations, avg_price_per_room"

BATCH_SCORE = f"""{scoring(CURRENT_BOOKINGS, "basic/3")}
    SELECT booking_id, no_of_weekend_nights, no_of_week_nights, {_STORED_FEATURE_COLUMNS},
           prediction AS predicted_booking_status
    FROM scored"""

_BEFORE_AND_AFTER = f"""(
    SELECT * FROM {CURRENT_BOOKINGS}
    UNION ALL BY NAME
    SELECT b.* EXCLUDE ({_STORED_FEATURE_COLUMNS}), c.* EXCLUDE (booking_id)
    FROM {CURRENT_BOOKINGS} b JOIN {EFFECTIVE_CHANGES} c ON c.booking_id = b.booking_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY b.booking_id ORDER BY committed_at DESC, change_id DESC))"""

REFRESH_CHANGED_PREDICTIONS = f"""{scoring(_BEFORE_AND_AFTER, "basic/3")}
    SELECT n.booking_id, if(n.change_type = 'delete', 'removed', 'rescored') AS outcome,
           CASE outcome WHEN 'rescored' THEN n.no_of_previous_cancellations END
               AS no_of_previous_cancellations,
           CASE outcome WHEN 'rescored' THEN n.avg_price_per_room::FLOAT END AS avg_price_per_room,
           o.prediction AS old_prediction,
           CASE outcome WHEN 'rescored' THEN n.prediction END AS new_prediction
    FROM scored o JOIN scored n ON n.booking_id = o.booking_id
    WHERE o.change_type IS NULL AND n.change_type IS NOT NULL"""

SCORE_WITH_FEATURES = f"""{scoring(with_stored_features("new_bookings"), "features/1")}
    SELECT booking_id, found, {_STORED_FEATURE_COLUMNS}, {NIGHTS} AS no_of_nights, probability, prediction
    FROM scored"""

EXPECTED_CANCELLATIONS = f"""{scoring("new_bookings", "basic/9")}
    SELECT CASE WHEN arrival_year BETWEEN 1 AND 9999
                THEN try(make_date(arrival_year, arrival_month, arrival_date)) END AS arrival_day,
           room_type_reserved, count(*) AS n_bookings,
           count(*) FILTER (prediction = 1) AS predicted_cancellations,
           sum(probability) AS expected_cancellations,
           coalesce(sum({NIGHTS}) FILTER (prediction = 1), 0)::BIGINT AS nights_at_risk
    FROM scored GROUP BY arrival_day, room_type_reserved"""

MODEL_VERSION_DISAGREEMENT = f"""{scoring(CURRENT_BOOKINGS, "basic/3", "basic/9")}
    SELECT booking_id,
           max(prediction) FILTER (model_key = 'basic/3') AS published_prediction,
           max(prediction) FILTER (model_key = 'basic/9') AS served_prediction,
           max(probability) FILTER (model_key = 'basic/3') AS published_probability,
           max(probability) FILTER (model_key = 'basic/9') AS served_probability,
           max({LABEL}) AS label
    FROM scored GROUP BY booking_id HAVING sum(prediction) = 1"""
