"""DuckDB reference queries for `preprocessing`."""

from staycast.plans.common_sql import (
    CATEGORICAL,
    LABEL,
    LOADED_BOOKINGS,
    NIGHTS,
    NUMERIC,
    finite_or_null,
    union_all,
)
from staycast.schema import DOUBLE, REQUEST_FIELDS

_NUMERIC_EXPRESSIONS = {
    **{name: finite_or_null(name) for name in NUMERIC},
    "no_of_nights": f"{NIGHTS}::DOUBLE",
}
_FEATURE_ORDER = f"list_position({[*CATEGORICAL, *_NUMERIC_EXPRESSIONS]}, feature)"
_CATEGORICAL_VALUE = (
    "CASE feature " + " ".join(f"WHEN '{c}' THEN {c}" for c in CATEGORICAL) + " END"
)
_NUMERIC_VALUE = (
    "CASE feature "
    + " ".join(f"WHEN '{c}' THEN {expr}" for c, expr in _NUMERIC_EXPRESSIONS.items())
    + " END"
)

ENCODE_LABEL = f"""
    SELECT split, row_id, booking_id, booking_status, {LABEL} AS label, label IS NOT NULL AS valid
    FROM {LOADED_BOOKINGS}"""

CATEGORY_VOCABULARY = "SELECT * FROM " + union_all(f"""
    SELECT '{name}' AS feature,
           (row_number() OVER (ORDER BY {name} NULLS LAST) - 1)::INTEGER AS category_no,
           {name} AS category, count(*) AS n_rows
    FROM train_set GROUP BY {name}""" for name in CATEGORICAL)

SCALER_STATISTICS = "SELECT *, coalesce(nullif(std_dev, 0), 1) AS scale FROM " + union_all(
    f"""
    SELECT '{name}' AS feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
           avg(x) AS mean, stddev_pop(x) AS std_dev
    FROM (SELECT {expr} AS x FROM train_set)"""
    for name, expr in _NUMERIC_EXPRESSIONS.items()
)

FITTED_SLOTS = f"""
    SELECT (row_number() OVER (ORDER BY {_FEATURE_ORDER}, category NULLS LAST) - 1)::INTEGER
               AS slot, *
    FROM (SELECT feature, 'one_hot' AS kind, category, n_rows AS n_values, 0 AS mean, 1 AS scale
          FROM ({CATEGORY_VOCABULARY})
          UNION ALL
          SELECT feature, 'scaled', NULL, n_values, mean, scale FROM ({SCALER_STATISTICS}))"""

ONE_HOT_ENCODE = f"""
    SELECT split, row_id, feature, count(*)::INTEGER AS width,
           max(category_no) FILTER (category IS NOT DISTINCT FROM {_CATEGORICAL_VALUE}) AS hot_index
    FROM {LOADED_BOOKINGS}, ({CATEGORY_VOCABULARY}) GROUP BY split, row_id, feature"""

STANDARDIZE = f"""
    SELECT split, row_id, {", ".join(f"max(z) FILTER (feature = '{c}') AS {c}" for c in _NUMERIC_EXPRESSIONS)}
    FROM (SELECT split, row_id, feature, ({_NUMERIC_VALUE} - mean) / scale AS z
          FROM {LOADED_BOOKINGS}, ({SCALER_STATISTICS}))
    GROUP BY split, row_id"""

FEATURE_VECTORS = f"""
    SELECT row_id, slot, feature,
           CASE kind WHEN 'one_hot' THEN (category IS NOT DISTINCT FROM {_CATEGORICAL_VALUE})::DOUBLE
                     ELSE ({_NUMERIC_VALUE} - mean) / scale END AS value
    FROM test_set, ({FITTED_SLOTS})"""

MODEL_SIGNATURE = "SELECT *, n_missing = 0 AS required FROM " + union_all(f"""
    SELECT {index} AS field_no, '{field.name}' AS field_name,
           '{field.dataType.simpleString()}' AS field_type,
           count(*) - count({finite_or_null(field.name) if field.dataType == DOUBLE else field.name})
               AS n_missing
    FROM train_set""" for index, field in enumerate(REQUEST_FIELDS))
