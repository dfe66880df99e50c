"""DuckDB reference queries for `loads`."""

from staycast.plans.common_sql import BOOKING_COLUMNS, LABEL, LOADED_BOOKINGS

_BOOKING_STRUCT = f"struct_pack({BOOKING_COLUMNS})"

TRAINING_SNAPSHOT_READ = """
    SELECT * FROM train_set
    WHERE load_id <= (SELECT load_id FROM model_versions WHERE model_key = 'basic/3')"""

_SHAPE_AGGREGATES = f"""
    count(*) AS n_rows, 19 AS n_columns, count(DISTINCT booking_id) AS n_keys,
    count(*) FILTER (booking_status = 'Canceled') AS n_canceled,
    count(*) FILTER (booking_status = 'Not_Canceled') AS n_not_canceled,
    count(*) FILTER ({LABEL} IS NULL) AS n_unlabelled"""

SPLIT_SHAPE = f"""
    SELECT *, n_rows / nullif(sum(n_rows) OVER (), 0) AS share
    FROM (SELECT 'train' AS split, {_SHAPE_AGGREGATES} FROM train_set
          UNION ALL SELECT 'test', {_SHAPE_AGGREGATES} FROM test_set)"""

KEY_VIOLATIONS = f"""
    SELECT booking_id, if(booking_id IS NULL, 'null_key', 'repeated') AS violation,
           count(*) AS n_rows, count(DISTINCT {_BOOKING_STRUCT}) AS n_variants,
           min(load_id) AS first_load_id, max(load_id) AS last_load_id
    FROM {LOADED_BOOKINGS} GROUP BY booking_id HAVING count(*) > 1 OR booking_id IS NULL"""

TRAIN_TEST_OVERLAP = f"""
    SELECT booking_id, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows,
           count(*) FILTER (split = 'test' AND in_train) AS copied_test_rows,
           count(DISTINCT {LABEL}) = 2 AS label_conflict
    FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY {BOOKING_COLUMNS}) AS in_train
          FROM {LOADED_BOOKINGS} WHERE booking_id IS NOT NULL)
    GROUP BY booking_id HAVING count(DISTINCT split) = 2"""

LOAD_AUDIT = f"""
    SELECT load_id, min(update_timestamp_utc) AS loaded_at,
           count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows,
           count(*) FILTER (kind = 'new') AS n_new,
           count(*) FILTER (kind = 'unchanged') AS n_unchanged,
           count(*) FILTER (kind = 'changed') AS n_changed,
           count(*) FILTER (kind = 'unkeyed') AS n_unkeyed
    FROM (SELECT *, CASE WHEN booking_id IS NULL THEN 'unkeyed'
                         WHEN row_number() OVER resends = 1 THEN 'new'
                         WHEN {_BOOKING_STRUCT} IS DISTINCT FROM lag({_BOOKING_STRUCT}) OVER resends
                             THEN 'changed'
                         ELSE 'unchanged' END AS kind
          FROM {LOADED_BOOKINGS} WINDOW resends AS (PARTITION BY booking_id ORDER BY row_id, split DESC))
    GROUP BY load_id"""
