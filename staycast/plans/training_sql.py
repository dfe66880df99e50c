"""DuckDB reference queries for the `training` results that do not depend on the fitted trees."""

from staycast.plans.common_sql import CONFORMING_RECORDS, LOOKUP_KEYS
from staycast.plans.csv_export_sql import CSV_TYPED_SCAN

ARTIFACT_SIZES = f"""
    WITH exported AS MATERIALIZED ({CSV_TYPED_SCAN})
    SELECT 'test_table' AS artifact, (count(*) + 4) // 5 AS n_rows FROM exported
    UNION ALL SELECT 'train_table', count(*) - (count(*) + 4) // 5 FROM exported
    UNION ALL SELECT unnest(['feature_table', 'prediction_table', 'serving_copy']),
                     count(DISTINCT booking_id) FROM exported
    UNION ALL SELECT unnest(['basic_model', 'feature_model']), 1
    UNION ALL SELECT 'found_lookups', count(*)
              FROM {LOOKUP_KEYS} SEMI JOIN exported USING (booking_id)
    UNION ALL SELECT 'scored_records', count(*) FROM {CONFORMING_RECORDS}"""
