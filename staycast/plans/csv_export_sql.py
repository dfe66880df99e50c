"""DuckDB reference queries for `csv_export`."""

from staycast.plans.common_sql import BOOKING_COLUMNS, SQL_TYPES
from staycast.schema import BOOKING_SCHEMA

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "int": "[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?",
}
_COLUMNS = [
    (n, field.name, field.dataType.simpleString())
    for n, field in enumerate(BOOKING_SCHEMA, 1)
]

_LINES = f"""
    WITH split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
                      regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1),
                      lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"')
                                            ELSE f END, '')) END AS fields
        FROM export_lines WHERE line <> ''),
    headers AS (SELECT * FROM split_lines WHERE line_no = 1),
    data_lines AS (SELECT * FROM split_lines ANTI JOIN headers USING (file_name, line))"""

_TYPED_VALUES = ",\n".join(
    f"CASE WHEN regexp_full_match(fields[{n}], '{_TYPE_PATTERNS[dtype]}') "
    f"THEN TRY_CAST(fields[{n}] AS {SQL_TYPES[dtype]}) END AS {name}"
    for n, name, dtype in _COLUMNS
)
_BAD_COLUMN_CASES = "\n".join(
    f"WHEN fields[{n}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for n, name, _ in _COLUMNS
)

_VALIDATED_LINES = f"""{_LINES},
    judged AS (
        SELECT *, CASE WHEN len(fields) <> 19 THEN NULL {_BAD_COLUMN_CASES} END AS bad_column,
               CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> 19 THEN 'field_count'
                    WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
        FROM (SELECT *, {_TYPED_VALUES} FROM data_lines))"""

CSV_TYPED_SCAN = f"""{_VALIDATED_LINES}
    SELECT file_name, {BOOKING_COLUMNS} FROM judged WHERE reason IS NULL"""

CSV_REJECTED_LINES = f"""{_VALIDATED_LINES}
    SELECT file_name, line_no, line, reason, bad_column FROM judged WHERE reason IS NOT NULL"""

CSV_SCHEMA_INFERENCE = f"""{_LINES},
    header_fields AS (
        SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS n,
               coalesce(unnest(fields), '') AS column_name
        FROM headers),
    cells AS (
        SELECT h.file_name, n, column_name, line_no, fields[n] AS cell,
               regexp_full_match(fields[n], '{_TYPE_PATTERNS["int"]}') AS is_integer
        FROM header_fields h
             LEFT JOIN data_lines d ON d.file_name = h.file_name AND len(fields) = width)
    SELECT file_name, (n - 1)::INTEGER AS column_no, column_name,
           CASE WHEN bool_and(is_integer) AND count(TRY_CAST(cell AS INTEGER)) = count(cell)
                    THEN 'int'
                WHEN bool_and(is_integer) AND count(TRY_CAST(cell AS BIGINT)) = count(cell)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '{_TYPE_PATTERNS["double"]}')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(cell) AS n_values, count(line_no) - count(cell) AS n_nulls
    FROM cells GROUP BY file_name, n, column_name"""
