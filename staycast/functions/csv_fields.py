"""Strict CSV field validation and parsing.

Spark's built-in CSV parser trims numbers, repairs stray quotes and accepts tokens such as NaN. A
load must either preserve a line exactly as received or reject it, so lines are validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from staycast.schema import BIGINT, DOUBLE, INT, STRING

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r'[^",]*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|{_UNQUOTED})'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?((?<="){_INSIDE_QUOTES}|{_UNQUOTED})"?,'

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}

# Ordered from narrowest to widest: each type can hold every value of the preceding ones.
INFERRED_TYPES = (INT, BIGINT, DOUBLE, STRING)


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes; null if a quote is unclosed or misplaced."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), extracted_fields
    )


def is_fast_path_line(line: Column, schema: StructType) -> Column:
    """Check with a single regex whether a line is well-formed and safe for `parse_fast_path_line`.

    Nearly all lines qualify. The exceptions contain integers long enough to overflow, or one of
    the two characters that Spark's parser treats as end of input.
    """
    field_patterns = []
    for field in schema:
        if isinstance(field.dataType, StringType):
            field_patterns.append(_FIELD)
        else:
            number_pattern = _numeric_pattern(
                field.dataType, _SAFE_DIGITS.get(field.dataType.simpleString())
            )
            field_patterns.append(f'(?:{number_pattern}|"(?:{number_pattern})?+")?+')
    has_eof_char = line.contains("\0") | line.contains("\uffff")
    return line.rlike(rf"\A{','.join(field_patterns)}\z") & ~has_eof_char


def parse_fast_path_line(line: Column, schema: StructType) -> Column:
    """Parse a line that passes `is_fast_path_line` into a struct."""
    return F.from_csv(line, schema.toDDL(), {"escape": '"'})


def matches_type_sql(field: str, data_type: DataType) -> str:
    """Build SQL that checks whether a field from `split_fields` is a valid number of the type."""
    in_range = f"isnotnull(try_cast({field} AS {data_type.simpleString()}))"
    return rf"({field} RLIKE r'\A{_numeric_pattern(data_type)}\z' AND {in_range})"


def field_value_sql(field: str, data_type: DataType) -> str:
    """Build SQL that parses a validated field. Empty fields become null and "" is unescaped."""
    if isinstance(data_type, StringType):
        return f"""replace(nullif({field}, ''), '""', '"')"""
    return f"try_cast(nullif({field}, '') AS {data_type.simpleString()})"


def narrowest_type_sql(field: str) -> str:
    """Build SQL for the index of the first match in `INFERRED_TYPES`; null for an empty field."""
    *numeric_types, _ = INFERRED_TYPES
    cases = [
        f"WHEN {matches_type_sql(field, data_type)} THEN {index}"
        for index, data_type in enumerate(numeric_types)
    ]
    return f"CASE {' '.join(cases)} WHEN {field} <> '' THEN {len(numeric_types)} END"


def _numeric_pattern(data_type: DataType, max_digits: int | None = None) -> str:
    if not isinstance(data_type, (IntegralType, FloatType, DoubleType)):
        raise ValueError(
            f"CSV columns hold text or numbers, not {data_type.simpleString()}"
        )
    fraction = "" if isinstance(data_type, IntegralType) else r"(?:\.[0-9]++)?+"
    return f"[+-]?+[0-9]{{1,{max_digits or ''}}}+{fraction}"
