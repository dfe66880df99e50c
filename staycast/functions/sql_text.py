"""Spark SQL string builders for expressions applied to every column of a wide table.

Building such a projection from `Column` objects takes thousands of JVM calls. With SQL strings it
takes one per column.
"""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float | None) -> str:
    """Format a string or double as a SQL literal. Strings are hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def finite_or_null(expr: str) -> str:
    """Build SQL that casts to double, returning null for null, NaN and infinite values."""
    value = f"CAST({expr} AS DOUBLE)"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def null_safe_hash_args(columns: Iterable[str]) -> str:
    """Build a hash argument list that pairs each column with its null flag.

    Spark's hash functions skip nulls, so without the flags (null, 1) and (1, null) collide.
    """
    return ", ".join(
        f"{name}, isnull({name})" for name in map(quote_identifier, columns)
    )


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Build SQL that lists the names whose condition is true, sorted and comma-separated."""
    name_exprs = [
        f"if({conditions[name]}, {sql_literal(name)}, NULL)"
        for name in sorted(conditions)
    ]
    return f"array_join(array_compact(array({', '.join(name_exprs)})), ',')"
