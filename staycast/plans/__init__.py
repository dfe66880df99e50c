"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Input tables are never modified. Queries that run a job use a fresh warehouse. A module's companion
`<module>_sql.py` holds equivalent DuckDB SQL, which the tests use as a reference.
"""

__all__ = [
    "csv_export",
    "loads",
    "catalog",
    "feature_store",
    "change_feed",
    "preprocessing",
    "scoring",
    "evaluation",
    "monitoring",
    "streams",
]
