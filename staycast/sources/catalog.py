"""Spark catalog tables, for consumers that read with SQL or `spark.table`.

All tables are external, so replacing one never deletes its data files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staycast.functions.sql_text import quote_identifier
from staycast.operators.columns import conform_to_schema
from staycast.operators.keys import require_unique_keys
from staycast.sources.location import Location
from staycast.sources.scratch import cached

_KEY_PROPERTY = "primary_key"


class Namespace:
    """A `schema` or `catalog.schema` backed by a folder, created if it does not exist."""

    def __init__(self, name: str, folder: Location) -> None:
        self.name = ".".join(map(quote_identifier, name.split(".")))
        self._folder = folder
        self._spark = folder.spark
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {_sql_string_literal(folder.uri)}"
        )

    def qualified(self, table: str) -> str:
        return f"{self.name}.{quote_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        """Read the table, refreshing in case another session replaced it. Raise if not found."""
        self._spark.catalog.refreshTable(self.qualified(table))
        return self._spark.table(self.qualified(table))

    def keys(self, table: str) -> list[str]:
        """Return the table's declared primary key columns."""
        properties = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )
        return [key for key in properties.get(_KEY_PROPERTY, "").split(",") if key]

    def attach(
        self,
        table: str,
        location: Location,
        schema: StructType,
        keys: Sequence[str] = (),
        description: str = "",
    ) -> None:
        """Register Parquet files as a table, replacing any external table of the same name."""
        name = self.qualified(table)
        if not set(keys) <= set(schema.names):
            raise ValueError(f"the key {list(keys)} is not among the columns of {name}")
        self.detach(table)
        self._spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"LOCATION {_sql_string_literal(location.qualified_uri())} COMMENT {_sql_string_literal(description)} "
            f"TBLPROPERTIES ({_KEY_PROPERTY} = {_sql_string_literal(','.join(keys))})"
        )

    def detach(self, table: str) -> None:
        """Drop the external table if it exists, keeping its data files."""
        name = self.qualified(table)
        catalog = self._spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not external; replacing it would delete its files"
                )
            self._spark.sql(f"DROP TABLE {name}")

    def replace(
        self,
        table: str,
        schema: StructType,
        keys: Sequence[str] = (),
        description: str = "",
    ) -> None:
        """Create an empty table, replacing any external table of the same name."""
        self.attach(table, self._folder.new_child(table), schema, keys, description)

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows, matching columns by name and casting them to the table's types.

        Nothing is written if the result would contain null or duplicate primary keys.
        """
        existing_df = self.read(table)
        keys = self.keys(table)
        conformed_df = conform_to_schema(df, existing_df.schema)
        if not keys:
            conformed_df.write.insertInto(self.qualified(table))
            return
        with cached(conformed_df):
            require_unique_keys(existing_df.union(conformed_df), keys)
            conformed_df.write.insertInto(self.qualified(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Call `insert`, first creating the table from `df.schema` if it does not exist."""
        if not self._spark.catalog.tableExists(self.qualified(table)):
            self.replace(table, df.schema)
        self.insert(table, df)

    def create(
        self, table: str, df: DataFrame, keys: Sequence[str] = (), description: str = ""
    ) -> None:
        """Create or replace a table, registering it only once the data is written and validated."""
        location = self._folder.new_child(table)
        location.write_table(df)
        if keys:
            require_unique_keys(location.read_table(df.schema), keys)
        self.attach(table, location, df.schema, keys, description)


def _sql_string_literal(value: str) -> str:
    """Return an escaped string literal for DDL clauses that do not accept expressions."""
    return "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"
