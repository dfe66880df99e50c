"""Tests for physical plan properties that query results on small tables would not reveal."""

import io
import re
from contextlib import redirect_stdout

import pytest
from staycast.schema import BIGINT, struct_of
from staycast.sources.keyed_table import KeyedTable, TableDefinition
from staycast.sources.tables import TrainTestTables


def _explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in post-order (children before their parent)."""
    return re.findall(r"^\(\d+\) (\w+)", _explain_plan(df), re.MULTILINE)


def test_reading_earlier_version_prunes_partitions(spark, folder):
    tables = TrainTestTables(folder, struct_of(id=BIGINT))
    tables.append(spark.range(3).selectExpr("id", "'train' AS split"), "first")
    filters = re.search(
        "PartitionFilters: .*", _explain_plan(tables.read("train", version=0))
    ).group()
    assert "<= 0" in filters and "= train" in filters


def test_keyed_table_read_after_upsert_is_scan_only(spark, folder):
    table = KeyedTable(
        folder, TableDefinition("t", struct_of(id=BIGINT, v=BIGINT), ["id"], "")
    )
    for n_rows in (5000, 3):
        table.merge(spark.range(n_rows).selectExpr("id", f"{n_rows} AS v"))
    assert _get_plan_operators(table.read()) == ["Scan", "ColumnarToRow"]
