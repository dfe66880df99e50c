"""Tests for serving and publishing newly trained models, with and without feature lookups."""

import pytest
from pyspark.errors import AnalysisException
from staycast.operators.requests import deduplicate_requests
from staycast.plans.common import read_table
from staycast.streaming.requests import score_request_stream


def test_rejects_unknown_catalog_table(warehouse):
    with pytest.raises(AnalysisException, match="nowhere"):
        warehouse.loads().start_from("default.nowhere", "default.nowhere")
