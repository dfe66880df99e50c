"""Convert between typed rows and the JSON bodies of model serving requests.

A body is readable if it is a strict JSON object whose `dataframe_records` is an array of objects.
A record conforms to a schema if every field is present and is either null or of the right type.
Everything except `deduplicate_requests` supports both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from staycast.functions import json_values
from staycast.functions.sql_text import (
    finite_or_null,
    matching_names_sql,
    quote_identifier,
)
from staycast.functions.values import array_literal
from staycast.operators.columns import with_column_evaluated_once
from staycast.operators.sizing import repartition_if_small
from staycast.schema import BOOKING_SCHEMA, KEY, REQUEST_NAMES

_RECORDS_FIELD = "dataframe_records"
NO_RECORD = -1


def build_request_body(schema: StructType) -> Column:
    """Serialize a row as a single-record request. JSON has no NaN or infinity, so these become null."""
    field_exprs = []
    for field in schema:
        is_fractional = isinstance(field.dataType, FractionalType)
        value_sql = (
            finite_or_null(quote_identifier(field.name))
            if is_fractional
            else quote_identifier(field.name)
        )
        field_exprs.append(
            f"{value_sql} AS {quote_identifier(_json_field_name(field))}"
        )
    payload = F.expr(
        f"struct(array(struct({', '.join(field_exprs)})) AS {_RECORDS_FIELD})"
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def deduplicate_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate an at-least-once request log, returning `request_id`, `columns` and `body`."""
    return repartition_if_small(
        log_df.select("request_id", *columns, "body").distinct()
    )


def with_parsed_records(requests_df: DataFrame) -> DataFrame:
    """Parse `body` into a `records` array, which is null if the body is unreadable."""
    json_values.allow_duplicate_json_keys(requests_df.sparkSession)
    body = F.col("body")
    return (
        requests_df.withColumn("_sealed", json_values.parse_json_with_checksum(body))
        .withColumn(
            "records",
            json_values.extract_object_array(F.col("_sealed"), body, _RECORDS_FIELD),
        )
        .drop("_sealed")
    )


def explode_records_outer(requests_df: DataFrame) -> DataFrame:
    """Explode requests into one row per `record`, with its `record_no` and a `readable` flag.

    A request without records yields one row with `record_no` set to `NO_RECORD`. `body` is
    retained only for unreadable requests.
    """
    is_readable = F.col("records").isNotNull()
    return (
        with_parsed_records(requests_df)
        .withColumns(
            {"readable": is_readable, "body": F.when(~is_readable, F.col("body"))}
        )
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .drop("records")
        .fillna({"record_no": NO_RECORD})
    )


def explode_records(requests_df: DataFrame) -> DataFrame:
    """Explode readable requests into one row per `record`, with its `record_no`."""
    return (
        explode_records_outer(requests_df)
        .filter(F.col("record_no") != NO_RECORD)
        .drop("readable", "body")
    )


def with_validated_fields(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `record` against the schema and add a typed column per field, null if invalid.

    Results are reported in `conforms` and the name lists `absent_fields` and `mistyped_fields`.
    """
    json_names = {field.name: _json_field_name(field) for field in schema}
    field_refs = {
        column: f"_members.{quote_identifier(name)}"
        for column, name in json_names.items()
    }
    fields_ddl = ", ".join(
        f"{quote_identifier(name)}: variant" for name in json_names.values()
    )
    value_exprs = [
        f"{json_values.strict_cast_sql(field_refs[field.name], field.dataType)} AS {quote_identifier(field.name)}"
        for field in schema
    ]
    valid_exprs = {
        col: f"(isnotnull({quote_identifier(col)}) OR is_variant_null({ref}))"
        for col, ref in field_refs.items()
    }
    missing_exprs = {
        json_names[col]: f"isnull({ref})" for col, ref in field_refs.items()
    }
    mistyped_exprs = {
        json_names[col]: f"isnotnull({ref}) AND NOT {valid_exprs[col]}"
        for col, ref in field_refs.items()
    }
    parsed_df = records_df.selectExpr(
        "*", f"try_cast(record AS struct<{fields_ddl}>) AS _members"
    )
    conforms = F.expr(" AND ".join(valid_exprs.values()))
    return with_column_evaluated_once(
        parsed_df.selectExpr("*", *value_exprs), "conforms", conforms
    ).selectExpr(
        "* EXCEPT (_members)",
        f"if(conforms, '', {matching_names_sql(missing_exprs)}) AS absent_fields",
        f"if(conforms, '', {matching_names_sql(mistyped_exprs)}) AS mistyped_fields",
    )


def with_lookup_key(records_df: DataFrame) -> DataFrame:
    """Replace `record` with its lookup key, or with null if the key is not a JSON string."""
    raw_key_sql = (
        f"try_variant_get(record, '$.{_json_field_name(BOOKING_SCHEMA[KEY])}')"
    )
    key_sql = json_values.strict_cast_sql("_member", BOOKING_SCHEMA[KEY].dataType)
    keyed_df = with_column_evaluated_once(
        records_df.withColumn("_member", F.expr(raw_key_sql)), KEY, F.expr(key_sql)
    )
    return keyed_df.drop("record", "_member")


def extra_fields(schema: StructType) -> Column:
    """Return the sorted, comma-separated names of `record` fields that are not in the schema."""
    actual_names = F.map_keys(F.col("record").try_cast("map<string, variant>"))
    expected_names = array_literal(
        [_json_field_name(field) for field in schema], "string"
    )
    return F.array_join(F.sort_array(F.array_except(actual_names, expected_names)), ",")


def decode(requests_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the typed fields and a `status` for each row of `explode_records_outer`.

    `status` is 'ok', 'mistyped' (any field has the wrong type), 'empty' (no records) or 'unreadable'.
    """
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("record_no") == NO_RECORD, "empty")
        .when(F.col("mistyped_fields") != "", "mistyped")
        .otherwise("ok")
    )
    return with_validated_fields(explode_records_outer(requests_df), schema).select(
        *requests_df.drop("body").columns,
        "record_no",
        status.alias("status"),
        *schema.names,
    )


def extract_requested_keys(requests_df: DataFrame) -> DataFrame:
    """Return one row per record of each readable request, with its lookup key, if any."""
    return with_lookup_key(explode_records(requests_df))


def extract_valid_records(requests_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the records that conform to the schema, with `record_no` and a typed column per field."""
    valid_df = with_validated_fields(explode_records(requests_df), schema).filter(
        "conforms"
    )
    return valid_df.drop("record", "conforms", "absent_fields", "mistyped_fields")


def _json_field_name(field: StructField) -> str:
    return REQUEST_NAMES.get(field.name, field.name)
