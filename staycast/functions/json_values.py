"""Strict JSON parsing built on Spark's variant type, which preserves each value's literal type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_with_checksum(text: Column) -> Column:
    """Parse `[text, checksum of text]` into a variant.

    Spark stops parsing after the first complete value and would ignore any trailing content.
    The checksum is the second element only if the text is exactly one JSON value.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def extract_object_array(parsed: Column, text: Column, field_name: str) -> Column:
    """Extract a field of the object parsed by `parse_json_with_checksum` as an array of variants.

    Returns null unless the text is a strict JSON object and the field is an array of only objects.
    """
    path = f"$[0].{field_name}"
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    has_non_object = F.exists(
        F.try_variant_get(parsed, path, "array<struct<>>"), F.isnull
    )
    return F.when(
        checksum_matches & ~has_non_object,
        F.try_variant_get(parsed, path, "array<variant>"),
    )


def strict_cast_sql(variant: str, data_type: DataType) -> str:
    """Build SQL that casts a variant, returning null unless it is a JSON literal of the type.

    Values are never coerced: "7", 1.0 and true are not integers, and 4 is not a string.
    """
    source = variant
    if isinstance(data_type, (StringType, BooleanType)):
        type_check = (
            f"schema_of_variant({variant}) = '{data_type.simpleString().upper()}'"
        )
    elif isinstance(data_type, IntegralType):
        # Casting via the JSON string is about twice as fast as casting the variant directly.
        type_check = f"schema_of_variant({variant}) = 'BIGINT'"
        source = f"to_json({variant})"
    elif isinstance(data_type, FractionalType):
        type_check = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    else:
        raise ValueError(f"JSON has no literal for {data_type.simpleString()}")
    return f"if({type_check}, try_cast({source} AS {data_type.simpleString()}), NULL)"
