"""Parse CSV lines into typed rows, recording a rejection reason for malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staycast.functions import csv_fields
from staycast.functions.sql_text import sql_literal, quote_identifier
from staycast.functions.values import array_literal
from staycast.operators.columns import check_name_collisions, with_column_evaluated_once
from staycast.operators.joins import lookup_join


def filter_data_lines(
    lines_df: DataFrame, headers_df: DataFrame, file_col: str
) -> DataFrame:
    """Drop empty lines and lines equal to their file's `header`, if it has one.

    Also joins in the other columns of `headers_df`, which must have one row per file.
    """
    non_empty_df = lookup_join(
        lines_df.filter(F.col("line") != ""), headers_df, [file_col]
    )
    return non_empty_df.filter(~F.col("line").eqNullSafe(F.col("header"))).drop(
        "header"
    )


def parse_header_names(header: Column) -> Column:
    """Return the lowercased header names, or null if any is misquoted, empty or duplicated."""
    fields = csv_fields.split_fields(F.lower(header))
    names = F.transform(fields, lambda name: F.replace(name, F.lit('""'), F.lit('"')))
    return F.when(F.array_except(names, F.array(F.lit(""))) == names, names)


def parse_lines(
    lines_df: DataFrame, schema: StructType, header_names: Column | None = None
) -> DataFrame:
    """Parse `line` by position into the schema's columns, and add `reason` and `bad_column`.

    `reason` is null for a well-formed line, otherwise 'quoting', 'field_count' or 'bad_number'.
    For 'bad_number', `bad_column` names the first invalid column. Rejected lines get null values.

    If `header_names` is given (see `parse_header_names`), columns are matched by name instead,
    ignoring case. Missing columns are null, and an invalid header gives the reason 'header'.
    """
    check_name_collisions(lines_df, [*schema.names, "reason", "bad_column"])
    value_exprs, error_exprs = [], []
    for position, field in enumerate(schema):
        field_sql = f"get(_fields, {position})"
        value_exprs.append(
            f"{csv_fields.field_value_sql(field_sql, field.dataType)} AS {quote_identifier(field.name)}"
        )
        if not isinstance(field.dataType, StringType):
            is_valid_sql = f"coalesce({field_sql}, '') = '' OR {csv_fields.matches_type_sql(field_sql, field.dataType)}"
            error_exprs.append(f"if({is_valid_sql}, NULL, {sql_literal(field.name)})")
    line = F.col("line")
    n_fields = len(schema)
    is_fast_path = csv_fields.is_fast_path_line(F.col("line"), schema)
    ordered_fields = F.col("_split")
    has_invalid_header = F.lit(False)
    if header_names is not None:
        expected_names = F.transform(
            array_literal(schema.names, "string"), lambda name: F.lower(name)
        )
        ordered_fields = F.transform(
            expected_names,
            lambda name: F.get(
                "_split", F.array_position(header_names, name).cast("int") - 1
            ),
        )
        n_fields = F.array_size(header_names)
        is_fast_path = header_names.eqNullSafe(expected_names) & is_fast_path
        has_invalid_header = header_names.isNull()
    field_count_matches = F.array_size("_split") == n_fields
    first_bad_column = F.expr(
        f"string(get(array_compact(array({', '.join(error_exprs)})), 0))"
    )
    reason = (
        F.when(F.col("_plain"), None)
        .when(has_invalid_header, "header")
        .when(F.isnull("_split"), "quoting")
        .when(~field_count_matches, "field_count")
        .when(F.isnotnull("bad_column"), "bad_number")
    )
    parsed_row = F.when(
        F.col("_plain"), csv_fields.parse_fast_path_line(line, schema)
    ).when(F.isnull("reason"), F.expr(f"struct({', '.join(value_exprs)})"))
    # Only the few lines that miss the fast path are parsed field by field.
    flagged_df = with_column_evaluated_once(lines_df, "_plain", is_fast_path)
    fields = F.when(~F.col("_plain"), csv_fields.split_fields(line))
    return (
        with_column_evaluated_once(flagged_df, "_split", fields)
        .withColumn("_fields", F.when(F.isnotnull("_split"), ordered_fields))
        .withColumn("bad_column", F.when(field_count_matches, first_bad_column))
        .withColumn("reason", reason)
        .withColumn("_row", parsed_row)
        .selectExpr("* EXCEPT (_plain, _split, _fields, _row)", "_row.*")
    )


def infer_types(lines_df: DataFrame, headers_df: DataFrame, file_col: str) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, with value and null counts.

    Ignores lines whose field count differs from the header's. Empty columns default to string.
    """
    header_fields = csv_fields.split_fields(F.nullif("header", F.lit("")))
    split_df = with_column_evaluated_once(
        filter_data_lines(
            lines_df,
            headers_df.withColumn("width", F.array_size(header_fields)),
            file_col,
        ),
        "fields",
        csv_fields.split_fields(F.col("line")),
    )
    column_stats_df = (
        split_df.filter(F.array_size("fields") == F.col("width"))
        .select(file_col, F.posexplode("fields").alias("column_no", "field"))
        .groupBy(file_col, "column_no")
        .agg(
            F.max(F.expr(csv_fields.narrowest_type_sql("field"))).alias("type_no"),
            F.count_if(F.col("field") != "").alias("n_values"),
            F.count_if(F.col("field") == "").alias("n_nulls"),
        )
    )
    type_names = array_literal(
        [dtype.simpleString() for dtype in csv_fields.INFERRED_TYPES], "string"
    )
    return (
        headers_df.select(
            file_col, F.posexplode(header_fields).alias("column_no", "name")
        )
        .join(column_stats_df, [file_col, "column_no"], "left")
        .select(
            file_col,
            "column_no",
            F.expr(csv_fields.field_value_sql("name", StringType())).alias(
                "column_name"
            ),
            F.get(type_names, "type_no").alias("inferred_type"),
            "n_values",
            "n_nulls",
        )
        .fillna(
            {"column_name": "", "inferred_type": "string", "n_values": 0, "n_nulls": 0}
        )
    )


def infer_schema(
    lines_df: DataFrame, headers_df: DataFrame, file_col: str
) -> StructType:
    """Infer a merged schema, widening each column's type to fit all files.

    Each column takes its most common casing and position. Columns found in few files come last.
    """
    types_by_name = {dtype.simpleString(): dtype for dtype in csv_fields.INFERRED_TYPES}
    type_rank = F.array_position(
        array_literal(types_by_name, "string"), F.col("inferred_type")
    )
    columns = (
        infer_types(
            lines_df,
            headers_df.filter(parse_header_names(F.col("header")).isNotNull()),
            file_col,
        )
        .groupBy(F.lower("column_name"))
        .agg(
            F.count("*").alias("n_files"),
            F.mode("column_no", deterministic=True).alias("place"),
            F.mode("column_name", deterministic=True).alias("name"),
            F.max_by("inferred_type", F.struct(F.col("n_values") > 0, type_rank)).alias(
                "kind"
            ),
        )
        .collect()
    )
    if not columns:
        raise ValueError("the files have no header to take column names from")
    max_files = max(column.n_files for column in columns)
    columns.sort(
        key=lambda column: (2 * column.n_files <= max_files, column.place, column.name)
    )
    return StructType(
        [StructField(column.name, types_by_name[column.kind]) for column in columns]
    )
