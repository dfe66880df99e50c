"""Column names and schemas of the booking tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def types_of(schema: StructType) -> dict[str, DataType]:
    """Map each field name to its data type; the inverse of `struct_of`."""
    return {field.name: field.dataType for field in schema}


KEY = "booking_id"
STATUS = "booking_status"
PRICE = "avg_price_per_room"
CANCELLATIONS = "no_of_previous_cancellations"
WEEK_NIGHTS = "no_of_week_nights"
WEEKEND_NIGHTS = "no_of_weekend_nights"
NIGHTS = "no_of_nights"
PREDICTED_STATUS = "predicted_booking_status"

STORED_FEATURES = (CANCELLATIONS, PRICE)
LOAD_COLUMNS = ("row_id", "update_timestamp_utc", "load_id")

# Class label for each of the two valid booking statuses.
LABELS = {"Not_Canceled": 0, "Canceled": 1}

# Maps table columns to JSON request field names where the two differ.
REQUEST_NAMES = {KEY: "Booking_ID"}

BOOKING_SCHEMA = struct_of(
    booking_id=STRING,
    no_of_adults=INT,
    no_of_children=INT,
    no_of_weekend_nights=INT,
    no_of_week_nights=INT,
    type_of_meal_plan=STRING,
    required_car_parking_space=INT,
    room_type_reserved=STRING,
    lead_time=INT,
    arrival_year=INT,
    arrival_month=INT,
    arrival_date=INT,
    market_segment_type=STRING,
    repeated_guest=INT,
    no_of_previous_cancellations=INT,
    no_of_previous_bookings_not_canceled=INT,
    avg_price_per_room=DOUBLE,
    no_of_special_requests=INT,
    booking_status=STRING,
)

REQUEST_FIELDS = StructType([field for field in BOOKING_SCHEMA if field.name != STATUS])

LOADED_BOOKING_SCHEMA = struct_of(
    row_id=BIGINT,
    **types_of(BOOKING_SCHEMA),
    update_timestamp_utc=TIMESTAMP,
    load_id=BIGINT
)

EXPORT_LINE_SCHEMA = struct_of(
    file_name=STRING, line_no=BIGINT, line=STRING, delivered_at=TIMESTAMP
)

FEATURE_ROW_SCHEMA = struct_of(
    booking_id=STRING, no_of_previous_cancellations=INT, avg_price_per_room=FLOAT
)

FEATURE_CHANGE_SCHEMA = struct_of(
    change_id=BIGINT,
    booking_id=STRING,
    change_type=STRING,
    no_of_previous_cancellations=INT,
    avg_price_per_room=FLOAT,
    committed_at=TIMESTAMP,
    delivered_at=TIMESTAMP,
)

PREDICTION_ROW_SCHEMA = struct_of(
    booking_id=STRING,
    no_of_weekend_nights=INT,
    no_of_week_nights=INT,
    no_of_previous_cancellations=INT,
    avg_price_per_room=DOUBLE,
    predicted_booking_status=INT,
)

REQUEST_LOG_SCHEMA = struct_of(
    request_id=BIGINT,
    caller=STRING,
    sent_at=TIMESTAMP,
    logged_at=TIMESTAMP,
    elapsed_ms=INT,
    body=STRING,
)

SLOT_SCHEMA = struct_of(
    feature=STRING, kind=STRING, category=STRING, mean=DOUBLE, scale=DOUBLE
)

NODE_SCHEMA = struct_of(
    slot=INT, threshold=DOUBLE, if_less=INT, if_not=INT, if_missing=INT, leaf=DOUBLE
)

MODEL_VERSION_SCHEMA = struct_of(
    model_key=STRING,
    eta=DOUBLE,
    n_estimators=INT,
    max_depth=INT,
    git_sha=STRING,
    branch=STRING,
    load_id=BIGINT,
    base_margin=DOUBLE,
    slots=ArrayType(SLOT_SCHEMA),
)

MODEL_TREE_SCHEMA = struct_of(
    model_key=STRING, tree_no=INT, nodes=ArrayType(NODE_SCHEMA)
)
