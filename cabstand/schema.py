"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def fields(**column_types: DataType) -> list[StructField]:
    """Build nullable struct fields in argument order."""
    return [StructField(name, data_type) for name, data_type in column_types.items()]


# The columns of a monthly trip file, in file order.
TRIP_SCHEMA = StructType(
    fields(
        vendorid=LongType(),
        tpep_pickup_datetime=TimestampNTZType(),
        tpep_dropoff_datetime=TimestampNTZType(),
        passenger_count=DoubleType(),
        trip_distance=DoubleType(),
        ratecodeid=DoubleType(),
        store_and_fwd_flag=StringType(),
        pulocationid=LongType(),
        dolocationid=LongType(),
        payment_type=LongType(),
        fare_amount=DoubleType(),
        extra=DoubleType(),
        mta_tax=DoubleType(),
        tip_amount=DoubleType(),
        tolls_amount=DoubleType(),
        improvement_surcharge=DoubleType(),
        total_amount=DoubleType(),
        congestion_surcharge=DoubleType(),
        airport_fee=DoubleType(),
    )
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# The columns of the zone lookup, in file order.
ZONE_SCHEMA = StructType(
    fields(
        locationid=LongType(),
        borough=StringType(),
        zone=StringType(),
        service_zone=StringType(),
    )
)
ZONE_COLUMNS = tuple(ZONE_SCHEMA.names)

FEED_SCHEMA = StructType(
    fields(
        message_id=LongType(),
        ride_id=LongType(),
        sent_at=TimestampNTZType(),
        withdrawn=BooleanType(),
    )
    + TRIP_SCHEMA.fields
)
ISSUE_SCHEMA = StructType(
    TRIP_SCHEMA.fields + fields(file_month=DateType(), issue_no=IntegerType())
)

TABLE_SCHEMAS = {
    "trips": StructType(TRIP_SCHEMA.fields + fields(file_month=DateType())),
    "zones": ZONE_SCHEMA,
    "zone_lines": StructType(
        fields(line_id=LongType(), edition=DateType(), raw_line=StringType())
    ),
    "trip_lines": StructType(
        fields(line_id=LongType(), file_name=StringType(), raw_line=StringType())
    ),
    "trip_reissues": ISSUE_SCHEMA,
    "trip_feed": FEED_SCHEMA,
}

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEY = ("pulocationid", "dolocationid")

# Identifies one vendor's records in one monthly file. A null vendor is a valid key value.
DELIVERY_KEY = ("file_month", "vendorid")

# Best-effort natural key for a ride, since the table has no primary key.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEY)

# Measures that must be non-negative to pass cleaning, in validation order.
MEASURES = (
    "tip_amount",
    "tolls_amount",
    "trip_distance",
    "total_amount",
    "passenger_count",
    "fare_amount",
)

# Measures whose full distribution is monitored.
CONTINUOUS_MEASURES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")

# Charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Columns that are all null together in incomplete records.
OPTIONAL_COLUMNS = (
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
)
