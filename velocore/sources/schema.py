"""The fixed schemas of the trip tables, defined once.

Trip exports are positional: sixteen fields in this order, no header.  The
hourly feed adds the delivered file's name and the time it landed.
"""

from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen trip fields, in file order, with their types.
TRIP_SCHEMA = StructType(
    [
        StructField("start_time", StringType()),
        StructField("stop_time", StringType()),
        StructField("trip_duration", IntegerType()),
        StructField("start_station_id", IntegerType()),
        StructField("start_station_name", StringType()),
        StructField("start_station_latitude", FloatType()),
        StructField("start_station_longitude", FloatType()),
        StructField("stop_station_id", IntegerType()),
        StructField("stop_station_name", StringType()),
        StructField("stop_station_latitude", FloatType()),
        StructField("stop_station_longitude", FloatType()),
        StructField("bike_id", IntegerType()),
        StructField("user_type", StringType()),
        StructField("birth_year", IntegerType()),
        StructField("gender", IntegerType()),
        StructField("trip_id", LongType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

FEED_SCHEMA = StructType(
    TRIP_SCHEMA.fields
    + [
        StructField("feed_file", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Stored printed results of batch jobs, one row per printed line.
BATCH_OUTPUT_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("side", StringType()),
        StructField("job", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# Stored busy-station stream transcripts, one row per printed row.
STREAM_OUTPUT_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("side", StringType()),
        StructField("batch_id", IntegerType()),
        StructField("line_no", IntegerType()),
        StructField("start_station_name", StringType()),
        StructField("num_departures", LongType()),
    ]
)

# Columns whose text must parse as a number for a CSV line to be good.
TRIP_NUMERIC_COLUMNS = [
    f.name for f in TRIP_SCHEMA.fields if not isinstance(f.dataType, (StringType, BooleanType))
]
