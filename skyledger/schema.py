"""Column names and Spark schemas of the flight record and its message feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of a flight line, in file order, as our column names.
FLIGHT_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week",
    "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "carrier", "flight_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time",
    "arr_delay", "dep_delay",
    "origin", "dest", "distance", "cancelled",
]

# The header line of the flight CSV files, field names in file order.
CSV_HEADER = (
    "Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,"
    "UniqueCarrier,FlightNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,"
    "DepDelay,Origin,Dest,Distance,Cancelled"
)

_INT = T.IntegerType()
_DBL = T.DoubleType()
_STR = T.StringType()

FLIGHT_TYPES = {
    "year": _INT, "month": _INT, "day_of_month": _INT, "day_of_week": _INT,
    "dep_time": _DBL, "crs_dep_time": _INT, "arr_time": _DBL, "crs_arr_time": _INT,
    "carrier": _STR, "flight_num": _INT,
    "actual_elapsed_time": _DBL, "crs_elapsed_time": _DBL, "air_time": _DBL,
    "arr_delay": _DBL, "dep_delay": _DBL,
    "origin": _STR, "dest": _STR, "distance": _INT, "cancelled": _INT,
}

FLIGHT_SCHEMA = T.StructType([T.StructField(c, FLIGHT_TYPES[c], True) for c in FLIGHT_COLUMNS])

# Flight rows read from a feed keep the identifying message offset in front.
PARSED_FLIGHT_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType(), True)] + list(FLIGHT_SCHEMA.fields)
)

# One row per message received from the flight topic.
FEED_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("msg_partition", T.IntegerType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
])

# A text folder read line by line.
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

STRING_FLIGHT_COLUMNS = [c for c in FLIGHT_COLUMNS if FLIGHT_TYPES[c] == _STR]
