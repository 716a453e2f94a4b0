"""Small flight tables built inside the tests."""

from __future__ import annotations

from skyledger.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, FLIGHT_TYPES
from pyspark.sql import types as T

# Ten made-up flights with known answers; the tenth field is the flight number.
TEN_FLIGHTS = """\
2008,3,4,2,900,855,1000,950,X1,1,60,55,40,10,5,AAA,BBB,300,0
2008,3,4,2,1200,1201,1258,1300,X2,2,58,59,40,-1.7,-1.7,AAA,BBB,300,0
2008,3,6,4,1200,1157,1304,1300,X1,3,64,63,45,4,3,BBB,CCC,350,0
2008,3,6,4,1500,1440,,1600,ZZ (1),4,,80,,,20,BBB,AAA,300,0
2008,2,28,4,1800,1805,1851,1900,X2,5,51,55,40,-9,-5,BBB,CCC,350,0
2008,3,1,6,700,700,802,800,X1,6,62,60,45,2,0,CCC,AAA,400,0
2008,3,3,1,1300,1254,1407,1400,X1,7,67,66,50,7,6,AAA,DDD,450,0
2008,3,4,2,,1000,,1100,X2,8,,60,,,,AAA,BBB,300,1
2008,3,5,3,1008,1000,1108,1100,ZZ (1),9,60,60,40,8,8,AAA,AAA,0,0
2008,3,5,3,1400,1400,1508,1500,X3,10,68,60,40,8,0,EEE,CCC,500,0
"""


def _value(text: str, kind):
    if text == "":
        return None
    if isinstance(kind, T.IntegerType):
        return int(float(text))
    if isinstance(kind, T.DoubleType):
        return float(text)
    return text


def flight_rows(text: str):
    rows = []
    for line in text.strip().splitlines():
        fields = line.split(",")
        rows.append(tuple(_value(f, FLIGHT_TYPES[c]) for f, c in zip(fields, FLIGHT_COLUMNS)))
    return rows


def ten_flights(spark):
    return spark.createDataFrame(flight_rows(TEN_FLIGHTS), FLIGHT_SCHEMA)
