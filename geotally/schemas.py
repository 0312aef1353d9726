"""Declared schemas of the raw inputs and of the tables the jobs write.

Nothing is inferred: every reader binds columns by name to these types.
"""

from pyspark.sql import types as T

TRACE_LINES = T.StructType([
    T.StructField("user_dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

INTERACTION_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("time_stamp", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

REPORT_BODIES = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

GAZETTEER_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BORDER_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Headerless interchange files.
POINTS_CSV = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
])

INTERACTIONS_CSV = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("time_stamp", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

CITIES_CSV = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

INTERACTION_COLUMNS = ["user_id", "time_stamp", "duration", "latitude", "longitude"]
CITY_COLUMNS = ["name", "latitude", "longitude", "country"]
