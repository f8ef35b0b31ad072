"""Schemas, element vocabulary and fixed-width layouts of the archive."""

from __future__ import annotations

from pyspark.sql import types as T

# The five core elements of the archive, in their usual order.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# Elements that count as temperature when profiling a station.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")

# Columns of a raw observation row, as the yearly CSV files deliver them (all text,
# plus the file it came in and when it landed).
RAW_OBSERVATION_COLUMNS = (
    "station_id",
    "obs_date",
    "element",
    "value",
    "m_flag",
    "q_flag",
    "s_flag",
    "obs_time",
    "source_file",
    "loaded_at",
)

RAW_OBSERVATIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_OBSERVATION_COLUMNS[:-1]]
    + [T.StructField("loaded_at", T.TimestampType())]
)

# The eight positional fields of a headerless yearly CSV file.
DAILY_CSV = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

TYPED_OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("gsn_flag", T.StringType()),
        T.StructField("hcn_crn_flag", T.StringType()),
        T.StructField("wmo_id", T.StringType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("element", T.StringType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("last_year", T.IntegerType()),
    ]
)

# Fixed-width layouts: (field, type, 1-based start, width). The countries and states
# files put a two-letter code in columns 1-2 and a name of up to 47 characters from
# column 4. The stations and inventory layouts follow the archive's documented
# column positions.
COUNTRY_LAYOUT = (
    ("country_code", "string", 1, 2),
    ("country_name", "string", 4, 47),
)

STATE_LAYOUT = (
    ("state_code", "string", 1, 2),
    ("state_name", "string", 4, 47),
)

STATION_LAYOUT = (
    ("station_id", "string", 1, 11),
    ("latitude", "double", 13, 8),
    ("longitude", "double", 22, 9),
    ("elevation", "double", 32, 6),
    ("state_code", "string", 39, 2),
    ("station_name", "string", 42, 30),
    ("gsn_flag", "string", 73, 3),
    ("hcn_crn_flag", "string", 77, 3),
    ("wmo_id", "string", 81, 5),
)

INVENTORY_LAYOUT = (
    ("station_id", "string", 1, 11),
    ("latitude", "double", 13, 8),
    ("longitude", "double", 22, 9),
    ("element", "string", 32, 4),
    ("first_year", "int", 37, 4),
    ("last_year", "int", 42, 4),
)

# Mean Earth radius used by every great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Default HDFS block size, used to report how many blocks an archive file spans.
HDFS_BLOCK_BYTES = 134217728
