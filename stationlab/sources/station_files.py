"""The archive by station: one compressed CSV file for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.sources import sinks

COLUMNS = ("station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time")
TYPES = (
    "station_id string, obs_date date, element string, value int, m_flag string, q_flag string, s_flag string, obs_time string"
)


def write_station_files(current: DataFrame, root: str) -> DataFrame:
    """Write every station's rows of the ``current`` table to a gzip CSV file of its own under
    ``root``, by day and element, and return a manifest read from the files: ``station_id, file,
    rows, first_date, last_date``.

    A station is sorted within one task and written as it streams by. Its folder is named for
    the ID and a hash of it, so IDs that differ in case alone stay apart on any store. NULL and
    empty text are told apart as in all exports; ``sinks.read_csv`` reads the files."""
    readable = F.regexp_replace("station_id", "[^A-Za-z0-9]", "_")
    folder = F.concat(readable, F.lit("-"), F.lower(F.hex(F.xxhash64("station_id"))))
    rows = current.select(*COLUMNS, folder.alias("station")).repartition("station_id")
    ordered = rows.sortWithinPartitions("station", "station_id", "obs_date", "element")
    ordered.write.partitionBy("station").options(**sinks.CSV_OPTIONS, header=True, compression="gzip").csv(root)
    written = current.sparkSession.read.schema(TYPES).options(**sinks.CSV_OPTIONS, header=True).csv(root)
    return written.groupBy("station_id", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")
    )
