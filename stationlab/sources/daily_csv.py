"""The yearly observation files: headerless gzip CSV, one per year (``daily/YYYY.csv.gz``).

They are read with the fixed eight-field schema and no inference (inference would scan
the data twice and guess types the dirty rows break). Every field is read as text and
typed later, so a malformed date or value becomes NULL instead of failing the job. Each
gzip file is one split; the archive's many yearly files are what parallelises the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.schemas import DAILY_CSV


def _file_names(years: Iterable[int] | None) -> str:
    """A pattern for the names of all yearly files, or only those of ``years``."""
    if years is None:
        return "*.csv.gz"
    return "{" + ",".join(str(int(y)) for y in sorted(set(years))) + "}.csv.gz"


def read_daily_csv(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Raw observation rows from the yearly files, with the file they came in
    (``daily/YYYY.csv.gz``) and the file's modification time as the landing time.

    Choosing ``years`` by file name leaves the other files unopened, which no date filter
    can do on CSV; a year without a file adds nothing. Text keeps its blanks and quotes, and
    an empty field is NULL whether quoted or not."""
    return (
        spark.read.schema(DAILY_CSV)
        .option("header", False)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("pathGlobFilter", _file_names(years))
        .csv(f"{root.rstrip('/')}/daily")
        .select(
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in DAILY_CSV.fieldNames()],
            F.regexp_extract(F.col("_metadata.file_path"), r"(daily/[^/]+)$", 1).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
        )
    )
