"""The archive as files: catalogs, sizes and block reports, plus side inputs read
from files (lookup CSVs and GeoJSON map features)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.schemas import HDFS_BLOCK_BYTES

_YEAR_FILE = r"^([0-9]{4})\.csv\.gz$"


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """``path, bytes, modified_at`` of every file under ``root``, without reading contents.

    The binary-file source lists files through the file system API; selecting only
    metadata columns leaves the content unread. Spark's file sources skip zero-byte
    files, so empty markers (``_SUCCESS``, an empty ``.tmp``) do not appear here; a
    listing table produced by the storage layer (as ``archive_files``) keeps them.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def file_catalog(files: DataFrame, root_name: str = "archive") -> DataFrame:
    """Dataset, file name, year and size per file of a listing.

    ``path`` is relative to the archive, starting with ``root_name``. The dataset is the
    path part after the root (for a top-level file, the file name itself); the year is
    set only for yearly ``YYYY.csv.gz`` files.
    """
    parts = F.split(F.col("path"), "/")
    file_name = F.element_at(parts, -1)
    root_at = F.array_position(parts, root_name)
    dataset = F.when(root_at > 0, F.element_at(parts, (root_at + 1).cast("int")))
    year_text = F.regexp_extract(file_name, _YEAR_FILE, 1)
    return files.select(
        "path",
        dataset.alias("dataset"),
        file_name.alias("file_name"),
        F.when(year_text != "", year_text.cast("int")).alias("year"),
        "bytes",
    )


def dataset_footprint(catalog: DataFrame) -> DataFrame:
    """Files, total bytes and year range per dataset of a catalog."""
    return catalog.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def file_block_report(files: DataFrame, block_bytes: int = HDFS_BLOCK_BYTES) -> DataFrame:
    """Storage blocks each file spans and their mean size, rounded down.

    An empty file spans no block and has no mean size.
    """
    bytes_ = F.col("bytes").cast("long")
    blocks = F.call_function("div", bytes_ + F.lit(block_bytes - 1), F.lit(block_bytes))
    return files.select(
        "path",
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        blocks.cast("long").alias("blocks"),
        F.when(blocks > 0, F.call_function("div", bytes_, blocks)).cast("long").alias(
            "avg_block_bytes"
        ),
    )


def read_positional_csv(
    spark: SparkSession, path: str, names: list[str], header: bool = True
) -> DataFrame:
    """Read a CSV and keep its leading columns by position, under the given names.

    Lookup files carry more columns than a job needs and name them inconsistently; the
    position is what is stable. All columns are read as text, kept as it stands; an empty
    field is NULL whether quoted or not.
    """
    raw = spark.read.options(header=header, inferSchema=False, escape='"', multiLine=True).csv(path)
    by_position = raw.toDF(*map(str, range(len(raw.columns))))
    return by_position.select(*[F.nullif(F.col(str(i)), F.lit("")).alias(n) for i, n in enumerate(names)])


FEATURE_COLLECTION = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField(
                            "properties",
                            T.StructType([T.StructField("name", T.StringType())]),
                        ),
                        # Polygons and multipolygons nest to different depths; as a
                        # string the geometry is kept as its JSON text for either.
                        T.StructField("geometry", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """``feature_id, feature_name, geometry`` from a GeoJSON FeatureCollection file."""
    doc = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).json(path)
    return doc.select(F.inline("features")).select(
        F.col("id").alias("feature_id"),
        F.col("properties.name").alias("feature_name"),
        "geometry",
    )
