"""Where jobs write: a folder under the cluster's shared checkpoint directory.

Exports, typed tables and lineage checkpoints must live on storage every executor
(and a restarted driver) can reach, never on one machine's local disk. The cluster
names that storage in ``spark.checkpoint.dir``; jobs read it from the session.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

_OUTPUT_SUBDIR = "stationlab"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory), with no trailing slash."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when the context has none."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session has no local context; its server's settings apply.
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/{_OUTPUT_SUBDIR}/_lineage")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's output under the shared folder."""
    return "/".join([shared_dir(spark), _OUTPUT_SUBDIR, *parts])


PUBLISHED = "path string, inputs string, at timestamp"


def publish(spark: SparkSession, path: str, inputs: str) -> None:
    """Name ``path``, a finished run's folder, as its job's latest result. ``inputs`` tells
    what it was made from. Written last, so a run that stops halfway is never taken for one."""
    row = spark.createDataFrame([(path, inputs)], "path string, inputs string")
    log = f"{path.rsplit('/', 1)[0]}/published"
    row.withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").json(log)


def last_published(spark: SparkSession, job_folder: str) -> Row | None:
    """The latest published run of a job (``path, inputs``), or None before the first."""
    try:
        runs = spark.read.schema(PUBLISHED).json(f"{job_folder}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return runs.orderBy(F.desc("at"), F.desc("path")).first()
