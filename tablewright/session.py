"""Session settings and shared working folders.

Jobs that write files (tables, partitioned datasets, stream checkpoints) place them
under one shared base folder taken from the session: ``spark.checkpoint.dir`` when the
cluster names one, and on a single machine else the SQL warehouse folder. Every run gets its own sub-folder, so
concurrent or repeated runs never collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_wall_clock_utc(spark: SparkSession) -> None:
    """Interpret zone-less feed timestamps as UTC wall-clock times.

    The service-call feed stores local times without a zone. Parsing them in UTC keeps
    every parsed value equal to the text's wall-clock reading and makes differences
    between two times free of daylight-saving jumps.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_base_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. Only where all runs on one machine does
    the SQL warehouse folder take its place: by default it lies on the driver's own disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the session's folder when set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = shared_base_dir(spark)
    sc.setCheckpointDir(f"{base}/rdd-checkpoints")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared base for one run of a job."""
    return f"{shared_base_dir(spark)}/tablewright/{name}/run-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``calls_3f2a9c1d``."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"
