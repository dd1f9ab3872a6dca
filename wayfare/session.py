"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# row_number() <= k filters are planned as a partial top-k before the shuffle
# only while k stays under this threshold; the class cap keeps 1,299 rows.
WINDOW_GROUP_LIMIT = 5000

# Bytes of a file or of shuffled rows that one task takes. Log lines grow about
# tenfold when unpacked and hashed, so Spark's defaults of 128 and 64 MB would
# let a task's memory grow with the log to gigabytes.
TASK_INPUT = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' results depend on.

    Dates are turned into epoch values in UTC, and the per-class cap relies on
    Spark's partial window group limit, whose threshold defaults to 1,000.
    Adaptive execution is kept on so that skewed joins and tiny shuffles are
    re-planned at run time. Tasks take little input each, unless the session
    sets their sizes itself.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for name, size in TASK_INPUT.items():
        if conf.get(name, None) is None:
            conf.set(name, size)
    current = int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if current < WINDOW_GROUP_LIMIT:
        conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(WINDOW_GROUP_LIMIT))
    return spark


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as soon as it ends.

    For steps that each leave a checkpoint: without this the files of all steps
    stay on the executors' disks until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In
    local mode, where it may be unset, a fresh temporary folder is created
    and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="wayfare-")
        log.warning("spark.checkpoint.dir is unset; using %s in local mode", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for one job's tables under the shared root.

    Jobs reading the same source folder share a location, so reruns find and
    update their earlier tables (streaming checkpoints included); other
    sources and other releases of the package never mix with them.
    """
    from wayfare import __version__

    base = f"{shared_root(spark)}/wayfare/{__version__}/{job}"
    if source is None:
        return base
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{digest}"


def run_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A new folder in the job's folder, so that a later run leaves this one's
    tables alone. Runs are kept until someone deletes their folders."""
    return f"{job_dir(spark, job, source)}/run={uuid.uuid4().hex}"
