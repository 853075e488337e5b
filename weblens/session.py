"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings the jobs are designed for; `build_session` applies them and a
# cluster deployment sets the same in its spark-defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName("weblens")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a fresh temporary folder,
    which is then registered as its checkpoint folder; on a cluster a missing
    setting is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="weblens-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/weblens/{job}/{uuid.uuid4().hex}"


@lru_cache(maxsize=1)
def _file_access(context: SparkContext) -> tuple[Any, Any]:
    """Hadoop's path class and settings, looked up once: every part of the name is a call to the JVM."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; an error if it exists, so of two writers only one succeeds."""
    new_path, settings = _file_access(spark.sparkContext)
    place = new_path(path)
    out = place.getFileSystem(settings).create(place, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
