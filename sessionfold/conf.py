"""Session settings the jobs rely on, and the shared work folder.

Jobs run with the session time zone at UTC (event times are UTC instants and
zoneless date-times are read as written), and with JSON parsing that keeps
the last of repeated object keys, as the message producers expect.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Repeated keys in a JSON object keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Pre-merge sessions inside each partition before the state shuffle, so a
    # key that publishes without pause does not send every event to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep AES keys out of plan strings and event logs.
    "spark.sql.redaction.string.regex": "(?i)aes_?(en|de)crypt\\(.*",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the SQL settings every job in this library assumes."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it. Only a local
    session without that setting gets a fresh temporary folder, which is then
    recorded as its checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="sessionfold-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = os.path.join(base, f"sessionfold-{name}-{uuid.uuid4().hex[:12]}")
    if path.startswith("file:"):
        return path
    os.makedirs(path, exist_ok=True) if "://" not in path else None
    return path
