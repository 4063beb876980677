"""Session settings and the shared storage location for intermediate tables.

Jobs that cut lineage or keep state (streaming checkpoints, stored tables)
write below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so work written there survives the loss of
any one of them.  The library never invents a machine-local fallback.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings recommended for the exposure jobs.  Adaptive execution re-plans
# joins from runtime sizes (broadcasting a side only once it is measured to be
# small), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "airgrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, plus any given overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Raises when the session names none, since a folder local to one machine
    would not survive the loss of that machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder below the shared folder that holds all runs of job ``name``."""
    return f"{shared_dir(spark)}/airgrid/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` below the shared folder."""
    return f"{job_dir(spark, name)}/run-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the stored copy.

    Used where one intermediate table feeds several branches of a plan (the
    sensor-month sums feed both the tier choice and the pooling), so the raw
    input is scanned once.  A reliable checkpoint survives executor loss.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
