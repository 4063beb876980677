"""A served table that grows by whole runs.

Each run is written to a folder of its own and then published by one more row in a
small manifest, which appears at once.  Readers follow the manifest, so a run that
stops halfway is never seen, and earlier runs stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """The folders of all published runs."""
    try:
        return [f"{root}/{r['folder']}" for r in spark.read.schema("folder string").json(f"{root}/manifest").collect()]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def append_run(rows: DataFrame, root: str) -> None:
    """Write ``rows`` as a new run of the table at ``root`` and publish it."""
    folder = f"run-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{folder}")
    publish(rows.sparkSession, root, folder)


def publish(spark: SparkSession, root: str, folder: str) -> None:
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").json(f"{root}/manifest")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all published runs."""
    folders = published_runs(spark, root)
    if not folders:
        raise ValueError(f"no run was published in {root}")
    return spark.read.parquet(*folders)
