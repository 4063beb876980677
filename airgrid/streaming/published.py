"""Tables that streaming jobs publish batch by batch.

Each micro-batch is written to its own folder, ``batch_id=<n>``.  Spark adds the
``_SUCCESS`` file last, and readers follow only folders that have it, so they see a
batch as a whole or not at all.  A batch replayed after a failure replaces its folder:
it has to run again even if it was finished, since a stateful stream rebuilds its state
that way.  Together with the stream's checkpoint (which records
the files each batch read), this makes every batch's effect exactly-once.

Keyed tables are merged on reading.  So that reads don't grow with every batch,
the merged table is stored after every few batches, as ``merged/batch_id=<n>``, and
readers take the newest of these and the batches after it.  Older folders are not read any
more, but stay for readers that have begun on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH_COLUMN = "batch_id"
# A keyed table is stored anew once it has this many batches since the last time.
MERGE_AFTER = 10


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches below ``root`` that are written in full, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{BATCH_COLUMN}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def publish_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _read(spark: SparkSession, root: str, batches: list[int], schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields)).add(BATCH_COLUMN, LongType())
    if not batches:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*[batch_path(root, n) for n in batches])


def read_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest merged table and all batches after it, with their ``batch_id``."""
    merged = finished_batches(spark, f"{root}/merged")[-1:]
    recent = [n for n in finished_batches(spark, root) if not merged or n > merged[0]]
    rows = _read(spark, root, recent, schema)
    return _read(spark, f"{root}/merged", merged, schema).unionByName(rows) if merged else rows


def merge_batches(spark: SparkSession, root: str, schema: StructType, batch_id: int,
                  merge: Callable[[DataFrame], DataFrame], merge_after: int = MERGE_AFTER) -> None:
    """Store the table as of ``batch_id`` if enough batches came since the last time.

    ``merge`` reduces the rows of ``read_log`` to the current ones.
    """
    last = max(finished_batches(spark, f"{root}/merged"), default=-1)
    if batch_id - last >= merge_after:
        current = merge(read_log(spark, root, schema)).select(*schema.fieldNames())
        publish_batch(current, f"{root}/merged", batch_id)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key from the latest batch that published it (null keys equal)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (log.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
               .drop("__rank", BATCH_COLUMN))


def latest_batch_per_group(log: DataFrame, group: str) -> DataFrame:
    """All rows a group got in the latest batch that published it."""
    last = log.groupBy(group).agg(F.max(BATCH_COLUMN).alias("__last"))
    return (log.join(last, group).where(F.col(BATCH_COLUMN) == F.col("__last"))
               .drop("__last", BATCH_COLUMN))
