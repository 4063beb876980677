"""Reading tables by name and checking that required columns are present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS = "hourly_readings"
GAZETTEER = "zip_gazetteer"
REQUESTS = "exposure_requests"
SERVED = "exposure_monthly"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Select the named columns, cast to their declared types where given.

    Raises ``ValueError`` naming every missing column.  Casts use ``try_cast``,
    so a value that does not parse becomes null instead of failing the job.
    """
    names = list(columns)
    present = set(df.columns)
    missing = [c for c in names if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    if isinstance(columns, dict):
        return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in columns.items()])
    return df.select(*names)
