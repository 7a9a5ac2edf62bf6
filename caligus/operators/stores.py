"""Append-only stores: Parquet tables that successive runs add to.

A run appends only rows that aren't stored yet, by key or contents, so replaying a batch adds
nothing and new data is never dropped, whatever the batch is called. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None before the first run. Any other failure to read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no rows in it yet
            return None
        raise


def append(df: DataFrame, path: str, batch_id: str) -> None:
    """Append all rows, with the batch's name and the time of writing."""
    df = df.withColumn("written_at", F.current_timestamp()).withColumn("batch_id", F.lit(batch_id))
    df.write.mode("append").partitionBy("batch_id").parquet(path)


def append_new(df: DataFrame, path: str, batch_id: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose key isn't stored."""
    stored = read_store(df.sparkSession, path)
    if stored is not None:
        same = F.lit(True)
        known = stored.select(*(F.col(k).alias(f"stored_{k}") for k in keys)).distinct()
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"stored_{k}"))
        df = df.join(known, same, "left_anti")
    append(df, path, batch_id)
