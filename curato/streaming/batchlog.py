"""Append-only tables written one micro-batch at a time, safe to restart.

A streaming query that writes with ``foreachBatch`` may write a batch twice
when it stops after the write but before its offsets are committed. Each
write therefore goes to its own folder ``batch_id=N/attempt=<id>``; a
failed write leaves no visible data files (files appear on job commit), and
readers keep exactly one complete attempt per batch. Nothing is deleted or
overwritten, so a restart never loses or double-counts a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchLog:
    """A table at ``path`` made of per-batch parts."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
        # An empty part before any batch, so the table always exists to read.
        self.write(spark.createDataFrame([], self.schema), -1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)

    def _all(self) -> DataFrame:
        full = StructType([*self.schema.fields]).add("batch_id", "long").add("attempt", "string")
        df = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        first_attempt = df.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        return df.join(F.broadcast(first_attempt), ["batch_id", "attempt"], "left_semi")

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of every committed batch, or of the batches before ``before``."""
        df = self._all()
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("attempt")
