"""Where jobs keep intermediate and output tables.

Long chains (clean, then fit statistics, then apply them) would re-run their
whole lineage for each statistic. ``materialize`` cuts the lineage with a
reliable checkpoint in the cluster's shared ``spark.checkpoint.dir`` so a lost
executor never forces a recomputation from the raw files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a shared checkpoint folder the rows are written there as Parquet
    (one job; it survives executor loss, and later passes read only the
    columns they need). Without one the rows are persisted to memory and
    disk; a lost block is then recomputed from its lineage.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base:
        path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}.parquet"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.count()  # computes it now, so that counts observed on the way are there
    return held


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables under the shared checkpoint folder.

    In local mode without a checkpoint folder a temporary folder is used; on a
    cluster a shared folder is required.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="curato-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
