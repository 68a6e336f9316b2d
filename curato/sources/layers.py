"""Named tables that later jobs find without computing them again.

A table is written whole into a folder of its own. Only then one row is added to
the store's log, which says where the newest version of each name lies. Readers
therefore never see a half-written table, and a run that stops early leaves the
old version in place. Older versions stay on disk until someone deletes them.
"""

from __future__ import annotations

import re
import time
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.sources.storage import output_dir

LOG = "name string, published long, folder string"


class LayerStore:
    """Published tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table, make it the newest version of its name, and return it as written."""
        folder = f"{name}/{uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        row = self.spark.createDataFrame([(name, time.time_ns(), folder)], LOG)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def folders(self) -> dict[str, str]:
        """The folder of the newest version of each published name."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/published")
            newest = log.groupBy("name").agg(F.max_by("folder", F.struct("published", "folder")).alias("folder"))
            return {row["name"]: f"{self.root}/{row['folder']}" for row in newest.collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def read(self, name: str) -> DataFrame:
        """The newest version of a table."""
        folders = self.folders()
        if name not in folders:
            raise KeyError(f"no table {name!r} is published under {self.root}")
        return self.spark.read.parquet(folders[name])


def layer_store(spark: SparkSession, data_dir: str) -> LayerStore:
    """The store for the tables made from a data folder, the same one for every job that shares ``spark.checkpoint.dir``."""
    name = re.sub(r"\W+", "-", data_dir).strip("-")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return LayerStore(spark, f"{shared.rstrip('/')}/layers/{name}" if shared else f"{output_dir(spark, 'layers')}/{name}")
