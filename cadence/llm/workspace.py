"""Working tables of one operator run, in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.storage import shared_root

#: Rows of a few numbers or words that may be sent to every executor.
SENT_ROWS = 1_000_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a stored table of up to ``SENT_ROWS`` rows; a larger one is joined as Spark sees fit."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


class Workspace:
    """Writes intermediate results once, so that a lost executor costs a re-read.

    ``store`` keeps a table for the run; ``finish`` keeps the result and removes
    the tables that this run stored.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(path)
        # Spark frees the shuffle files of a finished step once the driver drops its plan.
        self.spark._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove one table that ``store`` wrote."""
        self._remove(f"{self.root}/{name}")

    def finish(self, df: DataFrame) -> DataFrame:
        result = self._write(df, f"{self.root}-result")
        self._remove(self.root)
        return result

    def _remove(self, path: str) -> None:
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
