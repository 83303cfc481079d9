"""Tables stored in buckets by key, which later joins read in place instead of shuffling them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def bucketed_table(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> str:
    """Name of the table at ``path``, with ``columns`` and in ``buckets`` by ``key``; made if it is not there.

    The name is that of the folder, so every session finds the same files under it.
    """
    name = "buckets_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
        f" CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def add_rows(rows: DataFrame, name: str, key: str, buckets: int) -> None:
    """Append ``rows``; each bucket gets one file."""
    columns = rows.sparkSession.table(name).columns
    rows.select(*columns).repartition(buckets, key).write.insertInto(name)
    rows.sparkSession.catalog.refreshTable(name)
