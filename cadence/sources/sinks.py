"""Writers for published tables, history logs and stored failures.

Every writer is idempotent for its unit of work: a table is replaced whole,
a history log is partitioned by run id and a run replaces only its own
partition (dynamic partition overwrite), and stored failures are replaced
whole per suite evaluation. A retried job therefore never doubles rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Replace the table at ``path`` and return it read back from storage.

    When ``name`` is given the table is also registered as a temporary view,
    so it can be queried by name with ``spark.sql``.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    if name:
        stored.createOrReplaceTempView(name)
    return stored


def write_run_partition(df: DataFrame, path: str, *keys: str) -> None:
    """Write rows partitioned by ``keys``, replacing only the runs present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except Exception as exc:  # reading a missing path is the only expected failure
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


def append_run(log: DataFrame, new_rows: DataFrame, path: str, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add one run's rows to a log and return the whole log.

    Only rows of own runs are stored at ``path``, partitioned by ``keys`` (the run's id
    first), so a retry replaces its own rows alone. The delivered ``log`` is read anew each
    time: rows delivered later appear, and those without a run id stay. A delivered row with
    the id of an own run gives way to it. Own rows are numbered after the largest delivered
    id, so no id occurs twice however the log grows.
    """
    spark = log.sparkSession
    run = keys[0]
    last = 0
    if table_exists(spark, path):
        stored = spark.read.schema(log.schema).parquet(path)
        others = stored.join(new_rows.select(*keys).distinct(), list(keys), "left_anti")
        last = others.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    # A run adds a few rows, one per metric or one verdict.
    number = F.row_number().over(Window.orderBy(order_col))
    write_run_partition(new_rows.withColumn("id", (F.lit(last) + number).cast("long")), path, *keys)
    own = read_partitioned(spark, path, log.schema)
    delivered = log.join(own.select(run).distinct(), run, "left_anti").select(*log.columns)
    largest = log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    return delivered.unionByName(own.withColumn("id", F.col("id") + F.lit(largest)))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a run-partitioned log back with its declared schema and column order.

    The schema is given explicitly so partition values are never re-typed by
    inference (a run id made of digits stays text).
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def store_failures(failures: DataFrame, path: str) -> DataFrame:
    """Replace the stored failing rows of a suite, partitioned by check id.

    The whole store is replaced, so a check that now passes loses the rows it
    had before; readers filtering on one check read one partition.
    """
    (
        failures.hint("rebalance", "check_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "zstd")
        .partitionBy("check_id")
        .parquet(path)
    )
    return read_partitioned(failures.sparkSession, path, failures.schema)
