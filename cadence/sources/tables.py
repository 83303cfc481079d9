"""Declared schemas of the input tables and readers that enforce them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_TRACKS_SCHEMA = StructType(
    [
        StructField("track_id", StringType()),
        StructField("track_name", StringType()),
        StructField("artist_name", StringType()),
        StructField("album_name", StringType()),
        StructField("genre", StringType()),
        StructField("release_date", StringType()),
        StructField("country", StringType()),
        StructField("label", StringType()),
        StructField("explicit", IntegerType()),
        StructField("energy", DoubleType()),
        StructField("danceability", DoubleType()),
        StructField("instrumentalness", DoubleType()),
        StructField("tempo", DoubleType()),
        StructField("loudness", DoubleType()),
        StructField("duration_ms", LongType()),
        StructField("key", IntegerType()),
        StructField("mode", IntegerType()),
        StructField("popularity", LongType()),
        StructField("stream_count", LongType()),
        StructField("_loaded_at", TimestampType()),
        StructField("_source_file", StringType()),
    ]
)

COUNTRY_SEED_SCHEMA = StructType(
    [
        StructField("country_code", StringType()),
        StructField("country_name", StringType()),
        StructField("region", StringType()),
    ]
)

GENRE_SEED_SCHEMA = StructType(
    [StructField("genre_name", StringType()), StructField("genre_category", StringType())]
)

CHECK_CATALOG_SCHEMA = StructType(
    [
        StructField("check_id", StringType()),
        StructField("check_type", StringType()),
        StructField("column_name", StringType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("accepted_values", ArrayType(StringType())),
        StructField("quantile", DoubleType()),
        StructField("severity", StringType()),
    ]
)

SUITE_CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("key_columns", ArrayType(StringType())),
        StructField("compare_table", StringType()),
        *CHECK_CATALOG_SCHEMA.fields,
    ]
)

METRIC_LOG_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("run_id", StringType()),
        StructField("run_timestamp", TimestampType()),
        StructField("dimension", StringType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("metric_name", StringType()),
        StructField("metric_value", DoubleType()),
        StructField("threshold_value", DoubleType()),
        StructField("passed", BooleanType()),
        StructField("error_message", StringType()),
        StructField("row_count", IntegerType()),
        StructField("created_at", TimestampType()),
    ]
)

SLA_LOG_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("pipeline_name", StringType()),
        StructField("expected_completion_time", TimestampType()),
        StructField("actual_completion_time", TimestampType()),
        StructField("sla_met", BooleanType()),
        StructField("deviation_minutes", IntegerType()),
        StructField("dag_run_id", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

SCHEMAS = {
    "tracks_raw": RAW_TRACKS_SCHEMA,
    "country_seed": COUNTRY_SEED_SCHEMA,
    "genre_seed": GENRE_SEED_SCHEMA,
    "check_catalog": CHECK_CATALOG_SCHEMA,
    "suite_catalog": SUITE_CATALOG_SCHEMA,
    "metric_log": METRIC_LOG_SCHEMA,
    "sla_log": SLA_LOG_SCHEMA,
}


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Select the declared columns by name, in declared order and type.

    Missing columns fail loudly; extra columns are dropped; a column whose
    type already matches is passed through untouched.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table} lacks declared columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(c if present[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema."""
    return conform(spark.read.parquet(path), schema, name)


class TableSet:
    """The input tables of one catalogue snapshot, read from a folder of Parquet tables.

    ``TableSet(spark, folder).tracks_raw`` reads ``<folder>/tracks_raw.parquet``
    with its declared schema. Reads are lazy; each access builds a new scan so
    Catalyst can prune columns and push filters per query.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name], name)

    @property
    def tracks_raw(self) -> DataFrame:
        return self.read("tracks_raw")

    @property
    def country_seed(self) -> DataFrame:
        return self.read("country_seed")

    @property
    def genre_seed(self) -> DataFrame:
        return self.read("genre_seed")

    @property
    def check_catalog(self) -> DataFrame:
        return self.read("check_catalog")

    @property
    def suite_catalog(self) -> DataFrame:
        return self.read("suite_catalog")

    @property
    def metric_log(self) -> DataFrame:
        return self.read("metric_log")

    @property
    def sla_log(self) -> DataFrame:
        return self.read("sla_log")
