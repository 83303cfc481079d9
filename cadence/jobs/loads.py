"""Loading jobs: raw extracts, seeds and the history of tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import context, output_path, tables
from cadence.plans import history
from cadence.sources.raw import csv_headers, read_csv_records, read_raw_extracts
from cadence.sources.sinks import publish_table, read_partitioned, write_run_partition


def load_raw_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every delivered extract with the declared schema and publish it as the raw table."""
    raw = read_raw_extracts(spark, tables(spark, tables_dir).path("tracks_raw"))
    return publish_table(raw, output_path(spark, tables_dir, "warehouse", "raw_tracks"), "raw_tracks")


def _csv_records(spark: SparkSession, tables_dir: str, extracts: str) -> DataFrame:
    headers = publish_table(csv_headers(spark, extracts), output_path(spark, tables_dir, "build", "csv_headers"))
    return read_csv_records(spark, extracts, headers, context(spark).now)


def load_csv_extracts(spark: SparkSession, tables_dir: str, extracts: str) -> DataFrame:
    """Load the CSV extracts in folder ``extracts`` as the raw table, with rejected cells counted per row.

    Every record is loaded: cells that cannot be read are NULL. Fails if there is no file.
    """
    raw = _csv_records(spark, tables_dir, extracts).drop("damage", "record")
    return publish_table(raw, output_path(spark, tables_dir, "warehouse", "raw_tracks_csv"), "raw_tracks")


def quarantine_csv_records(spark: SparkSession, tables_dir: str, extracts: str) -> DataFrame:
    """Load the sound records of the CSV extracts in ``extracts`` as the raw table and return the damaged ones.

    A record is damaged if its number of cells is not that of its file's header, or if a
    number cell cannot be read. Damaged records are kept in a table of their own with their
    file, reason and text, so that they can be mended and delivered again. Each record is in
    one of the two tables, and each run replaces both.
    """
    records = publish_table(_csv_records(spark, tables_dir, extracts), output_path(spark, tables_dir, "build", "csv_records"))
    sound = records.where("damage is null").drop("rejected_cells", "damage", "record")
    publish_table(sound, output_path(spark, tables_dir, "warehouse", "raw_tracks_csv"), "raw_tracks")
    damaged = records.where("damage is not null").select(
        "track_id", F.col("damage").alias("reason"), F.col("_source_file").alias("source_file"), "record"
    )
    return publish_table(damaged, output_path(spark, tables_dir, "warehouse", "quarantined_records"), "quarantined_records")


def snapshot_track_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the delivered loads to the track history and return every version with its period.

    The history is stored by load: a later load adds its own part, and a load that is
    applied again replaces its part with the same rows.
    """
    path = output_path(spark, tables_dir, "history", "track_versions")
    versions = history.track_versions(tables(spark, tables_dir).tracks_raw)
    write_run_partition(versions.hint("rebalance", "load"), path, "load")
    return history.track_periods(read_partitioned(spark, path, versions.schema))


def load_country_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid-countries lookup with text columns kept exactly."""
    seed = tables(spark, tables_dir).country_seed
    return publish_table(seed, output_path(spark, tables_dir, "warehouse", "valid_countries"), "valid_countries")


def load_genre_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid-genres lookup with text columns kept exactly."""
    seed = tables(spark, tables_dir).genre_seed
    return publish_table(seed, output_path(spark, tables_dir, "warehouse", "valid_genres"), "valid_genres")
