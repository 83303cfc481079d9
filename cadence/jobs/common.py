"""Shared wiring of the jobs: input tables, run context, storage and the warehouse."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from cadence.config import RunContext
from cadence.plans.warehouse import TrackWarehouse
from cadence.sources.storage import table_path
from cadence.sources.tables import TableSet


def context(spark: SparkSession) -> RunContext:
    return RunContext.from_session(spark)


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def warehouse(spark: SparkSession, tables_dir: str) -> TrackWarehouse:
    """The warehouse over ``tables_dir``."""
    t = tables(spark, tables_dir)
    return TrackWarehouse(t.tracks_raw, t.country_seed, context(spark))


def dataset_tag(tables_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, tables_dir: str, area: str, name: str) -> str:
    """Shared-storage folder of one output table of the jobs run on ``tables_dir``."""
    return table_path(spark, f"{area}/{dataset_tag(tables_dir)}", name)
