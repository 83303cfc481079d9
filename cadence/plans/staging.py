"""Staging model of the raw catalogue: keys, trimmed text, parsed dates, typed measures, tiers."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import (
    exact_decimal,
    mean_of_two,
    partial_date_parts,
    surrogate_key,
    threshold_tier,
    timestamp_lit,
    to_decimal,
    trim_spaces,
)
from cadence.plans import tiers

STAGED_COLUMNS = [
    "track_id", "track_name", "artist_names_raw", "album_name", "genre", "country",
    "record_label", "release_date_raw", "release_year", "release_month", "energy",
    "danceability", "instrumentalness", "valence", "tempo_bpm", "loudness_db",
    "popularity_score", "streaming_counts", "popularity_tier", "tempo_category",
    "energy_category", "mood_score", "_loaded_at", "_processed_at", "_run_id",
]


#: The raw columns that staging reads.
SOURCE_COLUMNS = [
    "track_name", "artist_name", "album_name", "genre", "country", "label", "release_date", "energy", "danceability",
    "instrumentalness", "tempo", "loudness", "popularity", "stream_count", "_loaded_at",
]


def track_key() -> Column:
    """Track key: MD5 of the untrimmed, case-sensitive name, artist and album."""
    return surrogate_key("track_name", "artist_name", "album_name")


def popularity_tier(popularity: Column) -> Column:
    return threshold_tier(popularity, tiers.POPULARITY_TIERS, tiers.POPULARITY_DEFAULT, ">=")


def tempo_category(tempo: Column) -> Column:
    return threshold_tier(exact_decimal(tempo), tiers.TEMPO_CATEGORIES, tiers.TEMPO_DEFAULT, "<")


def energy_category(energy: Column) -> Column:
    cuts = [(Decimal(str(c)), label) for c, label in tiers.ENERGY_CATEGORIES]
    return threshold_tier(exact_decimal(energy), cuts, tiers.ENERGY_DEFAULT, "<")


def staged_tier_labels(raw: DataFrame) -> DataFrame:
    """Track key and the three staging labels for every raw row with a name."""
    named = raw.where(F.col("track_name").isNotNull())
    return named.select(
        track_key().alias("track_id"),
        popularity_tier(F.col("popularity").cast("int")).alias("popularity_tier"),
        tempo_category(F.col("tempo")).alias("tempo_category"),
        energy_category(F.col("energy")).alias("energy_category"),
    )


def stage_tracks(raw: DataFrame, now: datetime, run_id: str, *further: Column) -> DataFrame:
    """One projection and one filter over the raw rows; no shuffle.

    Rows without a track name are dropped (blank names stay). Text is trimmed
    of spaces only; measures are cast to decimals from their shortest text
    with half-away-from-zero rounding; year and month are parsed by pattern.
    ``further`` columns of the raw rows come last.
    """
    year, month = partial_date_parts(F.col("release_date"))
    popularity = F.col("popularity").cast("int")
    named = raw.where(F.col("track_name").isNotNull())
    return named.select(
        track_key().alias("track_id"),
        trim_spaces("track_name").alias("track_name"),
        trim_spaces("artist_name").alias("artist_names_raw"),
        trim_spaces("album_name").alias("album_name"),
        trim_spaces("genre").alias("genre"),
        trim_spaces("country").alias("country"),
        trim_spaces("label").alias("record_label"),
        F.col("release_date").alias("release_date_raw"),
        year.alias("release_year"),
        month.alias("release_month"),
        to_decimal("energy", 5, 4).alias("energy"),
        to_decimal("danceability", 5, 4).alias("danceability"),
        to_decimal("instrumentalness", 5, 4).alias("instrumentalness"),
        mean_of_two("energy", "danceability", 4).alias("valence"),
        to_decimal("tempo", 6, 2).alias("tempo_bpm"),
        to_decimal("loudness", 6, 2).alias("loudness_db"),
        popularity.alias("popularity_score"),
        F.col("stream_count").cast("long").alias("streaming_counts"),
        popularity_tier(popularity).alias("popularity_tier"),
        tempo_category(F.col("tempo")).alias("tempo_category"),
        energy_category(F.col("energy")).alias("energy_category"),
        mean_of_two("energy", "danceability", 4).alias("mood_score"),
        F.col("_loaded_at"),
        timestamp_lit(now).alias("_processed_at"),
        F.lit(run_id).alias("_run_id"),
        *further,
    )


__all__ = ["SOURCE_COLUMNS", "STAGED_COLUMNS", "stage_tracks", "staged_tier_labels", "track_key"]
