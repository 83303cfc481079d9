"""Builders of small made-up input rows for tests (every value here is invented)."""

from __future__ import annotations

import datetime as dt

from cadence.sources.tables import RAW_TRACKS_SCHEMA

LOADED = dt.datetime(2027, 1, 6, 12, 0, 0)

DEFAULTS = {
    "track_id": "src0000000000000000001",
    "track_name": "Song",
    "artist_name": "Artist",
    "album_name": "Album",
    "genre": "pop",
    "release_date": "2020-03-15",
    "country": "US",
    "label": "Label",
    "explicit": 0,
    "energy": 0.5,
    "danceability": 0.5,
    "instrumentalness": 0.1,
    "tempo": 120.0,
    "loudness": -6.0,
    "duration_ms": 200000,
    "key": 1,
    "mode": 1,
    "popularity": 50,
    "stream_count": 1000,
    "_loaded_at": LOADED,
    "_source_file": "landing/track_catalogue/dt=2027-01-06/tracks_a1.csv",
}


def raw_rows(spark, *rows: dict):
    """A raw table: each row is the defaults overridden by the given fields."""
    names = [f.name for f in RAW_TRACKS_SCHEMA.fields]
    data = []
    for r in rows:
        merged = {**DEFAULTS, **r}
        data.append(tuple(merged[n] for n in names))
    return spark.createDataFrame(data, RAW_TRACKS_SCHEMA)
