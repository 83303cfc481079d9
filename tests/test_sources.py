"""Readers: CSV extracts with NULL tokens and quoting, schema enforcement by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cadence.sources.raw import csv_headers, read_csv_records, read_raw_extracts
from cadence.sources.tables import RAW_TRACKS_SCHEMA, conform

HEADER = (
    "track_id,track_name,artist_name,album_name,genre,release_date,country,label,explicit,energy,"
    "danceability,instrumentalness,tempo,loudness,duration_ms,key,mode,popularity,stream_count"
)


NOW = dt.datetime(2027, 1, 7)


def records(spark, *files: str):
    """What is read of made-up CSV files with these contents."""
    folder = tempfile.mkdtemp(prefix="csv-")
    for i, text in enumerate(files):
        with open(os.path.join(folder, f"{i}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return read_csv_records(spark, folder, csv_headers(spark, folder), NOW).collect()


def test_no_csv_record_is_lost_or_doubled(spark):
    # Made-up extracts: unknown columns, a title like a column's name, a header alone, repeats and damaged records.
    got = records(
        spark,
        "isrc,track_name,energy,track_id\nX1,One,0.5,a\nX2,energy,,\n,energy,,\n",
        "\"track_id\",\"energy\"\r\nb,1\r\nb,1\r\n",
        "track_name,track_id\n",
        'track_id,track_name,energy\nc,"a, ""b""\nc",1,x\nd\ne,"x,y",loud\nf,n/a,-1.#IND\n',
    )
    assert sorted([(r.track_id, r.track_name, r.energy, r.rejected_cells, r.damage) for r in got], key=str) == sorted([
        ("a", "One", 0.5, 0, None), (None, "energy", None, 0, None), (None, "energy", None, 0, None),
        ("b", None, 1.0, 0, None), ("b", None, 1.0, 0, None),
        ("c", 'a, "b"\nc', 1.0, 0, "CELL_COUNT"), ("d", None, None, 0, "CELL_COUNT"),
        ("e", "x,y", None, 1, "UNREADABLE_CELL"), ("f", None, None, 0, None),
    ], key=str)
    texts = {r.track_id: r.record for r in got if r.damage}
    assert texts["d"] == "d" and texts["c"] == 'c,"a, ""b""\nc",1,x' and "loud" in texts["e"]


def test_csv_files_need_a_header_and_must_exist(spark):
    with pytest.raises(Exception, match="no declared column in the header"):
        records(spark, "a1,Title,Artist\na2,Title,Artist\n")
    with pytest.raises(FileNotFoundError):
        records(spark)


def test_csv_extracts_read_every_file_with_null_tokens_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up extract rows: a doubled quote, an embedded newline and NULL spellings.
    rows = [
        'a1,"Say ""Hi""",Artist,Album,pop,2020-01-01,US,L,0,0.5,0.6,0.1,120.5,-5.0,200000,1,1,50,1000',
        'a2,"Two\nLines",NA,N/A,,2021,GB,None,1,NaN,0.2,0.0,90,-7,180000,2,0,null,',
    ]
    for i, row in enumerate(rows):
        with open(os.path.join(folder, f"tracks_{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write(HEADER + "\n" + row + "\n")
    now = dt.datetime(2027, 1, 7)
    out = {r.track_id: r for r in read_csv_records(spark, folder, csv_headers(spark, folder), now).collect()}
    assert set(out) == {"a1", "a2"}
    assert out["a1"].track_name == 'Say "Hi"' and out["a1"].tempo == 120.5 and out["a1"].stream_count == 1000
    a2 = out["a2"]
    assert a2.track_name == "Two\nLines"
    assert a2.artist_name is None and a2.album_name is None and a2.genre is None and a2.label is None
    assert a2.energy is None and a2.popularity is None and a2.stream_count is None
    assert a2._source_file.endswith("tracks_1.csv") and a2._loaded_at == now


def test_csv_columns_are_matched_by_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up extracts: the second has its columns in reverse and a word where a number belongs.
    row = "a{},Title,Artist,Album,pop,2020,US,L,0,{},0.6,0.1,120,-5,200000,1,1,50,1000"
    for i, (order, energy) in enumerate(((1, "0.5"), (-1, "loud"))):
        lines = [",".join(line.split(",")[::order]) for line in (HEADER, row.format(i, energy))]
        with open(os.path.join(folder, f"{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    out = read_csv_records(spark, folder, csv_headers(spark, folder), NOW).collect()
    got = sorted((r.track_id, r.track_name, r.artist_name, r.energy, r.stream_count, r.rejected_cells) for r in out)
    assert got == [("a0", "Title", "Artist", 0.5, 1000, 0), ("a1", "Title", "Artist", None, 1000, 1)]


def test_missing_extracts_fail(spark):
    with pytest.raises(Exception):
        read_raw_extracts(spark, tempfile.mkdtemp(prefix="none-") + "/absent").count()


def test_schema_is_enforced_by_name(spark):
    cols = [f.name for f in RAW_TRACKS_SCHEMA.fields]
    df = spark.createDataFrame([tuple(None for _ in cols)], ", ".join(f"`{c}` string" for c in reversed(cols)))
    conformed = conform(df, RAW_TRACKS_SCHEMA)
    assert conformed.columns == cols and conformed.schema == RAW_TRACKS_SCHEMA
    with pytest.raises(ValueError):
        conform(df.drop("stream_count"), RAW_TRACKS_SCHEMA)
