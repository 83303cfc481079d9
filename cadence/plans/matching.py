"""Values and tracks that mean the same but are written differently."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadence.functions import simple_lower, surrogate_key
from cadence.operators.dedup import SortKey, sort_key, split_by_repetition
from cadence.plans.intermediate import CREDIT_SEPARATORS

#: Unicode white space.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@F.pandas_udf(StringType())
def _plain_beyond_ascii(texts: pd.Series) -> pd.Series:
    """NFKC, full case folding and NFKC again, with each run of white space as one space."""
    spaces = re.compile(f"[{SPACES}]+")

    def plain(text: str | None) -> str | None:
        if text is None:
            return None
        folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())
        return spaces.sub(" ", folded).strip(" ")

    return texts.map(plain, na_action="ignore")


def plain_form(text: Column) -> Column:
    """A text without differences of case, white space and Unicode form. Only text beyond ASCII goes through Python."""
    is_ascii = F.char_length(text) == F.octet_length(text)
    ascii_form = F.btrim(F.regexp_replace(F.lower(text), "[\t-\r ]+", " "))
    return F.when(is_ascii, ascii_form).otherwise(_plain_beyond_ascii(F.when(~is_ascii, text)))


KEEP_FIRST = [
    SortKey("popularity_score", descending=True),
    SortKey("streaming_counts", descending=True),
    SortKey("track_id", text=True, fixed_width=True),
]


def missed_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Deduplicated tracks whose name, artist and album have the plain forms of another track's.

    Each names the track of its group to keep, the most popular one. A NULL album is empty;
    a NULL artist is like no text. ``deduplicated`` is read several times, so give a stored copy.
    """
    album = F.coalesce("album_name", F.lit(""))
    keyed = deduplicated.select(
        "track_id", "track_name", sort_key(KEEP_FIRST).alias("place"),
        plain_form(F.col("track_name")).alias("_name"), plain_form(F.col("artist_names_raw")).alias("_artist"), plain_form(album).alias("_album"),
    )
    keyed = keyed.select("track_id", "track_name", "place", F.md5(F.to_json(F.struct("_name", "_artist", "_album"))).alias("_group"))
    # Most tracks are alone in their group and need not be moved.
    _, keyed = split_by_repetition(keyed, [F.col("_group")])
    groups = keyed.groupBy("_group").agg(F.count(F.lit(1)).alias("group_tracks"), F.min_by("track_id", "place").alias("keep_track_id"))
    return keyed.join(groups.where("group_tracks > 1"), "_group").select("track_id", "track_name", "keep_track_id", "group_tracks")


def resolve_lookup_values(raw: DataFrame, countries: DataFrame, genres: DataFrame) -> DataFrame:
    """Every raw country and genre text with its rows and its lookup entry.

    ``status`` is ``exact`` for an entry itself, ``repaired`` for what equals one without regard
    to case and outer white space (a country by its code or else its name), else ``unknown``.
    """
    bare = lambda c: F.regexp_replace(simple_lower(c), f"^[{SPACES}]+|[{SPACES}]+$", "")
    code, genre = F.col("country_code"), F.col("genre_name")
    entry = lambda column, form, rank, value: [F.lit(column).alias("column_name"), form.alias("form"), F.struct(F.lit(rank).alias("rank"), value.alias("value")).alias("to")]
    entries = reduce(DataFrame.unionByName, [
        countries.select(*entry("country", code, 0, code)), countries.select(*entry("country", bare(code), 1, code)),
        countries.select(*entry("country", bare(F.col("country_name")), 2, code)),
        genres.select(*entry("genre", genre, 0, genre)), genres.select(*entry("genre", bare(genre), 1, genre)),
    ])
    named = entries.withColumn("exact", F.col("to.rank") == 0).groupBy("column_name", "form", "exact").agg(F.min("to").alias("to"))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ("country", "genre")]))
    values = raw.select(cells).where("raw_value is not null").groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    of = lambda exact, name: named.where(F.col("exact") == exact).select("column_name", F.col("form").alias(f"{name}_form"), F.col("to.value").alias(name))
    same, like = of(True, "same"), of(False, "like")
    found = values.withColumn("bare_value", bare(F.col("raw_value")))
    found = found.join(same.withColumnRenamed("same_form", "raw_value"), ["column_name", "raw_value"], "left")
    found = found.join(like.withColumnRenamed("like_form", "bare_value"), ["column_name", "bare_value"], "left")
    status = F.when(F.col("same").isNotNull(), "exact").when(F.col("like").isNotNull(), "repaired").otherwise("unknown")
    return found.select("column_name", "raw_value", "rows", F.coalesce("same", "like").alias("resolved_value"), status.alias("status"))


def track_artist_bridge(deduplicated: DataFrame) -> DataFrame:
    """A row for each track and artist credited on it, with an equal share of the track's streams.

    Names that differ in case only are one artist. Tracks without a credited name have no row.
    """
    credit = F.col("artist_names_raw")
    for pattern in CREDIT_SEPARATORS:
        credit = F.regexp_replace(credit, "(?i)" + pattern, ";")
    names = F.transform(F.split(credit, ";"), lambda n: F.btrim(n, F.lit(" \t\n\r\f\x0b")))
    artists = F.array_distinct(F.transform(F.filter(names, lambda n: n != ""), simple_lower))
    credited = deduplicated.select("track_id", "streaming_counts", artists.alias("artists"))
    count = F.size("artists").cast("long")
    return credited.select(
        surrogate_key("track_id").alias("track_sk"), F.explode("artists").alias("artist"), count.alias("credited_artists"),
        (F.col("streaming_counts") / count).alias("stream_share"),
    ).select("track_sk", surrogate_key("artist").alias("artist_sk"), "credited_artists", "stream_share")
