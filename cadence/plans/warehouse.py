"""The track warehouse as one object: every model as a lazily built DataFrame.

``TrackWarehouse`` wires staging, intermediate models and marts together for
one raw snapshot and one run. Nothing executes until an action; models used by
several marts are the same DataFrame objects, so one action plans them once
and ``persist_models`` can cut the lineage by writing them to shared storage.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame

from cadence.config import RunContext
from cadence.plans import intermediate, marts, staging
from cadence.sources.storage import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage now and return the stored copy."""
    path = table_path(df.sparkSession, "models", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Stored copies of these models serve for others, which are parts of them.
SUPERSETS = {"deduplicated": ["deduplicated_shared"], "enriched": ["rated"], "fct_tracks": ["plain_fact"]}


class TrackWarehouse:
    def __init__(self, raw: DataFrame, country_seed: DataFrame, ctx: RunContext):
        self.raw = raw
        self.country_seed = country_seed
        self.ctx = ctx
        self.spark = raw.sparkSession

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_tracks(self.raw, self.ctx.now, self.ctx.run_id)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return intermediate.dedup_raw_tracks(self.raw, self.ctx.now, self.ctx.run_id)

    @cached_property
    def enriched(self) -> DataFrame:
        # Enrichment reads the deduplicated rows three times (genre counts,
        # stream counts and the rows themselves), each with its own column
        # pruning, so the plans cannot share one exchange. Writing the
        # deduplicated rows once to the shared storage replaces three runs of
        # staging and deduplication by one.
        return intermediate.enrich_tracks(self.deduplicated_shared)

    @cached_property
    def deduplicated_shared(self) -> DataFrame:
        """The deduplicated rows written once, for plans that read them more than once."""
        return stored(self.deduplicated, "deduplicated")

    @cached_property
    def rated(self) -> DataFrame:
        """Labels, genre statistics and ranks within genres: what the dimensions need of enrichment."""
        return intermediate.with_genre_context(intermediate.label_tracks(self.deduplicated_shared))

    @cached_property
    def plain_fact(self) -> DataFrame:
        """The track fact without ranks and genre statistics, straight from the deduplicated rows."""
        return marts.fct_tracks(intermediate.label_tracks(self.deduplicated), self.ctx.now)

    @cached_property
    def credits(self) -> DataFrame:
        return intermediate.artist_credits(self.deduplicated)

    @cached_property
    def artist_profile(self) -> DataFrame:
        return intermediate.artist_profile(self.credits)

    @cached_property
    def dim_artists(self) -> DataFrame:
        return marts.dim_artists(self.artist_profile, self.ctx.now)

    @cached_property
    def dim_genres(self) -> DataFrame:
        return marts.dim_genres(self.rated)

    @cached_property
    def dim_countries(self) -> DataFrame:
        return marts.dim_countries(intermediate.label_tracks(self.deduplicated), self.country_seed)

    @cached_property
    def dim_labels(self) -> DataFrame:
        return marts.dim_labels(self.rated)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.ctx.now)

    @cached_property
    def fct_tracks(self) -> DataFrame:
        return marts.fct_tracks(self.enriched, self.ctx.now)

    @cached_property
    def fct_streaming_metrics(self) -> DataFrame:
        return marts.fct_streaming_metrics(marts.fct_tracks(self.rated, self.ctx.now))

    def share_tracks(self) -> "TrackWarehouse":
        """Store the deduplicated rows once, for jobs that read them through several models."""
        self.replace(deduplicated=self.deduplicated_shared)
        return self

    def replace(self, **models: DataFrame) -> None:
        """Swap built models for stored copies (for example after writing them once)."""
        for name, df in models.items():
            self.__dict__[name] = df
            for other in SUPERSETS.get(name, ()):
                self.__dict__[other] = df
