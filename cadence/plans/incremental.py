"""Models kept up to date load by load, from stored state instead of all raw rows.

* ``catalogue_changes``: the track catalogue as a log of best rows. A load adds the rows
  that beat the best row so far of their group, next to the row that they replace. The
  catalogue is each group's best row of the log, and sums by genre, country or label follow
  from it as signed changes (``figures_after_loads``).
* ``keys_by_load``: how many keys of each load an index of earlier keys knows.
* ``quality_counts`` and ``quality_after_loads``: counts of each load that add up, so the
  quality of all data so far is read from one small row per load.

Several loads can be applied at once; the result is that of applying them in turn.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cadence.functions import utc_date
from cadence.operators.dedup import SortKey, sort_key, split_by_hashes
from cadence.plans.intermediate import dedup_key_columns
from cadence.plans.quality import SCORECARD_METRICS, scorecard_counts

#: What the catalogue keeps of a group's best row.
KEPT = ["track_id", "genre", "country", "record_label", "release_year", "popularity_score", "streaming_counts"]

#: The deduplication order; among rows equal in it the earlier load comes first, then the smaller genre.
BEST_FIRST = [
    SortKey("popularity_score", descending=True),
    SortKey("streaming_counts", descending=True),
    SortKey("track_id", text=True, fixed_width=True),
    SortKey("_day"),
    SortKey("genre", text=True),
]


def track_group() -> Column:
    """Sixteen bytes that name a deduplication group; lengths keep the three texts apart."""
    parts = [p for k in dedup_key_columns() for p in (F.coalesce(F.length(k), F.lit(-1)), F.coalesce(k, F.lit("")))]
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def _best_of_loads(staged: DataFrame) -> DataFrame:
    """The best staged row of each group and load date."""
    rows = staged.where("_loaded_at is not null").select(
        utc_date("_loaded_at").alias("load_date"), track_group().alias("track_group"), *KEPT,
        F.unix_date(utc_date("_loaded_at")).alias("_day"),
    )
    ordered = rows.select("load_date", "track_group", F.struct(*KEPT).alias("new"), sort_key(BEST_FIRST).alias("place"))
    return ordered.groupBy("load_date", "track_group").agg(F.min_by("new", "place").alias("new"), F.min("place").alias("place"))


def catalogue_changes(log: DataFrame | None, staged: DataFrame, loads: Sequence[date]) -> DataFrame:
    """The part of the catalogue log that the ``staged`` rows of these load dates add.

    One row for each date and group whose best row changed: ``load_date``, ``track_group``,
    ``place`` (its order as text), ``new`` and ``old`` (NULL for a new track). ``log`` is the
    log so far; its rows of the same dates are left out, so that a repeated load gives the
    same part again. Only groups that the loads touch are compared: bits of their hashes go to
    the stored rows, so the rest of the log stays where it is.
    """
    found = _best_of_loads(staged).withColumn("added", F.lit(True))
    if log is not None:
        others = log.where(~F.col("load_date").isin(list(loads))).select("load_date", "track_group", "new", "place", F.lit(False).alias("added"))
        loaded = staged.where("_loaded_at is not null").select(F.xxhash64(track_group()))
        # A few rows of other groups come along; they have nothing to be compared with.
        _, touched = split_by_hashes(others, [F.col("track_group")], loaded)
        found = found.unionByName(touched)
    # A group has a row for each load at most.
    earlier = Window.partitionBy("track_group").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("best", F.min(F.struct("place", "new")).over(earlier))
    better = F.col("best").isNull() | (F.col("place") < F.col("best.place"))
    return found.where(F.col("added") & better).select("load_date", "track_group", "place", "new", F.col("best.new").alias("old"))


def current_catalogue(log: DataFrame) -> DataFrame:
    """The best row of each group after the last load in ``log``."""
    return log.groupBy("track_group").agg(F.min_by("new", "place").alias("best")).select("track_group", "best.*")


def figures_after_loads(log: DataFrame, column: str = "genre") -> DataFrame:
    """Tracks and streams per value of ``column`` after each load that changed them.

    Every change of a track takes its old row\'s figures off and adds its new row\'s, perhaps
    under another value. Columns: ``load_date``, the value, ``track_count``,
    ``total_streams``, ``track_change`` and ``stream_change``. NULL values are left out.
    """
    side = lambda row, sign: F.struct(
        F.col(f"{row}.{column}").alias(column), F.lit(sign).cast("long").alias("tracks"),
        (F.coalesce(F.col(f"{row}.streaming_counts"), F.lit(0)) * sign).alias("streams"),
    )
    changes = (
        log.select("load_date", F.inline(F.array(side("new", 1), side("old", -1))))
        .where(F.col(column).isNotNull())
        .groupBy("load_date", column)
        .agg(F.sum("tracks").alias("track_change"), F.sum("streams").alias("stream_change"))
        .where("track_change <> 0 or stream_change <> 0")
    )
    so_far = Window.partitionBy(column).orderBy("load_date")
    return changes.select(
        "load_date", column, F.sum("track_change").over(so_far).alias("track_count"),
        F.sum("stream_change").over(so_far).alias("total_streams"), "track_change", "stream_change",
    )


def keys_by_load(staged: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check the keys of ``staged`` loads against an ``index`` (track_id, first_load) of earlier ones.

    Returns a row for each load (``_loaded_at``) with its rows and its new, known and
    repeated keys, and the keys that the index lacks. A load that the index has already
    gives the same counts again and no key to add.
    """
    counted = staged.where("_loaded_at is not null").groupBy("track_id", F.col("_loaded_at").alias("loaded_at")).agg(F.count(F.lit(1)).alias("n"))
    # Copies of a key that an interrupted run left in the index do no harm: only the first load counts.
    with_index = counted.join(index.select("track_id", F.col("first_load").alias("indexed")), "track_id", "left")
    keys = with_index.groupBy("track_id", "loaded_at").agg(F.first("n").alias("n"), F.min("indexed").alias("indexed"))
    first = F.least("indexed", F.min("loaded_at").over(Window.partitionBy("track_id")))
    keys = keys.withColumn("first_load", first)
    loads = keys.groupBy("loaded_at").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("loaded_at") == F.col("first_load")).alias("new_keys"),
        F.count_if(F.col("loaded_at") > F.col("first_load")).alias("known_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )
    added = keys.where("indexed is null and loaded_at = first_load").select("track_id", "first_load")
    return loads, added


#: Scorecard metrics that follow from rows alone, without other tables or a clock.
ROW_METRICS = [m for m in SCORECARD_METRICS if m[0] not in ("Consistency", "Timeliness")]


def quality_counts(staged: DataFrame) -> DataFrame:
    """Per load date the rows and those that pass each metric, in one pass; all counts can be added up."""
    return staged.where("_loaded_at is not null").groupBy(utc_date("_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n"), *scorecard_counts()
    )


def quality_after_loads(counts: DataFrame, loads: DataFrame) -> DataFrame:
    """Scorecard metrics of all rows loaded up to each load date.

    ``counts`` are the stored ``quality_counts`` and ``loads`` the stored results of
    ``keys_by_load``, whose new keys add up to the distinct ones. Values are unrounded and
    NULL, like the verdict, where there is nothing to measure.
    """
    new = loads.groupBy(utc_date("loaded_at").alias("load_date")).agg(F.sum("new_keys").alias("track_id_unique"))
    names = [m[1] for m in ROW_METRICS]
    so_far = Window.orderBy("load_date")  # one row for each day
    totals = counts.join(new, "load_date").select("load_date", *[F.sum(c).over(so_far).alias(c) for c in ["n", "_years", *names]])
    rows = []
    for dimension, name, threshold, _ in ROW_METRICS:
        of = F.col("_years" if name == "release_year_valid" else "n")
        passed = F.col(name).cast(DecimalType(38, 6)) >= F.lit(Decimal(str(threshold))) * of
        rows.append(F.struct(
            F.lit(dimension).alias("dimension"), F.lit(name).alias("metric_name"),
            F.when(of > 0, F.col(name) / of).alias("metric_value"), F.lit(float(threshold)).alias("threshold_value"),
            F.when(of > 0, passed).alias("passed"),
        ))
    return totals.select("load_date", F.inline(F.array(*rows)))
