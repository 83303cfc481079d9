"""The declared check suite of the track warehouse, layer by layer.

Table names used by the declarations: tracks_raw, staged, deduplicated,
artist_profile, enriched, fct_tracks, fct_streaming_metrics, dim_genres,
dim_artists, dim_countries, dim_labels, dim_date, dq_metrics_summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.suite import Check
from cadence.plans import quality, tiers

ERROR, WARN = "error", "warn"


def _nn(t, c, sev=ERROR):
    return Check(f"{t}__not_null__{c}", "not_null", t, c, severity=sev)


def _uq(t, c, sev=ERROR):
    return Check(f"{t}__unique__{c}", "unique", t, c, severity=sev)


def _combo(t, cols, sev=ERROR):
    return Check(f"{t}__unique_combination__{'_'.join(cols)}", "unique_combination", t, columns=tuple(cols), severity=sev)


def _btw(t, c, lo=None, hi=None, sev=ERROR):
    return Check(f"{t}__between__{c}", "between", t, c, min_value=lo, max_value=hi, severity=sev)


def _acc(t, c, values, sev=ERROR):
    return Check(f"{t}__accepted_values__{c}", "accepted_values", t, c, accepted=tuple(values), severity=sev)


def _rows(t, lo=None, hi=None, sev=ERROR):
    return Check(f"{t}__row_count_between", "row_count_between", t, min_value=lo, max_value=hi, severity=sev)


def _dcb(t, c, limit, sev=WARN):
    return Check(f"{t}__distinct_count_below__{c}", "distinct_count_below", t, c, max_value=limit, severity=sev)


def raw_checks() -> list[Check]:
    t = "tracks_raw"
    always = F.lit(True)
    return [
        _nn(t, "track_name"),
        Check(f"{t}__length_between__track_name", "length_between", t, "track_name", min_value=1, max_value=500, severity=WARN),
        _nn(t, "artist_name"),
        Check(f"{t}__length_between__artist_name", "length_between", t, "artist_name", min_value=1, max_value=1000, severity=WARN),
        Check(f"{t}__not_null_where__album_name", "not_null_where", t, "album_name", condition=always, severity=WARN),
        _nn(t, "genre", WARN),
        _dcb(t, "genre", 100),
        _nn(t, "release_date", WARN),
        _nn(t, "country", WARN),
        _dcb(t, "country", 200),
        Check(f"{t}__not_null_where__label", "not_null_where", t, "label", condition=always, severity=WARN),
        _btw(t, "energy", 0.0, 1.0),
        Check(f"{t}__median_between__energy", "median_between", t, "energy", min_value=0.2, max_value=0.9, severity=WARN),
        _btw(t, "danceability", 0.0, 1.0),
        _btw(t, "instrumentalness", 0.0, 1.0),
        _btw(t, "tempo", 40, 250, WARN),
        Check(f"{t}__mean_between__tempo", "mean_between", t, "tempo", min_value=80, max_value=160, severity=WARN),
        _btw(t, "loudness", -60, 5, WARN),
        _btw(t, "popularity", 0, 100),
        Check(f"{t}__mean_between__popularity", "mean_between", t, "popularity", min_value=10, max_value=80, severity=WARN),
        _btw(t, "stream_count", 0, None),
        Check(
            f"{t}__quantile_between__stream_count", "quantile_between", t, "stream_count",
            min_value=0, max_value=10_000_000_000, quantile=0.99, severity=WARN,
        ),
        _nn(t, "_loaded_at", WARN),
    ]


def staging_checks(max_rows: int | None = None) -> list[Check]:
    t = "staged"
    return [
        _rows(t, 100, max_rows),
        Check(f"{t}__recent_data___processed_at", "recent_data", t, "_processed_at", hours=48, severity=WARN),
        _combo(t, ["track_id"]),
        _uq(t, "track_id"),
        _nn(t, "track_id"),
        _nn(t, "track_name"),
        _nn(t, "artist_names_raw"),
        _nn(t, "genre", WARN),
        _dcb(t, "genre", 100),
        _nn(t, "country", WARN),
        _btw(t, "release_year", 2015, 2025, WARN),
        _btw(t, "release_month", 1, 12, WARN),
        _btw(t, "energy", 0.0, 1.0),
        _btw(t, "danceability", 0.0, 1.0),
        _btw(t, "instrumentalness", 0.0, 1.0),
        _btw(t, "valence", 0.0, 1.0),
        _btw(t, "mood_score", 0.0, 1.0),
        _btw(t, "tempo_bpm", 40, 250, WARN),
        _btw(t, "loudness_db", -60, 5, WARN),
        _nn(t, "popularity_score", WARN),
        _btw(t, "popularity_score", 0, 100),
        _btw(t, "streaming_counts", 0, None),
        _acc(t, "popularity_tier", tiers.POPULARITY_LABELS),
        _acc(t, "tempo_category", tiers.TEMPO_LABELS),
        _acc(t, "energy_category", tiers.ENERGY_LABELS),
        _nn(t, "_processed_at", WARN),
        _nn(t, "_run_id", WARN),
    ]


def intermediate_checks(max_rows: int | None = None) -> list[Check]:
    d, a, e = "deduplicated", "artist_profile", "enriched"
    return [
        _combo(d, ["track_id"]),
        _rows(d, 1, max_rows),
        _uq(d, "track_id"),
        _nn(d, "track_id"),
        _acc(d, "duplicate_rank", ["1"]),
        _nn(d, "had_duplicates", WARN),
        _combo(a, ["artist_id"]),
        _uq(a, "artist_id"),
        _nn(a, "artist_id"),
        _nn(a, "artist_name"),
        _btw(a, "track_count", 1, None),
        _btw(a, "avg_popularity", 0, 100, WARN),
        _acc(a, "artist_tier", tiers.ARTIST_TIER_LABELS),
        _acc(a, "streaming_tier", tiers.ARTIST_STREAM_LABELS),
        _combo(e, ["track_id"]),
        Check(f"{e}__row_count_equal__{d}", "row_count_equal", e, other_table=d, severity=ERROR),
        _uq(e, "track_id"),
        _nn(e, "track_id"),
        _acc(e, "streaming_tier", tiers.TRACK_STREAM_LABELS),
        _acc(e, "release_decade", tiers.DECADE_LABELS),
        _acc(e, "audio_profile", tiers.AUDIO_PROFILE_LABELS),
        _acc(e, "loudness_category", tiers.LOUDNESS_LABELS),
        _acc(e, "danceability_category", tiers.DANCEABILITY_LABELS),
        _acc(e, "valence_category", tiers.VALENCE_LABELS),
        _btw(e, "popularity_percentile_in_genre", 0, 100),
        _btw(e, "streaming_percentile", 0, 100),
        _nn(e, "is_genre_hit", WARN),
    ]


def mart_checks() -> list[Check]:
    f, m = "fct_tracks", "fct_streaming_metrics"
    g, ar, c, lb, dt = "dim_genres", "dim_artists", "dim_countries", "dim_labels", "dim_date"

    def rel(col, parent, key):
        return Check(f"{f}__relationship__{col}", "relationship", f, col, other_table=parent, other_column=key, severity=WARN)

    return [
        _rows(f, 100, None),
        Check(f"{f}__row_count_equal__enriched", "row_count_equal", f, other_table="enriched", severity=WARN),
        _uq(f, "track_sk"), _nn(f, "track_sk"),
        _uq(f, "track_id"), _nn(f, "track_id"),
        rel("genre_sk", g, "genre_sk"),
        rel("country_sk", c, "country_sk"),
        rel("label_sk", lb, "label_sk"),
        _nn(f, "popularity_score", WARN),
        _btw(f, "popularity_score", 0, 100),
        _btw(f, "streaming_counts", 0, None),
        _btw(f, "danceability", 0.0, 1.0),
        _btw(f, "energy", 0.0, 1.0),
        _btw(f, "mood_score", 0.0, 1.0),
        _acc(f, "popularity_tier", tiers.POPULARITY_LABELS),
        _combo(m, ["genre", "country", "release_year"]),
        _uq(m, "metric_sk"), _nn(m, "metric_sk"),
        _btw(m, "track_count", 1, None),
        _btw(m, "hit_rate", 0.0, 1.0),
        _combo(g, ["genre_name"]),
        _uq(g, "genre_sk"), _nn(g, "genre_sk"),
        _uq(g, "genre_name"), _nn(g, "genre_name"),
        _btw(g, "track_count", 1, None),
        _btw(g, "avg_popularity", 0, 100, WARN),
        _acc(g, "genre_profile", tiers.GENRE_PROFILE_LABELS, WARN),
        _uq(ar, "artist_sk"), _nn(ar, "artist_sk"),
        _nn(ar, "artist_name"),
        _acc(ar, "artist_tier", tiers.ARTIST_TIER_LABELS),
        _acc(ar, "streaming_tier", tiers.ARTIST_STREAM_LABELS),
        _uq(c, "country_sk"), _nn(c, "country_sk"),
        _uq(c, "country_code"), _nn(c, "country_code"),
        _acc(c, "market_tier", tiers.MARKET_LABELS, WARN),
        _uq(lb, "label_sk"), _nn(lb, "label_sk"),
        _uq(lb, "label_name"), _nn(lb, "label_name"),
        _acc(lb, "label_tier", tiers.LABEL_TIER_LABELS, WARN),
        _uq(dt, "date_sk"), _nn(dt, "date_sk"),
        _btw(dt, "year", 2015, 2025),
        _btw(dt, "month", 1, 12),
        _btw(dt, "quarter", 1, 4),
    ]


def scorecard_checks() -> list[Check]:
    s = "dq_metrics_summary"
    return [
        _rows(s, 10, None, WARN),
        _nn(s, "dimension"),
        _acc(s, "dimension", tiers.DIMENSIONS),
        _nn(s, "table_name"),
        _nn(s, "metric_name"),
        _nn(s, "metric_value"),
        _nn(s, "threshold_value"),
        _nn(s, "passed"),
        _nn(s, "run_id", WARN),
    ]


def singular_checks() -> list[Check]:
    def singular(name, table, fn):
        return Check(f"assert_{name}", "singular", table, severity=WARN, singular=fn)

    return [
        singular("audio_features_bounded", "staged", lambda t: quality.audio_features_bounded(t["staged"])),
        singular("no_orphan_tracks", "fct_tracks", lambda t: quality.orphan_genre_facts(t["fct_tracks"], t["dim_genres"])),
        singular("release_date_valid", "staged", lambda t: quality.release_year_failures(t["staged"])),
        singular("streaming_counts_positive", "staged", lambda t: quality.negative_stream_failures(t["staged"])),
        singular("tempo_reasonable", "staged", lambda t: quality.tempo_failures(t["staged"])),
    ]


def warehouse_suite(max_rows: int | None = None) -> list[Check]:
    """All declared checks: raw, staging, intermediate, marts, scorecard and singular."""
    return (
        raw_checks()
        + staging_checks(max_rows)
        + intermediate_checks(max_rows)
        + mart_checks()
        + scorecard_checks()
        + singular_checks()
    )


#: Queries whose rows are the failures of a declared assertion.
ASSERTIONS = {
    "audio_features_bounded": lambda t: quality.audio_features_bounded(t["stage_tracks"]),
    "release_year_failures": lambda t: quality.release_year_failures(t["stage_tracks"]),
    "negative_stream_failures": lambda t: quality.negative_stream_failures(t["stage_tracks"]),
    "tempo_failures": lambda t: quality.tempo_failures(t["stage_tracks"]),
    "orphan_genre_facts": lambda t: quality.orphan_genre_facts(t["fct_tracks"], t["dim_genres"]),
}


def declared_suite(catalog: DataFrame) -> list[Check]:
    """The checks of a suite catalog, one declaration per row, read like a configuration file."""
    return [
        Check(
            check_id=r.check_id,
            check_type="singular" if r.check_type == "assertion" else r.check_type,
            table=r.table_name,
            column=r.column_name,
            columns=tuple(r.key_columns or ()),
            min_value=r.min_value,
            max_value=r.max_value,
            accepted=tuple(r.accepted_values or ()),
            quantile=r.quantile,
            other_table=r.compare_table,
            other_column=r.column_name,
            hours=int(r.max_value) if r.check_type == "recent_data" and r.max_value is not None else None,
            severity=r.severity,
            singular=ASSERTIONS[r.compare_table] if r.check_type == "assertion" else None,
        )
        for r in catalog.orderBy("check_id").collect()
    ]
