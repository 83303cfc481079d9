"""Every job that has a plain-SQL statement must return what the statement returns.

The statements live beside the jobs (``cadence/jobs/sql``) and run in DuckDB
over the same Parquet tables; the jobs run on Spark.
"""

from __future__ import annotations

import pytest

from cadence.jobs import checks, loads, models, monitoring, profiles, reports, scheduled
from cadence.jobs.sql import reference_sql
from tests.compare import compare

JOB_MODULES = [checks, loads, models, monitoring, profiles, reports, scheduled]

# Jobs whose rows come in a defined order.
ORDERED = {
    "tier_distribution", "top_genres_by_tracks", "top_artists_by_streams", "top_tracks", "streams_by_genre",
    "streams_by_year", "top_segments", "genre_audio_profile", "countries_by_tracks", "table_row_counts",
    "metric_report", "failure_summary", "failure_drilldown",
}

# Columns compared with a relative tolerance instead of exactly.
TOLERANCES = {
    "approx_distinct_artists_by_genre": {"approx_artists": 0.05},
    "audio_feature_correlation": {"correlation": 1e-6},
}


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


CASES = sorted(reference_sql())

# sf0.01 is the regular table set; odd holds NULLs, repeated rows and repeated keys.
TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data_root, name, table_set):
    sf_dir = f"{data_root}/{table_set}"
    df = job(name)(spark, sf_dir)
    problems = compare(
        df, sf_dir, reference_sql()[name], ordered=name in ORDERED, tolerances=TOLERANCES.get(name)
    )
    assert not problems, "\n".join(problems)
