"""Run settings: the clock and run id of a build, and the quality thresholds.

``now`` and ``run_id`` are always explicit inputs of the models; nothing in the
library reads the wall clock. The defaults below are the reporting clock and run
id of the bundled catalogue snapshot (loads span 2026-09-01 to 2027-01-06), so a
job run without settings is reproducible. Override them per run through the
Spark session settings ``cadence.now`` (``YYYY-MM-DD HH:MM:SS``, UTC) and
``cadence.run_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

DEFAULT_NOW = datetime(2027, 1, 7, 0, 0, 0)
DEFAULT_RUN_ID = "run-0001"


@dataclass(frozen=True)
class RunContext:
    """Clock and identity of one build or monitor run."""

    now: datetime = DEFAULT_NOW
    run_id: str = DEFAULT_RUN_ID

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunContext":
        now_text = spark.conf.get("cadence.now", None)
        run_id = spark.conf.get("cadence.run_id", None) or DEFAULT_RUN_ID
        now = datetime.strptime(now_text, "%Y-%m-%d %H:%M:%S") if now_text else DEFAULT_NOW
        return cls(now=now, run_id=run_id)


@dataclass(frozen=True)
class QualityThresholds:
    """Project-wide thresholds of the check suite and the monitors."""

    min_rows: int = 100
    max_rows: int = 200_000
    completeness: float = 0.95
    freshness_hours: int = 24
    stale_error_hours: int = 48
    recent_data_hours: int = 48
    max_duplicate_ratio: float = 0.01
    monitor_ratio_pass: float = 0.95
    alert_duplicate_ratio: float = 0.10
    alert_low_ratio: float = 0.90
    scorecard_freshness_hours: float = 48.0
    first_year: int = 2015
    last_year: int = 2025
    extra: dict = field(default_factory=dict)
