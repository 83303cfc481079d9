"""Column-level building blocks: keys, text cleaning, dates, exact rounding, tiers."""

from cadence.functions.columns import (
    NULL_KEY_SENTINEL,
    exact_decimal,
    first_match,
    hours_between,
    is_blank,
    mean_of_two,
    partial_date_parts,
    round_half_up,
    round_ratio,
    simple_lower,
    strip_whitespace,
    surrogate_key,
    threshold_tier,
    timestamp_lit,
    to_decimal,
    trim_spaces,
    utc_date,
)

__all__ = [
    "NULL_KEY_SENTINEL",
    "exact_decimal",
    "first_match",
    "hours_between",
    "is_blank",
    "mean_of_two",
    "partial_date_parts",
    "round_half_up",
    "round_ratio",
    "simple_lower",
    "strip_whitespace",
    "surrogate_key",
    "threshold_tier",
    "timestamp_lit",
    "to_decimal",
    "trim_spaces",
    "utc_date",
]
