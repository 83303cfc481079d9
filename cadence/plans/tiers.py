"""Tier and label rules of the track warehouse.

Each rule is an ordered list of (cut point, label); the first match wins and
the default label is taken when nothing matches, NULL included. These values
define the published labels, so they are stated here in full.
"""

from __future__ import annotations

# popularity_tier on popularity (>=), staging.
POPULARITY_TIERS = [(80, "Very Popular"), (60, "Popular"), (40, "Moderate"), (20, "Low")]
POPULARITY_DEFAULT = "Very Low"
POPULARITY_LABELS = ["Very Popular", "Popular", "Moderate", "Low", "Very Low"]

# tempo_category on raw tempo (<), staging.
TEMPO_CATEGORIES = [(80, "Slow"), (120, "Moderate"), (160, "Fast")]
TEMPO_DEFAULT = "Very Fast"
TEMPO_LABELS = ["Slow", "Moderate", "Fast", "Very Fast"]

# energy_category on raw energy (<), staging.
ENERGY_CATEGORIES = [(0.33, "Low Energy"), (0.66, "Medium Energy")]
ENERGY_DEFAULT = "High Energy"
ENERGY_LABELS = ["Low Energy", "Medium Energy", "High Energy"]

# streaming_tier of a track on streaming_counts (>=).
TRACK_STREAM_TIERS = [
    (1_000_000_000, "Billion Club"),
    (500_000_000, "500M+"),
    (100_000_000, "100M+"),
    (50_000_000, "50M+"),
    (10_000_000, "10M+"),
    (1_000_000, "1M+"),
    (100_000, "100K+"),
]
TRACK_STREAM_DEFAULT = "Under 100K"
TRACK_STREAM_LABELS = [label for _, label in TRACK_STREAM_TIERS] + [TRACK_STREAM_DEFAULT]

# release_decade / decade on a year (>=).
DECADES = [(2020, "2020s"), (2015, "2015-2019")]
DECADE_DEFAULT = "Pre-2015"
DECADE_LABELS = ["2020s", "2015-2019", "Pre-2015"]

# loudness_category on loudness_db (>=).
LOUDNESS_CATEGORIES = [(-5, "Very Loud"), (-8, "Loud"), (-12, "Moderate"), (-20, "Quiet")]
LOUDNESS_DEFAULT = "Very Quiet"
LOUDNESS_LABELS = ["Very Loud", "Loud", "Moderate", "Quiet", "Very Quiet"]

# danceability_category on danceability (>=).
DANCEABILITY_CATEGORIES = [(0.8, "Very Danceable"), (0.6, "Danceable"), (0.4, "Moderate")]
DANCEABILITY_DEFAULT = "Low Danceability"
DANCEABILITY_LABELS = ["Very Danceable", "Danceable", "Moderate", "Low Danceability"]

# valence_category on valence (>=).
VALENCE_CATEGORIES = [(0.8, "Very Positive"), (0.6, "Positive"), (0.4, "Neutral"), (0.2, "Melancholic")]
VALENCE_DEFAULT = "Very Dark"
VALENCE_LABELS = ["Very Positive", "Positive", "Neutral", "Melancholic", "Very Dark"]

AUDIO_PROFILE_LABELS = [
    "Instrumental", "High Energy Dance", "Upbeat", "Melancholic", "Dance", "Chill", "Balanced",
]

# artist_tier on (track_count, avg_popularity) >= both parts.
ARTIST_TIERS = [((50, 60), "Top Tier"), ((20, 40), "Established"), ((5, 20), "Rising")]
ARTIST_TIER_DEFAULT = "Emerging"
ARTIST_TIER_LABELS = ["Top Tier", "Established", "Rising", "Emerging"]

# streaming_tier of an artist on total_streams (>=).
ARTIST_STREAM_TIERS = [
    (1_000_000_000, "Billion+"), (100_000_000, "100M+"), (10_000_000, "10M+"), (1_000_000, "1M+"),
]
ARTIST_STREAM_DEFAULT = "Under 1M"
ARTIST_STREAM_LABELS = ["Billion+", "100M+", "10M+", "1M+", "Under 1M"]

# dim_artists tiers.
ACTIVITY_STATUS = [(2023, "Active"), (2020, "Recent"), (2015, "Inactive")]
ACTIVITY_DEFAULT = "Legacy"
CONSISTENCY_LEVELS = [(20, "Very Consistent"), (40, "Consistent"), (60, "Variable")]  # spread <
CONSISTENCY_DEFAULT = "Highly Variable"
VERSATILITY_LEVELS = [(5, "Very Versatile"), (3, "Versatile"), (2, "Moderate")]
VERSATILITY_DEFAULT = "Focused"
GEOGRAPHIC_REACH = [(10, "Global"), (5, "International"), (2, "Regional")]
GEOGRAPHIC_DEFAULT = "Local"

# dim_genres tiers.
GENRE_PROFILE_LABELS = [
    "High Energy Dance", "Instrumental", "Melancholic", "Dance-Focused", "Chill/Ambient", "Balanced",
]
GENRE_SIZE_TIERS = [(5000, "Major Genre"), (1000, "Established Genre"), (100, "Niche Genre")]
GENRE_SIZE_DEFAULT = "Micro Genre"

# dim_countries tiers.
MARKET_TIERS = [(5000, "Major Market"), (1000, "Established Market"), (100, "Growing Market")]
MARKET_DEFAULT = "Emerging Market"
MARKET_LABELS = ["Major Market", "Established Market", "Growing Market", "Emerging Market"]

# dim_labels tiers.
LABEL_TIER_LABELS = ["Major Label", "Mid-Size Label", "Indie Label", "Micro Label"]
SUCCESS_CLASSES = [(0.2, "High Success"), (0.1, "Moderate Success"), (0.05, "Average Success")]
SUCCESS_DEFAULT = "Developing"
PORTFOLIO_DIVERSITY = [(10, "Highly Diverse"), (5, "Diverse"), (2, "Moderate")]
PORTFOLIO_DEFAULT = "Focused"

# Quality dimensions of the scorecard.
DIMENSIONS = ["Completeness", "Accuracy", "Consistency", "Timeliness", "Validity", "Uniqueness"]
