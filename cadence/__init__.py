"""cadence: a Spark-native music-catalogue warehouse with a declarative data-quality suite.

Raw catalogue extracts are staged, deduplicated, ranked and classified, then
published as a star schema. A declarative check suite validates every layer,
keeps failing rows, scores six quality dimensions and produces alerts and
reports. Every step is an ordinary DataFrame transformation, so Catalyst plans
it and it scales with the cluster.
"""

__version__ = "0.1.0"
