"""Runnable jobs: each takes a Spark session and a folder of input tables.

Every function here has the form ``job(spark, tables_dir) -> DataFrame``: it
reads the catalogue snapshot in ``tables_dir`` with declared schemas, builds
the model or check it names, and returns the result lazily. The run clock and
run id come from the session settings (see ``cadence.config``).
"""
