"""Declarative check suites, evaluated with as few passes as possible.

A suite is a list of ``Check`` declarations over named tables. ``run_checks``
turns it into one result row per check (failures and status) while reading
each table a small, fixed number of times:

* every row-level check (not-null, between, length, accepted values) and
  every table statistic (row count, mean, newest value) of a table becomes
  one column of a single aggregate over that table;
* every uniqueness and distinct-count check of a table shares one count of
  (check, value) pairs; of a pair that occurs once, only a hash is moved;
* all quantile checks of a table share two scans, relationship checks use an
  anti join, and singular checks count their own failure rows.

``failing_rows`` keeps the failing rows of the row-level checks of one table
in one pass, for storage and later drill-down; ``suite_failures`` does so for
every type of check over all tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import timestamp_lit
from cadence.operators.checks import outside, value_text
from cadence.operators.dedup import split_by_repetition
from cadence.operators.ranking import exact_quantiles_of

ROW_LEVEL = {"not_null", "not_null_where", "between", "length_between", "accepted_values"}
CENSUS = {"unique", "unique_combination", "distinct_count_below"}
STATISTIC = {"row_count_between", "mean_between", "recent_data"}
QUANTILE = {"median_between", "quantile_between"}

RESULT_SCHEMA = (
    "check_id string, check_type string, table_name string, column_name string, severity string"
)


@dataclass(frozen=True, eq=False)
class Check:
    """One declared check.

    ``check_type`` is one of: not_null, not_null_where, between,
    length_between, accepted_values, unique, unique_combination,
    distinct_count_below, mean_between, median_between, quantile_between,
    row_count_between, row_count_equal, relationship, recent_data, singular.
    """

    check_id: str
    check_type: str
    table: str
    column: str | None = None
    columns: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    accepted: tuple[str, ...] = ()
    quantile: float | None = None
    condition: Column | None = None
    other_table: str | None = None
    other_column: str | None = None
    hours: int | None = None
    severity: str = "warn"
    singular: Callable[[Mapping[str, DataFrame]], DataFrame] | None = field(default=None, repr=False)


def row_condition(check: Check) -> Column:
    """Condition under which a row fails a row-level check."""
    c = F.col(check.column)
    t = check.check_type
    if t == "not_null":
        return c.isNull()
    if t == "not_null_where":
        return (check.condition if check.condition is not None else F.lit(True)) & c.isNull()
    if t == "between":
        return outside(c, check.min_value, check.max_value)
    if t == "length_between":
        return outside(F.length(c), check.min_value, check.max_value)
    if t == "accepted_values":
        return c.isNotNull() & ~value_text(c).isin(list(check.accepted))
    raise ValueError(f"not a row-level check: {t}")


def _census_value(check: Check) -> Column:
    if check.check_type == "unique_combination":
        return F.to_json(F.struct(*[F.col(c) for c in check.columns]))
    c = F.col(check.column)
    return F.when(c.isNotNull(), value_text(c))


def _long(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def _failure_row(check_id: str, failures: Column, statistic: Column | None = None) -> Column:
    tested = F.lit(None) if statistic is None else statistic
    return F.struct(
        F.lit(check_id).alias("check_id"),
        failures.cast("long").alias("failures"),
        tested.cast("string").alias("statistic"),
    )


def _table_pass(df: DataFrame, checks: Sequence[Check], now: datetime) -> DataFrame | None:
    """Row-level and statistic checks of one table in a single aggregate."""
    fused = [c for c in checks if c.check_type in ROW_LEVEL | STATISTIC]
    if not fused:
        return None
    aggs, rows = [], []
    n = F.col("_rows")
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    for i, chk in enumerate(fused):
        name = f"_c{i}"
        t = chk.check_type
        if t in ROW_LEVEL:
            aggs.append(F.count_if(row_condition(chk)).alias(name))
            rows.append(_failure_row(chk.check_id, F.col(name)))
        elif t == "row_count_between":
            bad = outside(n, chk.min_value, chk.max_value)
            rows.append(_failure_row(chk.check_id, F.when(bad, 1).otherwise(0), n))
        elif t == "mean_between":
            aggs.append(F.avg(F.col(chk.column).cast("double")).alias(name))
            v = F.col(name)
            bad = v.isNull() | outside(v, chk.min_value, chk.max_value)
            rows.append(_failure_row(chk.check_id, F.when(bad, 1).otherwise(0), v))
        elif t == "recent_data":
            aggs.append(F.max(chk.column).alias(name))
            threshold = timestamp_lit(now - timedelta(hours=chk.hours or 48))
            bad = F.col(name).isNull() | (F.col(name) < threshold)
            rows.append(_failure_row(chk.check_id, F.when(bad, 1).otherwise(0), F.col(name)))
    return df.agg(*aggs).select(_long(rows))


def _value_counts(df: DataFrame, census: Sequence[Check]) -> DataFrame:
    """How often each non-NULL value or combination occurs, for all ``census`` checks together."""
    pairs = F.array_compact(
        F.array(
            *[
                F.when(
                    _census_value(c).isNotNull(),
                    F.struct(F.lit(c.check_id).alias("check_id"), _census_value(c).alias("v")),
                )
                for c in census
            ]
        )
    )
    single, others = split_by_repetition(df.select(F.inline(pairs)), [F.col("check_id"), F.col("v")])
    counted = others.groupBy("check_id", "v").agg(F.count(F.lit(1)).alias("rows"))
    return counted.unionByName(single.withColumn("rows", F.lit(1).cast("long")))


def _census_pass(df: DataFrame, checks: Sequence[Check]) -> DataFrame | None:
    """Uniqueness and distinct-count checks of one table, counted together."""
    census = [c for c in checks if c.check_type in CENSUS]
    if not census:
        return None
    counted = (
        _value_counts(df, census)
        .groupBy("check_id")
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.count_if(F.col("rows") > 1).alias("repeated"))
    )
    # A distinct-count check fails when the count reaches its limit; a check
    # declared without a limit has nothing to exceed and passes.
    limits = {c.check_id: c.max_value for c in census if c.check_type == "distinct_count_below"}
    is_distinct = F.col("check_id").isin(list(limits)) if limits else F.lit(False)
    limit = F.lit(None).cast("double")
    for cid, lim in limits.items():
        if lim is not None:
            limit = F.when(F.col("check_id") == cid, F.lit(float(lim))).otherwise(limit)
    reached = F.coalesce(F.col("distinct_values") >= limit, F.lit(False))
    failures = F.when(is_distinct, F.when(reached, 1).otherwise(0)).otherwise(F.col("repeated"))
    return counted.select(
        "check_id", failures.cast("long").alias("failures"), F.col("distinct_values").cast("string").alias("statistic")
    )


def _quantile_pass(df: DataFrame, checks: Sequence[Check]) -> DataFrame | None:
    """All quantile checks of one table in two scans."""
    tested = [(c, 0.5 if c.check_type == "median_between" else c.quantile) for c in checks if c.check_type in QUANTILE]
    if not tested:
        return None
    wanted: dict[str, list[float]] = {}
    for chk, q in tested:
        wanted.setdefault(chk.column, []).append(q)
    v = F.col("value")
    rows = []
    for chk, q in tested:
        bad = v.isNull() | outside(v, chk.min_value, chk.max_value)
        is_it = (F.col("column_name") == chk.column) & (F.col("quantile") == F.lit(float(q)))
        rows.append(F.when(is_it, _failure_row(chk.check_id, F.when(bad, 1).otherwise(0), v)))
    return exact_quantiles_of(df, wanted).select(F.inline(F.array_compact(F.array(*rows))))


def _orphan_keys(tables: Mapping[str, DataFrame], chk: Check) -> DataFrame:
    """Keys ``_k`` without a parent and their rows ``_n``; counted first, so a hot key is one row in the join."""
    child = tables[chk.table].groupBy(F.col(chk.column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parent = tables[chk.other_table].select(F.col(chk.other_column).alias("_p"))
    return child.where(F.col("_k").isNotNull()).join(parent, F.col("_k") == F.col("_p"), "left_anti")


def _relationship_pass(tables: Mapping[str, DataFrame], chk: Check) -> DataFrame:
    total = _orphan_keys(tables, chk).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n"))
    return total.select(_failure_row(chk.check_id, F.col("n")).alias("_r")).select("_r.*")


def _row_count_equal_pass(tables: Mapping[str, DataFrame], chk: Check) -> DataFrame:
    a = tables[chk.table].agg(F.count(F.lit(1)).alias("n")).select(F.lit(0).alias("side"), "n")
    b = tables[chk.other_table].agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("side"), "n")
    both = a.unionByName(b).agg(
        F.max(F.when(F.col("side") == 0, F.col("n"))).alias("a"),
        F.max(F.when(F.col("side") == 1, F.col("n"))).alias("b"),
    )
    differ = F.when(F.col("a") == F.col("b"), 0).otherwise(1)
    return both.select(
        _failure_row(chk.check_id, differ, F.concat_ws(" and ", "a", "b")).alias("_r")
    ).select("_r.*")


def _singular_pass(tables: Mapping[str, DataFrame], chk: Check) -> DataFrame:
    return chk.singular(tables).agg(F.count(F.lit(1)).alias("n")).select(
        _failure_row(chk.check_id, F.col("n")).alias("_r")
    ).select("_r.*")


def run_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check], now: datetime
) -> DataFrame:
    """Evaluate a suite into one row per check.

    Columns: check_id, check_type, table_name, column_name, severity,
    failures, status (``pass`` when failures = 0, else the severity), and for
    checks of a statistic its value as text.
    """
    known = ROW_LEVEL | CENSUS | STATISTIC | QUANTILE | {"relationship", "row_count_equal", "singular"}
    if unknown := sorted({c.check_type for c in checks} - known):
        raise ValueError(f"unknown check types: {', '.join(unknown)}")
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        by_table.setdefault(chk.table, []).append(chk)
    for table, group in by_table.items():
        df = tables[table]
        for part in (_table_pass(df, group, now), _census_pass(df, group), _quantile_pass(df, group)):
            if part is not None:
                parts.append(part)
        for chk in group:
            if chk.check_type == "relationship":
                parts.append(_relationship_pass(tables, chk))
            elif chk.check_type == "row_count_equal":
                parts.append(_row_count_equal_pass(tables, chk))
            elif chk.check_type == "singular":
                parts.append(_singular_pass(tables, chk))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    meta = spark.createDataFrame(
        [
            (c.check_id, c.check_type, c.table, c.column or (",".join(c.columns) or None), c.severity)
            for c in checks
        ],
        RESULT_SCHEMA,
    )
    joined = meta.join(results, "check_id", "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return joined.select(
        "check_id",
        "check_type",
        "table_name",
        "column_name",
        "severity",
        failures.alias("failures"),
        F.when(failures == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
        "statistic",
    )


def failing_rows(df: DataFrame, checks: Sequence[Check], source_col: str | None = None) -> DataFrame:
    """Failing rows of the row-level checks of one table, found in one pass.

    Each row carries an array of the checks it fails; the array is exploded
    so a row failing k checks yields k rows. Columns: check_id, severity,
    tested_value (text), source_file, failing_row (the whole row as JSON).
    """
    row_checks = [c for c in checks if c.check_type in ROW_LEVEL]
    hits = F.array_compact(
        F.array(
            *[
                F.when(
                    row_condition(c),
                    F.struct(
                        F.lit(c.check_id).alias("check_id"),
                        F.lit(c.severity).alias("severity"),
                        value_text(F.col(c.column)).alias("tested_value"),
                    ),
                )
                for c in row_checks
            ]
        )
    )
    cols = [F.col(f"`{c}`") for c in df.columns]
    source = F.col(source_col) if source_col else F.lit(None).cast("string")
    tagged = df.select(
        hits.alias("_hits"), source.alias("source_file"), F.to_json(F.struct(*cols)).alias("failing_row")
    ).where(F.size("_hits") > 0)
    return tagged.select(F.explode("_hits").alias("_h"), "source_file", "failing_row").select(
        "_h.check_id", "_h.severity", "_h.tested_value", "source_file", "failing_row"
    )


def suite_failures(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check], now: datetime
) -> DataFrame:
    """What every check of a suite found wrong, as many rows per check as ``run_checks`` counts failures.

    A row per failing table row, per repeated value or combination, per row of a
    singular check, and one for a statistic out of bounds. Columns: check_id,
    table_name, severity, tested_value (the failing or repeated value as text; NULL for
    combinations, singular checks and statistics) and failing_row (JSON).
    """
    none = F.lit(None).cast("string").alias("tested_value")
    parts = []
    for name, df in tables.items():
        group = [c for c in checks if c.table == name]
        if rows := [c for c in group if c.check_type in ROW_LEVEL]:
            parts.append(failing_rows(df, rows).select("check_id", "tested_value", "failing_row"))
        if keys := [c for c in group if c.check_type in ("unique", "unique_combination")]:
            single = F.col("check_id").isin([c.check_id for c in keys if c.check_type == "unique"])
            parts.append(
                _value_counts(df, keys).where("rows > 1").select(
                    "check_id",
                    F.when(single, F.col("v")).alias("tested_value"),
                    F.to_json(F.struct(F.col("v").alias("key"), "rows")).alias("failing_row"),
                )
            )
        for chk in group:
            label = F.lit(chk.check_id).alias("check_id")
            if chk.check_type == "relationship":
                found = df.join(_orphan_keys(tables, chk), F.col(chk.column) == F.col("_k"), "left_semi")
                value = value_text(F.col(chk.column)).alias("tested_value")
            elif chk.check_type == "singular":
                found, value = chk.singular(tables), none
            else:
                continue
            row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in found.columns]))
            parts.append(found.select(label, value, row.alias("failing_row")))
    of_rows = ROW_LEVEL | {"unique", "unique_combination", "relationship", "singular"}
    if others := [c for c in checks if c.check_type not in of_rows]:
        tested = F.to_json(F.struct("check_type", "column_name", "statistic")).alias("failing_row")
        parts.append(run_checks(spark, tables, others, now).where("failures > 0").select("check_id", none, tested))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    declared = spark.createDataFrame(
        [(c.check_id, c.table, c.severity) for c in checks], "check_id string, table_name string, severity string"
    )
    return found.join(F.broadcast(declared), "check_id").select(
        "check_id", "table_name", "severity", "tested_value", "failing_row"
    )


def checks_from_catalog(catalog: DataFrame, table: str) -> list[Check]:
    """Turn a check-catalog table into declarations.

    The catalog is a small declaration table (one row per check), read once
    to build the plan, the way a configuration file would be.
    """
    decls = []
    for r in catalog.orderBy("check_id").collect():
        decls.append(
            Check(
                check_id=r["check_id"],
                check_type=r["check_type"],
                table=table,
                column=r["column_name"],
                min_value=r["min_value"],
                max_value=r["max_value"],
                accepted=tuple(r["accepted_values"] or ()),
                quantile=r["quantile"],
                severity=r["severity"],
            )
        )
    return decls
