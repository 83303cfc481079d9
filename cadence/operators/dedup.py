"""Keep the best row per key without windowing over whole groups.

A ``row_number()`` window sorts every group inside one task, so a key holding
a third of the rows (a track delivered over and over) would land in a single
task. Here the best row is chosen with ``min_by`` over a sort key; Spark
combines it map-side, so each task ships at most one candidate per key, and
the group size is counted in the same aggregate.

The sort key is one text value whose byte order equals the requested order:
each integer term is written as fixed-width hexadecimal (sign bit flipped, all
bits inverted for a descending term) behind a NULL flag, and an optional text
term comes last. Comparing two keys is one ``memcmp`` in generated code. Keys that
are hexadecimal throughout are packed into half as many bytes before rows are moved.

Most keys of a delivered table occur once. ``split_by_repetition`` finds their rows from
hashes alone, so that only the others have to be moved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGN_BIT = -9223372036854775808

#: Bits that mark repeated keys; they take 16 MB on each executor, however large the table.
MARKS = 1 << 27


@dataclass(frozen=True)
class SortKey:
    """One ordering term: a column, its direction and where NULLs go.

    Integer and timestamp-as-micros columns may take either direction; a text
    column is ascending and must be the last term unless all its values have
    the same length (``fixed_width``). A ``hexadecimal`` text has a fixed width too.
    """

    column: str
    descending: bool = False
    nulls_last: bool = True
    text: bool = False
    fixed_width: bool = False
    hexadecimal: bool = False


def _term(key: SortKey) -> Column:
    c = F.col(key.column)
    null_flag = F.when(c.isNull(), F.lit("1" if key.nulls_last else "0")).otherwise(
        F.lit("0" if key.nulls_last else "1")
    )
    if key.text:
        if key.descending:
            raise ValueError("a text term can only be ascending")
        return F.concat(null_flag, F.coalesce(c, F.lit("")))
    v = c.cast("long")
    if key.descending:
        v = F.bitwise_not(v)
    # Flipping the sign bit makes unsigned hexadecimal order equal signed order.
    ordered = F.lpad(F.hex(v.bitwiseXOR(F.lit(_SIGN_BIT))), 16, "0")
    return F.concat(null_flag, F.coalesce(ordered, F.lit("")))


def sort_key(order: Sequence[SortKey]) -> Column:
    """A text value whose ascending byte order is the order of ``order``."""
    for key in order[:-1]:
        if key.text and not (key.fixed_width or key.hexadecimal):
            raise ValueError("a variable-width text term must be the last term")
    return F.concat(*[_term(k) for k in order])


def packed_sort_key(order: Sequence[SortKey]) -> Column:
    """``sort_key``, as bytes if all its text is hexadecimal.

    Terms are an odd or even number of digits long whether NULL or not, so all keys of
    one order are padded alike.
    """
    key = sort_key(order)
    return F.unhex(key) if all(k.hexadecimal or not k.text for k in order) else key


def keep_best(
    df: DataFrame,
    keys: Sequence[Column],
    order: Sequence[SortKey],
    key_names: Sequence[str] | None = None,
    count_col: str | None = "duplicate_count",
    kept: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the first row under ``order``, plus the group's row count.

    ``keys`` are expressions (for normalised keys). Rows tied on every term
    of ``order`` are interchangeable; any one of them is kept. Only the columns
    ``kept`` (by default all) are moved and returned.
    """
    names = list(key_names or [f"_key{i}" for i in range(len(keys))])
    cols = list(kept or df.columns)
    keyed = df.select(
        *[k.alias(n) for k, n in zip(keys, names)],
        F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row"),
        packed_sort_key(order).alias("_order"),
    )
    aggs = [F.min_by("_row", "_order").alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = keyed.groupBy(*names).agg(*aggs)
    out = [F.col(f"_best.`{c}`").alias(c) for c in cols]
    if count_col:
        out.append(F.col(count_col))
    return grouped.select(*out)


def split_by_hashes(df: DataFrame, keys: Sequence[Column], hashes: DataFrame, marks: int = MARKS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: keys that are surely not among ``hashes``, and all others.

    ``hashes`` has one column, ``xxhash64`` of other keys. Each sets one of ``marks`` bits, which
    every row looks up. A row whose hash only shares a bit with one of them is in the second part too.
    """
    place = lambda hashed: F.pmod(hashed, F.lit(marks))
    found = hashes.toDF("_hash").select(place(F.col("_hash")).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")
    )
    placed = df.withColumn("_place", place(F.xxhash64(*keys)))
    marked = placed.join(F.broadcast(found), F.bitmap_bucket_number("_place") == F.col("_part"), "left")
    bit = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_marked = F.coalesce(F.bit_get(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~is_marked).select(*df.columns), marked.where(is_marked).select(*df.columns)


def split_by_repetition(df: DataFrame, keys: Sequence[Column], marks: int = MARKS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: keys that surely occur once, and all others.

    Rows with a repeated key are all in the second part. Rows whose hash shares a bit with a
    repeated one are there too, so treat it like any table.
    """
    repeated = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return split_by_hashes(df, keys, repeated.select("_hash"), marks)
