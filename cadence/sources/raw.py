"""Readers of raw catalogue extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadence.functions import timestamp_lit
from cadence.sources.tables import RAW_TRACKS_SCHEMA, conform

# Text cells read as NULL in delimited extracts: the spellings of a missing value that
# spreadsheets and dataframes write.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

#: A comma outside quotes; a quote inside a cell is doubled.
_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
_QUOTED = r'"[^"]*"'


def read_raw_extracts(spark: SparkSession, path: str, schema: StructType = RAW_TRACKS_SCHEMA) -> DataFrame:
    """Read every Parquet extract under ``path`` and conform it to the declared schema by name.

    A missing path fails the job. Rows are passed through untouched: no row
    is dropped, merged, trimmed or retyped beyond the declared column types.
    """
    return conform(spark.read.parquet(path), schema, "raw extracts")


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file under ``path``: ``_source_file`` and its column ``names``."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("_source_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"),
    )
    first = lines.where("_start = 0 and value <> ''").groupBy("_source_file").agg(F.min_by("value", "_line").alias("header"))
    cells = F.split(F.btrim("header", F.lit("\ufeff\r")), _COMMA)
    return first.select("_source_file", F.transform(cells, lambda c: F.btrim(c, F.lit('"'))).alias("names"))


def _written_cell(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike('[",\\r\\n]'), quoted).otherwise(cell)


def read_csv_records(
    spark: SparkSession,
    path: str,
    headers: DataFrame,
    now: datetime,
    schema: StructType = RAW_TRACKS_SCHEMA,
    na_tokens: Sequence[str] = NA_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """A row for every CSV record under ``path``, subfolders included, damaged ones too.

    ``headers`` are the files' ``csv_headers``, stored. Columns are matched by name: their
    order may differ between files, a column that a file lacks is NULL, and columns that
    the schema lacks are passed over. A file without any declared column is an error. Cells
    among ``na_tokens`` and empty ones become NULL, and so do number cells that do not read
    as their declared type; ``rejected_cells`` counts those. ``damage`` is ``CELL_COUNT`` if
    the record has more or fewer cells than its file's header, else ``UNREADABLE_CELL`` if
    it has rejected cells, else NULL; ``record`` is a damaged record's text. ``_loaded_at`` is
    ``now``. Without ``multi_line`` cells cannot hold line breaks, and large files are read
    in parts.
    """
    fields = [f for f in schema.fields if f.name not in ("_loaded_at", "_source_file")]
    widest = headers.agg(F.max(F.size("names")).alias("n")).first()["n"]
    if widest is None:
        raise FileNotFoundError(f"no CSV file under {path}")
    cells = [f"_c{i}" for i in range(widest)]
    # Spark keeps the text of records whose number of cells is not that of the widest header.
    rows = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("recursiveFileLookup", True)
        .option("columnNameOfCorruptRecord", "_text")
        .schema(StructType([StructField(c, StringType()) for c in [*cells, "_text"]]))
        .csv(path)
        .select(F.array(*cells).alias("_cells"), "_text", F.col("_metadata.file_path").alias("_source_file"))
    )
    places = F.array(*[F.array_position("names", F.lit(f.name)).cast("int") for f in fields])
    unknown = F.raise_error(F.concat(F.lit("no declared column in the header of "), "_source_file"))
    places = F.when(F.exists(places, lambda p: p > 0), places).otherwise(unknown.cast("array<int>"))
    placed = rows.join(headers.select("_source_file", F.size("names").alias("_width"), places.alias("_places")), "_source_file")
    # An absent column has place 0, and no array has an element -1.
    texts = placed.select(
        "_source_file", "_cells", "_text", "_width",
        *[F.get("_cells", F.get("_places", F.lit(i)) - 1).alias(f.name) for i, f in enumerate(fields)],
    )
    given = texts.withColumns({f.name: F.when(~F.col(f.name).isin([*na_tokens, ""]), F.col(f.name)) for f in fields})
    numbers = [f for f in fields if f.dataType != StringType()]
    rejected = sum((F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).cast("int") for f in numbers)
    unquoted = F.regexp_replace("_text", _QUOTED, "")
    n_cells = F.when(F.col("_text").isNull(), F.lit(widest)).otherwise(
        F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    )
    damage = F.when(n_cells != F.col("_width"), F.lit("CELL_COUNT")).when(rejected > 0, F.lit("UNREADABLE_CELL"))
    written = F.array_join(F.transform(F.slice("_cells", F.lit(1), n_cells), _written_cell), ",", "")
    loaded = given.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields], timestamp_lit(now).alias("_loaded_at"),
        "_source_file", rejected.alias("rejected_cells"), damage.alias("damage"),
        F.when(damage.isNotNull(), F.coalesce("_text", written)).alias("record"),
    )
    return loaded.select(*schema.names, "rejected_cells", "damage", "record")
