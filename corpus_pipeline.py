"""From raw documents to packed training windows, in stages.

Each stage is ``stage(spark, docs, tables_dir)`` and works on all that the stage before
it kept. ``run`` applies them to the table ``documents`` of a folder, and writes and
reads each stage's result in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.contamination import contaminated_documents
from cadence.llm.near_duplicates import near_duplicates
from cadence.llm.packing import pack_documents
from cadence.llm.repeats import remove_repeats
from cadence.llm.toxicity import fit_toxicity, score_toxicity
from cadence.llm.workspace import Workspace, sent_if_small


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``gone``; rows without doc_id stay."""
    return docs.join(sent_if_small(gone.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with its further columns renamed, so that an operator's results cannot take their names."""
    return docs.withColumnsRenamed({c: f"_document_{c}" for c in docs.columns if c not in ("doc_id", "text")})


def given_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a result of ``own_names(docs)``."""
    return result.select(*[F.col(c if c in ("doc_id", "text") else f"_document_{c}").alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, scores below one half.

    Null and empty texts are scored like others; further columns are kept whatever their names.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return given_names(score_toxicity(own_names(docs), model).where("score < 0.5"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and all that are like no other."""
    return without(docs, near_duplicates(docs, shingle_words=5, percent=80).where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes and more that earlier text has.

    ``n_chars``, if there, is counted anew. Null texts stay null, other columns as they are.
    """
    left = remove_repeats(own_names(docs), length=100, as_text=True)
    changed = {"text": F.when(F.col("text").isNotNull(), F.col("kept"))}
    if "n_chars" in docs.columns:
        changed["_document_n_chars"] = F.char_length("kept").cast("long")
    return given_names(left.withColumns(changed), docs)


def reject_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no ten words in a row are a benchmark's."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return without(docs, contaminated_documents(docs, benchmark, length=10).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in windows of 1024."""
    return pack_documents(docs, capacity=1024, end_id=0)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark passages", reject_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    space = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = space.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return space.finish(STAGES[-1][1](spark, docs, tables_dir))
