"""Corpus jobs: each applies one operator to whole tables of a folder.

``job(spark, tables_dir)`` reads ``<tables_dir>/<table>.parquet`` and returns a
row per document, page or piece with digests of what the operator made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.alignment import align_tokenizers
from cadence.llm.contamination import contaminated_documents
from cadence.llm.line_repeats import drop_repeated_lines
from cadence.llm.near_duplicates import near_duplicates
from cadence.llm.packing import pack_documents
from cadence.llm.perplexity import score_documents
from cadence.llm.rans import read_token_files, write_token_files
from cadence.llm.shards import shard_documents
from cadence.llm.repeats import remove_repeats
from cadence.llm.site_text import extract_text
from cadence.llm.spelling import group_variants
from cadence.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cadence.llm.url_rules import host_word_rule, judge_urls, site_rule
from cadence.llm.workspace import Workspace

SITE_RULES = [
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
]
#: Words of hosts that sell or spam.
BLOCKED_HOST_WORDS = ["betting", "casino", "escort", "pills", "poker", "porn", "spam", "torrent", "viagra", "warez", "xxx"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards whose row counts differ by one at most, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.unhex(F.md5(text.cast("binary"))).alias("link"),
    )
    placed = shard_documents(rows, 8)
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    rules = SITE_RULES + [host_word_rule("block", word) for word in BLOCKED_HOST_WORDS]
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules)


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids in windows of 1024."""
    return pack_documents(table(spark, tables_dir, "documents"), capacity=1024, end_id=0)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids written to compressed files, and what the files give back."""
    space = Workspace(spark, "tokens")
    path = f"{space.root}/files"
    write_token_files(table(spark, tables_dir, "documents"), path, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality signals of every document and whether its perplexity fits its language."""
    scored = score_documents(table(spark, tables_dir, "documents"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )


def held_out() -> Column:
    """One document in five, by its id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    return fit_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document under a model that never saw the held-out labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_text(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    left = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contaminated_documents(docs, table(spark, tables_dir, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long word of the documents and the frequent word that it is a misspelling of.

    One word in 31 of each document loses a letter first, so that many variants have a known origin.
    """
    return group_variants(table(spark, tables_dir, "documents"), min_count=2, times=10, damage_one_in=31)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return align_tokenizers(table(spark, tables_dir, "documents"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long lines that five documents or more share."""
    left = drop_repeated_lines(table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
